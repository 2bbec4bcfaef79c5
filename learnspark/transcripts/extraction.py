"""Page extraction from a directory of transcript files."""

from __future__ import annotations

import io
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    is_valid_utf8,
    posexplode,
    regexp_extract,
    sha2,
    split,
    struct,
    when,
    xxhash64,
)

from learnspark.sources.files import read_files
from learnspark.sources.formats import write_table

# Maps a file's bytes to a struct of `pages` and `error`, which is set only if extraction failed.
PageExtractor = Callable[[Column], Column]


def text_pages(content: Column) -> Column:
    """Decode UTF-8 content and split it into pages on form feeds. This is the default extractor."""
    text = content.cast("string")
    is_utf8 = is_valid_utf8(text)
    return struct(
        when(is_utf8, split(text, "\f")).alias("pages"),
        when(~is_utf8, "not UTF-8").alias("error"),
    )


def python_extractor(extract_fn: Callable[[bytes], list[str]]) -> PageExtractor:
    """Wrap a per-file extraction function in an Arrow UDF. Exceptions are caught and recorded in `error`."""

    def try_extract(content: bytes) -> dict:
        try:
            return {"pages": extract_fn(content)}
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    def extract_batch(batch: pa.Array) -> pa.Array:
        result_type = pa.struct({"pages": pa.list_(pa.string()), "error": pa.string()})
        return pa.array(
            [try_extract(content.as_py()) for content in batch], result_type
        )

    return arrow_udf(extract_batch, "pages array<string>, error string")


def pdf_extractor() -> PageExtractor:
    """Return a PDF page extractor. Requires pypdf on both the driver and the executors."""
    from pypdf import PdfReader

    return python_extractor(
        lambda content: [
            page.extract_text() for page in PdfReader(io.BytesIO(content)).pages
        ]
    )


def extract_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extractor: PageExtractor = text_pages,
) -> DataFrame:
    """Extract every file once into a table under `output_dir`, and return one row per page.

    `doc_id` is the file name's stem if numeric, otherwise a hash of the name. Unreadable files stay
    in the table with their error; see `unreadable_files`.
    """
    parsed_id = regexp_extract("name", r"^(-?\d+)(\.[^./]*)?$", 1).try_cast("bigint")
    documents = read_files(spark, input_dir).select(
        coalesce(parsed_id, xxhash64("name")).alias("doc_id"),
        "name",
        "file_bytes",
        sha2("content", 256).alias("file_sha256"),
        extractor(col("content")).alias("outcome"),
    )
    stored_df = write_table(
        documents.select("*", "outcome.*").drop("outcome"), f"{output_dir}/documents"
    )
    return stored_df.select("*", posexplode("pages")).selectExpr(
        "doc_id", "pos + 1 as page_position", "col as text", "file_bytes", "file_sha256"
    )


def unreadable_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the files that `extract_pages` could not parse, with their error messages."""
    return (
        spark.read.parquet(f"{output_dir}/documents")
        .filter("error is not null")
        .drop("pages")
    )
