"""Count tokens per document in flat token files: concatenated ids, a separator after each document, and no index.

Files of any size are split into blocks, and each task reads only its own byte ranges. A vectorised search finds
the separators in each block. A prefix scan over one summary row per block then computes where each block's first
document starts and how many documents precede it, so a document may span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit

from learnspark.session import spread, materialize_and_free_shuffle
from learnspark.sources import storage

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_SECTION = 1024
_BLOCK_KEYS = ["file", "block_no"]


def _blocks(
    spark: SparkSession, location: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return `file`, `block_no`, `block_end` and `file_tokens` for each block, using only the file listing."""
    root = storage.qualify_path(spark, location)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files = listing.selectExpr(
        f"substring(path, {len(root) + 2}) as file",
        f"length div {token_bytes} as file_tokens",
    )
    block_numbers = expr(f"explode(sequence(0L, (file_tokens - 1) div {block_tokens}))")
    blocks = files.filter("file_tokens > 0").withColumn("block_no", block_numbers)
    return blocks.withColumn(
        "block_end", least((col("block_no") + 1) * block_tokens, "file_tokens")
    )


def _find_document_ends(
    blocks: DataFrame, uri: str, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Add `ends`, the offsets in each block where a document ends, either at a separator or at the end of the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                start = block["block_no"] * block_tokens
                end = block["block_end"]
                with fs.open_input_file(f"{root}/{block['file']}".rstrip("/")) as file:
                    ids = np.frombuffer(
                        file.read_at(
                            (end - start) * dtype.itemsize, start * dtype.itemsize
                        ),
                        dtype,
                    )
                ends = start + np.flatnonzero(ids == separator)
                if end == block["file_tokens"] and ids[-1] != separator:
                    ends = np.append(ends, end)
                yield batch.slice(row_idx, 1).append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    schema = f"{blocks.schema.toDDL()}, ends array<bigint>"
    return spread(blocks, *_BLOCK_KEYS).mapInArrow(scan_blocks, schema)


def _block_prefix_scan(scanned_blocks: DataFrame, section_blocks: int) -> DataFrame:
    """For each block, count the `documents_before` it in its file and find their `last_end` (-1 if there are none).

    The scan has two levels to avoid shuffling all blocks of a very large file to a single task.
    """
    summaries = scanned_blocks.selectExpr(
        *_BLOCK_KEYS,
        f"block_no div {section_blocks} as section",
        "size(ends) as documents",
        "array_max(ends) as last",
    )

    def build_scan_columns(prefix: str, *keys: str) -> list:
        preceding = (
            Window.partitionBy(*keys[:-1])
            .orderBy(keys[-1])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            *keys,
            coalesce(F.sum("documents").over(preceding), lit(0)).alias(
                f"{prefix}_documents"
            ),
            F.max("last").over(preceding).alias(f"{prefix}_last"),
        ]

    sections = summaries.groupBy("file", "section").agg(
        expr("sum(documents) documents"), expr("max(last) last")
    )
    outer = sections.select(build_scan_columns("outer", "file", "section"))
    inner = summaries.select(build_scan_columns("inner", "file", "section", "block_no"))
    return inner.join(outer, ["file", "section"]).selectExpr(
        *_BLOCK_KEYS,
        "outer_documents + inner_documents as documents_before",
        "greatest(outer_last, inner_last, -1) as last_end",
    )


def scan_token_files(
    spark: SparkSession,
    location: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    section_blocks: int = BLOCKS_PER_SECTION,
) -> DataFrame:
    """Return one row per document in a token file or directory, reading token ids as the NumPy type `dtype`.

    The columns are `file` (relative to `location`), `document_no` and `token_offset` (both zero-based), `n_tokens`
    (excluding the separator), and `terminated`. Two consecutive separators produce an empty document. Tokens after
    a file's last separator form an unterminated document, and a trailing partial token is ignored. Empty files and
    directories produce no rows. The filesystem must support range reads through PyArrow.
    """
    storage.require_path(spark, location, "token file or folder")
    blocks = _blocks(spark, location, np.dtype(dtype).itemsize, block_tokens)
    uri = storage.to_arrow_uri(spark, location)
    scanned_blocks = materialize_and_free_shuffle(
        _find_document_ends(blocks, uri, separator, np.dtype(dtype), block_tokens)
    )
    with_offsets = scanned_blocks.join(
        _block_prefix_scan(scanned_blocks, section_blocks), _BLOCK_KEYS
    )
    spans = "transform(ends, (stop, i) -> struct(coalesce(get(ends, i - 1), last_end) + 1 as start, stop as stop))"
    documents = with_offsets.selectExpr(
        "file", "file_tokens", "documents_before", f"posexplode({spans}) as (i, span)"
    )
    return documents.selectExpr(
        "file",
        "documents_before + i as document_no",
        "span.start as token_offset",
        "span.stop - span.start as n_tokens",
        "span.stop < file_tokens as terminated",
    )
