"""Incremental chunk index updates that handle late, duplicate and out-of-order pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from learnspark.operators.joins import join_dimension
from learnspark.sources import storage
from learnspark.sources.formats import write_table
from learnspark.streaming.runner import start
from learnspark.transcripts.index import ChunkIndex

PAGE_SCHEMA = "doc_id bigint, page_no int, text string"


def refresh_index(
    pages: DataFrame, index: ChunkIndex, interval: str | None = None
) -> StreamingQuery:
    """Archive new pages and reindex each affected document from all of its archived pages.

    One page can shift every later block and window, so all of a document's chunks are replaced together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_pages = write_table(batch_df, f"{index.location}/pages/batch={batch_id}")
        if not new_pages.isEmpty():
            index.replace_documents(
                _read_document_pages(index, new_pages.select("doc_id").distinct())
            )

    return start(
        pages.dropDuplicates(["doc_id", "page_no"]),
        process_batch,
        index.location,
        interval=interval,
    )


def read_archived_pages(index: ChunkIndex) -> DataFrame:
    """Read the deduplicated page archive, including the `batch` in which each page arrived."""
    storage.make_folder(index.spark, f"{index.location}/pages")
    return index.spark.read.schema(f"{PAGE_SCHEMA}, batch bigint").parquet(
        f"{index.location}/pages"
    )


def _read_document_pages(index: ChunkIndex, doc_ids: DataFrame) -> DataFrame:
    """Read all pages for `doc_ids`, scanning IDs first to prune batch partitions before reading any text."""
    pages = join_dimension(read_archived_pages(index), doc_ids, "doc_id", "left_semi")
    batch_ids = pages.select("batch").distinct().toArrow()["batch"].to_pylist()
    return pages.filter(col("batch").isin(batch_ids)).drop("batch")


def summarize_index(index: ChunkIndex) -> DataFrame:
    """Return the page count and the indexed block, chunk and token counts for each archived document."""
    page_counts = (
        read_archived_pages(index).groupBy("doc_id").agg(count("*").alias("pages"))
    )
    index_counts = (
        index.chunks()
        .groupBy("doc_id")
        .agg(
            expr("count_if(chunk_no = 1) as blocks"),
            count("*").alias("chunks"),
            F.sum("token_count").alias("tokens"),
        )
    )
    return page_counts.join(index_counts, "doc_id", "left").fillna(0)
