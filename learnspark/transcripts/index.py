"""The search index: a Parquet table of chunks and embeddings that supports per-document upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, lit, pmod, struct, transform

from learnspark.operators.joins import join_dimension
from learnspark.sources import storage
from learnspark.sources.journal import JournaledTable
from learnspark.sources.upsert import PartitionedTable
from learnspark.transcripts.blocks import TAG_COLUMNS
from learnspark.transcripts.chunks import Chunking, chunk_pages
from learnspark.transcripts.embedding import TextEncoder, embed, hashed_bag_of_words

SHARD_COLUMN = "shard"
DEFAULT_SHARDS = 16
CHUNK_ID_TYPE = "struct<doc_id: bigint, block_no: int, chunk_no: int>"
INDEX_SCHEMA = (
    "doc_id bigint, block_no int, chunk_no int, section string, lecture string, topic string, token_count int, "
    f"text string, embedding array<float>, {SHARD_COLUMN} int"
)


@dataclass(frozen=True)
class ChunkIndex:
    """A chunk index, hash-partitioned by `doc_id` into `shards` partitions.

    A refresh writes only the chunks of the documents being replaced. The chunking settings, encoder
    and shard count must stay the same for the lifetime of an index.
    """

    spark: SparkSession
    location: str
    chunking: Chunking = Chunking()
    encoder: TextEncoder = hashed_bag_of_words
    shards: int = DEFAULT_SHARDS

    def replace_documents(self, pages: DataFrame) -> None:
        """Index documents, replacing their existing chunks. `pages` must contain every page of each document."""
        self._keep_layout()
        shard = pmod(F.hash("doc_id"), lit(self.shards))
        chunks = chunk_pages(pages, self.chunking).withColumns(
            {"embedding": embed("text", self.encoder), SHARD_COLUMN: shard}
        )
        self._table.upsert(chunks, outdated=pages.withColumn(SHARD_COLUMN, shard))

    def chunks(self) -> DataFrame:
        """Return all stored chunks with their tags and embeddings."""
        return self._table.read().drop(SHARD_COLUMN)

    def as_passages(self, doc_collections: DataFrame) -> DataFrame:
        """Return one retrieval passage per chunk and collection. `doc_collections` maps `doc_id` to `collection_id`."""
        joined_df = join_dimension(
            self.chunks(),
            doc_collections.select("doc_id", "collection_id").dropna().distinct(),
            "doc_id",
        )
        passage_id = struct("doc_id", "block_no", "chunk_no").alias("passage_id")
        return joined_df.select(
            passage_id, "collection_id", *TAG_COLUMNS, "text", "embedding"
        )

    def require_built(self) -> None:
        storage.require_path(
            self.spark, f"{self.location}/layout.json", "transcript index"
        )

    def _keep_layout(self) -> None:
        """Record or validate the shard count. If it changed, upserts would look for old chunks in the wrong partition."""
        path = f"{self.location}/layout.json"
        if not storage.exists(self.spark, path):
            storage.write_json(self.spark, path, {"shards": self.shards})
        elif (
            stored_shards := storage.read_json(self.spark, path)["shards"]
        ) != self.shards:
            raise ValueError(
                f"The index at {self.location!r} has {stored_shards} shards, not {self.shards}"
            )

    @property
    def _table(self) -> JournaledTable:
        return JournaledTable(
            PartitionedTable(
                self.spark, f"{self.location}/chunks", INDEX_SCHEMA, SHARD_COLUMN
            ),
            ["doc_id"],
        )


def chunk_ids(passage_ids: Column | str) -> Column:
    """Format an array of chunk ids as a comma-separated string of `doc_id:block_no:chunk_no` values."""
    labels = transform(
        passage_ids,
        lambda chunk: concat_ws(":", chunk.doc_id, chunk.block_no, chunk.chunk_no),
    )
    return array_join(labels, ",")
