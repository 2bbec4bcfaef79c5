"""Build training batches from raw documents: remove toxic text, boilerplate and near-duplicates, then mix and pack.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the source directory, and processes the full output of the
previous stage. All stages except the last preserve the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from learnspark.llm.boilerplate import drop_boilerplate_lines
from learnspark.llm.length_buckets import plan_batches
from learnspark.llm.mixing import mix_sources
from learnspark.llm.queries import train_toxicity_tagger
from learnspark.llm.simhash import drop_near_duplicates
from learnspark.llm.tables import read_corpus_table
from learnspark.llm.tokenizer import Vocabulary
from learnspark.llm.toxicity import drop_toxic
from learnspark.session import new_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity tagger trained on the source's labels.

    Null and empty texts are kept. If the source has no labels, all documents are kept.
    """
    return drop_toxic(docs, train_toxicity_tagger(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute `n_chars`. Keeps all rows, even if null or left empty."""
    cleaned_df = drop_boilerplate_lines(docs, col("source"), count_lines=False)
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source; texts with no tokens are dropped."""
    return mix_sources(
        docs, Vocabulary.load(spark).token_count("text"), keep_order=False
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to every sequence, including those of duplicate and empty rows."""
    return plan_batches(docs, Vocabulary.load(spark).token_count("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, writing each result to shared scratch storage and reading it back."""
    scratch_dir = new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
