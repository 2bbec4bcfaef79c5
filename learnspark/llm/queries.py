"""Queries that run each corpus operator with production settings on a full table in a source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from learnspark.llm.boilerplate import drop_boilerplate_lines
from learnspark.llm.inner_product_search import top_inner_products
from learnspark.llm.length_buckets import plan_batches
from learnspark.llm.mixing import plan_mixture
from learnspark.llm.quality import fit_quality, score_quality
from learnspark.llm.separator_scan import scan_token_files
from learnspark.llm.simhash import find_near_duplicate_groups
from learnspark.llm.spot_matching import find_similar_groups
from learnspark.llm.substring_dedup import remove_repeated_passages
from learnspark.llm.tables import read_corpus_table
from learnspark.llm.tokenizer import Vocabulary
from learnspark.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityTagger,
    fit_from_labels,
    score_toxicity,
)

# Holdout splits excluded from training, given as (modulus, remainder) of the CRC-32 of the document id.
TOXICITY_HOLDOUT, QUALITY_HOLDOUT = (4, 2), (3, 1)
QUALITY_THRESHOLD = 0.5
QUANTIZATION_STEPS = 256
QUERY_EVERY = 50
NEIGHBOURS = 5


def _is_holdout(modulus: int, remainder: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def _select_predictions(
    scored: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id",
        _is_holdout(*holdout).alias("held_out"),
        "score",
        predicted,
        *extra_columns,
    )


def train_toxicity_tagger(spark: SparkSession, source: str) -> ToxicityTagger:
    """Fit a toxicity tagger on the source's labels, excluding the holdout set."""
    labels = read_corpus_table(spark, source, "labels").filter(
        ~_is_holdout(*TOXICITY_HOLDOUT)
    )
    return fit_from_labels(read_corpus_table(spark, source, "documents"), labels)


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that appears in an earlier document."""
    return remove_repeated_passages(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    scored = score_toxicity(
        read_corpus_table(spark, source, "documents"),
        train_toxicity_tagger(spark, source),
    )
    return _select_predictions(scored, TOXICITY_HOLDOUT, TOXICITY_THRESHOLD)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture with smoothed source proportions."""
    return plan_mixture(
        read_corpus_table(spark, source, "documents"),
        Vocabulary.load(spark).token_count("text"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_corpus_table(spark, source, "documents")
    classifier = fit_quality(
        docs,
        read_corpus_table(spark, source, "labels").filter(
            ~_is_holdout(*QUALITY_HOLDOUT)
        ),
    )
    return _select_predictions(
        score_quality(docs, classifier), QUALITY_HOLDOUT, QUALITY_THRESHOLD
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Assign each sequence in the corpus to a bucket, batch and slot."""
    return plan_batches(
        read_corpus_table(spark, source, "documents"),
        Vocabulary.load(spark).token_count("text"),
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def spot_signature_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's spot signature digest and the smallest id in its group of similar documents."""
    return find_similar_groups(read_corpus_table(spark, source, "documents"))


def token_file_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the offset and length of each document in flat files of 16-bit token ids."""
    return scan_token_files(spark, source, Vocabulary.load(spark).end_of_document)


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document. The `source` column identifies the site."""
    docs = read_corpus_table(spark, source, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate_lines(docs, col("source"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """For every fiftieth embedding, return the top five other embeddings by inner product after quantization."""
    is_finite = "abs(double(x)) < double('inf')"
    quantized = f"transform(embedding, x -> if({is_finite}, floor({QUANTIZATION_STEPS} * double(x)), null)) as vector"
    vectors = read_corpus_table(spark, source, "embeddings").selectExpr(
        "vec_id as id", quantized
    )
    neighbours = top_inner_products(
        vectors.filter(col("id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")
