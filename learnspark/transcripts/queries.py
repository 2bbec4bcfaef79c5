"""Transcript processing queries over the page and passage tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnspark.functions.text import word_count
from learnspark.session import new_scratch_dir
from learnspark.sources.tables import read_table
from learnspark.transcripts.blocks import split_blocks
from learnspark.transcripts.chunks import Chunking, chunk_pages
from learnspark.transcripts.cleaning import WORD_FIXES, WordFixes, clean_text
from learnspark.transcripts.embedding import TextEncoder, embed, hashed_bag_of_words
from learnspark.transcripts.index import ChunkIndex
from learnspark.transcripts.tokens import WORDS, byte_pair_tokenizer


def split_transcript_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split transcripts at their headers into blocks tagged with section, lecture and topic."""
    return split_blocks(read_table(spark, sf_dir, "transcript_pages"))


def clean_transcript_text(
    spark: SparkSession, sf_dir: str, corrections: WordFixes = WORD_FIXES
) -> DataFrame:
    """Deduplicate pages, normalize whitespace and punctuation, and correct mistranscribed words."""
    return (
        read_table(spark, sf_dir, "transcript_pages")
        .distinct()
        .withColumn("text", clean_text("text", corrections))
    )


def chunk_cleaned_blocks(
    spark: SparkSession, sf_dir: str, corrections: WordFixes = WORD_FIXES
) -> DataFrame:
    """Split cleaned blocks into overlapping chunks by word count."""
    chunks = chunk_pages(
        read_table(spark, sf_dir, "transcript_pages"), Chunking(WORDS, corrections)
    )
    return chunks.withColumnRenamed("token_count", "word_count")


def embed_passages(
    spark: SparkSession, sf_dir: str, encoder: TextEncoder = hashed_bag_of_words
) -> DataFrame:
    """Recompute the embedding of every stored passage, as required when the encoder changes."""
    num_words = word_count("text").alias("word_count")
    embedding = embed("text", encoder).alias("embedding")
    return read_table(spark, sf_dir, "course_passages").select(
        "passage_id", num_words, embedding
    )


def build_transcript_index(
    spark: SparkSession, sf_dir: str, encoder: TextEncoder = hashed_bag_of_words
) -> DataFrame:
    """Build the transcript search index and return its overlapping token chunks with tags and embeddings."""
    return build_index(spark, sf_dir, encoder).chunks()


def build_index(
    spark: SparkSession, source: str, encoder: TextEncoder = hashed_bag_of_words
) -> ChunkIndex:
    """Build an index of all transcripts in `source` under the shared scratch directory."""
    index = ChunkIndex(
        spark,
        new_scratch_dir(spark, "index"),
        Chunking(byte_pair_tokenizer(spark)),
        encoder,
    )
    index.replace_documents(read_table(spark, source, "transcript_pages"))
    return index
