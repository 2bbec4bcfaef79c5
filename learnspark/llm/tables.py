"""Corpus table schemas and reader. Each table is a Parquet file or folder `NAME.parquet` in one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnspark.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(source_dir, table_name)
    )
