"""Evaluation queries over the holdout scores of previously trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from learnspark.sources.tables import read_table

MODEL_KEY_COLUMNS = ("model", "backend")


def _read_valid_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        read_table(spark, source_dir, "holdout_scores")
        .dropna(subset="score")
        .distinct()
    )
