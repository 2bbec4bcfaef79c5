"""Data profiling queries for the tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnspark.features.engineered import LABEL, MEASURES
from learnspark.operators.bounded import union_all
from learnspark.profiling import summaries
from learnspark.sources.tables import read_table


def missing_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per column in the two tables used for model training."""
    return union_all(
        summaries.missing_counts(read_table(spark, sf_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("purchase_training", "onboarding_survey")
    )


def describe_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the moments, min, max and exact quartiles of the six learner measures."""
    return summaries.describe(read_table(spark, sf_dir, "purchase_training"), MEASURES)


def describe_watch_time_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize watch time per course, using approximate quartiles so the largest table is scanned only once."""
    watch_events = read_table(spark, sf_dir, "student_video_watched")
    return summaries.describe_groups(watch_events, "course_id", "seconds_watched")


def measure_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each learner measure."""
    return summaries.histograms(
        read_table(spark, sf_dir, "purchase_training"), MEASURES
    )
