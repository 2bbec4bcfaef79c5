"""KPI queries over a directory of operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnspark.kpi import metrics
from learnspark.sources.tables import read_student_tables, read_table


def conversion_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count registered students who watched, purchased or earned a certificate, by funnel stage."""
    return metrics.conversion_funnel(read_student_tables(spark, sf_dir))


def funnel_by_goal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the funnel per onboarding goal to compare conversion across goals."""
    return metrics.funnel_by_goal(
        read_student_tables(spark, sf_dir),
        read_table(spark, sf_dir, "onboarding_survey"),
    )


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort with viewing activity in each later month."""
    return metrics.cohort_retention(read_student_tables(spark, sf_dir))


def cohort_retention_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate cohort retention using HyperLogLog sketches."""
    return metrics.estimated_cohort_retention(read_student_tables(spark, sf_dir))


def time_to_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the time from registration to first valid purchase."""
    return metrics.time_to_purchase(read_student_tables(spark, sf_dir))


def purchase_week_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count students by weeks from registration to first purchase."""
    return metrics.purchase_week_buckets(read_student_tables(spark, sf_dir))


def student_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate certificates, watch time, purchases and refunds per registered student."""
    return metrics.student_rollup(read_student_tables(spark, sf_dir))


def certificate_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare watch time and purchases for certified and uncertified students."""
    return metrics.certificate_performance(read_student_tables(spark, sf_dir))
