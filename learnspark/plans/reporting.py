"""Batch jobs that publish KPIs and load the warehouse from the student tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from learnspark.kpi import metrics
from learnspark.operators.bounded import union_all
from learnspark.session import run_concurrently
from learnspark.sources.formats import write_table
from learnspark.sources.tables import read_student_tables
from learnspark.warehouse.load import (
    check_constraints,
    load_star_schema,
    compute_table_totals,
)
from learnspark.warehouse.schema import Warehouse

# Report name -> (metric function, student count column, sort columns).
KPI_REPORTS = {
    "conversion_funnel": (metrics.conversion_funnel, "users", ["stage_order"]),
    "cohort_retention": (
        metrics.cohort_retention,
        "retained_users",
        ["cohort_month", "month_number"],
    ),
    "time_to_purchase": (
        metrics.time_to_purchase,
        "converted_students",
        ["converted_students"],
    ),
    "purchase_week_buckets": (
        metrics.purchase_week_buckets,
        "students",
        ["week_bucket"],
    ),
    "certificate_performance": (
        metrics.certificate_performance,
        "students",
        ["certificate_group"],
    ),
}


def publish_kpis(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Write the five KPI tables under `output_dir` and return the row and student counts of each written table."""
    tables = read_student_tables(spark, source_dir)

    def publish_report(name: str) -> DataFrame:
        metric_fn, count_col, sort_cols = KPI_REPORTS[name]
        report_df = write_table(
            metric_fn(tables).orderBy(sort_cols), f"{output_dir}/{name}"
        )
        return report_df.selectExpr(
            f"'{name}' as report",
            "count(*) as row_count",
            f"coalesce(sum({count_col}), 0) students",
        )

    return union_all(
        run_concurrently(spark, [partial(publish_report, name) for name in KPI_REPORTS])
    )


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    location: str,
    database: str | None = None,
    plans: DataFrame | None = None,
    courses: DataFrame | None = None,
    compact: bool = True,
) -> DataFrame:
    """Create or incrementally load the star schema at `location`, check its constraints, and return each table's totals.

    Disable `compact` for frequent small loads: purchase updates are then buffered in a journal until enough accumulate.
    """
    warehouse = Warehouse(spark, location, database)
    load_star_schema(
        warehouse, read_student_tables(spark, source_dir), plans=plans, courses=courses
    )
    if compact:
        warehouse.compact("fact_purchases")
    check_constraints(warehouse)
    return compute_table_totals(warehouse)
