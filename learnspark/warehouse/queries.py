"""Warehouse table and report queries, each built in a new warehouse from a directory of operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnspark.session import new_scratch_dir
from learnspark.sources.tables import (
    STUDENT_TABLE_NAMES,
    read_student_tables,
    read_table,
)
from learnspark.warehouse import reports
from learnspark.warehouse.audit import SOURCE_CONSTRAINTS, count_violations
from learnspark.warehouse.dimensions import load_courses, load_dates, load_plans
from learnspark.warehouse.load import load_star_schema
from learnspark.warehouse.schema import Warehouse


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the date dimension, covering every date in the operational tables."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    load_dates(
        warehouse, *(read_table(spark, sf_dir, name) for name in STUDENT_TABLE_NAMES)
    )
    return warehouse.table("dim_date")


def dim_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the plan dimension, with a surrogate key for every purchased plan."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    load_plans(warehouse, read_table(spark, sf_dir, "student_purchases"))
    return warehouse.table("dim_plan")


def dim_course(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the course dimension, with a surrogate key for every watched course."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    load_courses(warehouse, read_table(spark, sf_dir, "student_video_watched"))
    return warehouse.table("dim_course")


def fact_watch_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the watch events fact table, with natural keys alongside its surrogate keys."""
    facts = reports.with_natural_ids(
        _load_star_for_fact(spark, sf_dir, "fact_watch_events"), "fact_watch_events"
    )
    key_columns = (
        "watch_event_key",
        "student_key",
        "course_key",
        "student_id",
        "course_id",
        "watch_date_key",
    )
    return facts.select(*key_columns, "seconds_watched", "watch_events_count")


def fact_certificates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the certificates fact table, with natural keys alongside its surrogate keys."""
    facts = reports.with_natural_ids(
        _load_star_for_fact(spark, sf_dir, "fact_certificates"), "fact_certificates"
    )
    return facts.select(
        "certificate_id",
        "certificate_fact_key",
        "student_key",
        "student_id",
        "issue_date_key",
        "certificates_count",
    )


def course_engagement_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly viewer counts and watch time per course."""
    return reports.course_engagement_by_month(
        _load_star_for_fact(spark, sf_dir, "fact_watch_events")
    )


def plan_refunds_by_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarterly purchase, buyer and refund counts per plan."""
    return reports.plan_refunds_by_quarter(
        _load_star_for_fact(spark, sf_dir, "fact_purchases")
    )


def constraint_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the source rows that violate each warehouse constraint and so are dropped or repaired on load."""
    return count_violations(
        {name: read_table(spark, sf_dir, name) for name in SOURCE_CONSTRAINTS},
        SOURCE_CONSTRAINTS,
    )


def _load_star_for_fact(spark: SparkSession, source: str, fact_name: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    load_star_schema(warehouse, read_student_tables(spark, source), [fact_name])
    return warehouse
