"""Reports on the star schema. Facts are aggregated by surrogate key before course and plan ids are joined in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from learnspark.functions.numbers import rounded_ratio
from learnspark.operators.joins import join_dimension
from learnspark.warehouse.schema import TABLES, Warehouse


def with_natural_ids(warehouse: Warehouse, fact_name: str) -> DataFrame:
    """Return a fact table with its student, course and plan natural keys looked up from the dimensions."""
    facts = warehouse.table(fact_name).select(*TABLES[fact_name].names)
    for foreign_key, dimension in TABLES[fact_name].points_to.items():
        if dimension != "dim_date":
            lookup_df = warehouse.table(dimension).select(
                foreign_key, TABLES[dimension].natural_key
            )
            facts = join_dimension(facts, lookup_df, foreign_key, "left")
    return facts


def course_engagement_by_month(warehouse: Warehouse) -> DataFrame:
    """Aggregate watch events, distinct viewers and watch time by course and calendar month."""
    dates = warehouse.table("dim_date").selectExpr(
        "date_key as watch_date_key",
        "int(year_number) year_number",
        "int(month_number) month_number",
        "is_weekend",
    )
    viewings = join_dimension(
        warehouse.table("fact_watch_events"), dates, "watch_date_key"
    )
    monthly_df = viewings.groupBy("course_key", "year_number", "month_number").agg(
        F.sum("watch_events_count").alias("watch_events"),
        count_distinct("student_key").alias("students"),
        F.sum("seconds_watched").alias("seconds_watched"),
        expr("sum(if(is_weekend, seconds_watched, 0)) as weekend_seconds"),
    )
    return monthly_df.join(warehouse.table("dim_course"), "course_key").select(
        "course_id", *monthly_df.columns[1:]
    )


def plan_refunds_by_quarter(warehouse: Warehouse) -> DataFrame:
    """Aggregate purchases, buyers and refunds by plan and quarter. Null plans and dates form their own groups."""
    dates = warehouse.table("dim_date").selectExpr(
        "date_key as purchase_date_key",
        "int(year_number) year_number",
        "int(quarter_number) quarter_number",
    )
    purchases = join_dimension(
        warehouse.table("fact_purchases"), dates, "purchase_date_key", "left"
    )
    quarterly_df = purchases.groupBy("plan_key", "year_number", "quarter_number").agg(
        F.sum("purchase_count").alias("purchases"),
        count_distinct("student_key").alias("buyers"),
        F.sum("refund_count").alias("refunds"),
        rounded_ratio("sum(refund_count)", "sum(purchase_count)", 4).alias(
            "refund_rate"
        ),
    )
    return quarterly_df.join(warehouse.table("dim_plan"), "plan_key", "left").select(
        "plan_id", *quarterly_df.columns[1:]
    )
