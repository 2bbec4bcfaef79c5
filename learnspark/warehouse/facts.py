"""Loaders for the three fact tables. Dimensions must be loaded first; rows with an unknown student are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct

from learnspark.functions.dates import date_key
from learnspark.operators.joins import join_dimension, skew_aware_except_all
from learnspark.session import materialize
from learnspark.warehouse.keys import (
    get_max_value,
    insert_new_rows,
    repartition_facts,
    with_surrogate_keys,
)
from learnspark.warehouse.schema import Warehouse, with_month


def filter_valid_viewings(viewings: DataFrame) -> DataFrame:
    """Drop viewings with a null student, course or date, derive the date key, and fill null seconds with 0."""
    valid_df = viewings.filter(
        "student_id is not null and course_id is not null and date_watched is not null"
    )
    return valid_df.select(
        "student_id",
        "course_id",
        date_key("date_watched").alias("watch_date_key"),
        expr("coalesce(seconds_watched, 0) as seconds_watched"),
    )


def load_viewings(warehouse: Warehouse, viewings: DataFrame) -> None:
    """Load `fact_watch_events` so that it has one row per viewing in the full viewing log.

    Viewings have no natural key and may contain duplicates, so later loads append only the missing
    occurrences (EXCEPT ALL).
    """
    table_name = "fact_watch_events"
    warehouse.recover(table_name)
    courses = warehouse.table("dim_course").select("course_id", "course_key")
    facts = join_dimension(
        _with_student_keys(warehouse, filter_valid_viewings(viewings)),
        courses,
        "course_id",
    )
    facts = facts.select(
        "student_key", "course_key", "watch_date_key", "seconds_watched"
    )
    existing_df = warehouse.table(table_name)
    max_key = get_max_value(existing_df, "watch_event_key")
    new_facts = repartition_facts(
        skew_aware_except_all(facts, existing_df) if max_key else facts, table_name
    )
    # Each write task generates its own keys, which leaves gaps but avoids a global ranking of the largest table.
    surrogate_key = monotonically_increasing_id() + (max_key + 1)
    warehouse.append(
        table_name,
        new_facts.withColumns(
            {"watch_event_key": surrogate_key, "watch_events_count": lit(1)}
        ),
    )


def load_certificates(warehouse: Warehouse, certificates: DataFrame) -> None:
    """Insert new certificates into `fact_certificates`."""
    warehouse.recover("fact_certificates")
    facts = _with_student_keys(warehouse, certificates).select(
        "certificate_id",
        "student_key",
        date_key("date_issued").alias("issue_date_key"),
        lit(1).alias("certificates_count"),
    )
    insert_new_rows(warehouse, "fact_certificates", facts)


def merge_purchases(warehouse: Warehouse, purchases: DataFrame) -> DataFrame:
    """Upsert new and changed purchases (e.g. later refunds), preserving existing surrogate keys.

    Returns `purchase_id, merge_action` ('inserted' or 'updated') for the rows that were written.
    """
    table_name = "fact_purchases"
    warehouse.recover(table_name)
    facts = _build_purchase_facts(warehouse, purchases)
    existing_df = warehouse.table(table_name)
    max_key = get_max_value(existing_df, "purchase_key")
    if not max_key:
        insert_new_rows(warehouse, table_name, facts)
        return facts.selectExpr("purchase_id", "'inserted' as merge_action")

    row_struct = struct(*facts.columns)
    previous_df = existing_df.select(
        "purchase_id", "purchase_key", row_struct.alias("earlier")
    )
    diff_df = facts.join(previous_df, "purchase_id", "left").filter(
        ~row_struct.eqNullSafe(col("earlier"))
    )
    changes = materialize(diff_df.drop("earlier"))
    inserts = with_surrogate_keys(
        changes.filter("purchase_key is null").drop("purchase_key"), table_name, max_key
    )
    updates = changes.filter("purchase_key is not null")
    warehouse.upsert(
        table_name, with_month(inserts.unionByName(updates), "purchase_date_key")
    )
    return changes.selectExpr(
        "purchase_id", "if(purchase_key is null, 'inserted', 'updated') as merge_action"
    )


def _build_purchase_facts(warehouse: Warehouse, purchases: DataFrame) -> DataFrame:
    """Build purchase fact rows. Unlike the KPIs, the warehouse treats any non-null refund date as a refund."""
    plans = warehouse.table("dim_plan").select("plan_id", "plan_key")
    joined_df = join_dimension(
        _with_student_keys(warehouse, purchases), plans, "plan_id", "left"
    )
    return joined_df.select(
        "purchase_id",
        "student_key",
        "plan_key",
        date_key("date_purchased").alias("purchase_date_key"),
        date_key("date_refunded").alias("refund_date_key"),
        expr("date_refunded is not null as is_refunded"),
        expr("1 as purchase_count"),
        expr("int(date_refunded is not null) as refund_count"),
    )


def _with_student_keys(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    return join_dimension(
        events,
        warehouse.table("dim_student").select("student_id", "student_key"),
        "student_id",
    )
