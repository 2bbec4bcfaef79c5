"""Idempotent loaders for the four dimension tables. Each inserts only missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from learnspark.functions.dates import date_key
from learnspark.operators.bounded import union_all
from learnspark.warehouse.keys import get_max_value, insert_new_rows
from learnspark.warehouse.schema import Warehouse


def build_calendar(*tables: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest value of any date column, with ISO week numbers."""
    bounds_df = union_all(
        table.selectExpr(f"min({column}) as first_day", f"max({column}) as last_day")
        for table in tables
        for column, dtype in table.dtypes
        if dtype == "date"
    )
    date_range_df = bounds_df.selectExpr(
        "sequence(min(first_day), max(last_day)) as days"
    )
    dates = date_range_df.select(explode("days").alias("full_date")).withColumn(
        "date_key", date_key("full_date")
    )
    return dates.selectExpr(
        "date_key",
        "full_date",
        "tinyint(day(full_date)) as day_of_month",
        "tinyint(month(full_date)) as month_number",
        "date_format(full_date, 'MMMM') as month_name",
        "tinyint(quarter(full_date)) as quarter_number",
        "smallint(year(full_date)) as year_number",
        "tinyint(weekofyear(full_date)) as week_of_year",
        "weekday(full_date) >= 5 as is_weekend",
    )


def load_dates(warehouse: Warehouse, *tables: DataFrame) -> None:
    """Extend the date dimension, without gaps, to cover every date in `tables`."""
    existing_df = warehouse.table("dim_date")
    warehouse.append(
        "dim_date",
        build_calendar(*tables, existing_df).join(existing_df, "date_key", "left_anti"),
    )


def load_students(
    warehouse: Warehouse, students: DataFrame, load_no: int | None = None
) -> None:
    """Insert new students tagged with `load_no`, which defaults to the highest stored load number plus one."""
    if load_no is None:
        load_no = get_max_value(warehouse.table("dim_student"), "load_no") + 1
    dimension_df = students.select(
        "student_id",
        date_key("date_registered").alias("registration_date_key"),
        col("date_registered").alias("registration_date"),
        lit(load_no).alias("load_no"),
    )
    insert_new_rows(warehouse, "dim_student", dimension_df)


def load_plans(
    warehouse: Warehouse, purchases: DataFrame, attributes: DataFrame | None = None
) -> None:
    """Insert new plans, with name, billing period and price from `attributes` where available."""
    insert_new_rows(
        warehouse, "dim_plan", _build_dimension_rows(purchases, "plan_id", attributes)
    )


def load_courses(
    warehouse: Warehouse, viewings: DataFrame, attributes: DataFrame | None = None
) -> None:
    """Insert new courses, with name and track from `attributes` where available."""
    insert_new_rows(
        warehouse,
        "dim_course",
        _build_dimension_rows(viewings, "course_id", attributes),
    )


def _build_dimension_rows(
    events: DataFrame, natural_key: str, attributes: DataFrame | None
) -> DataFrame:
    keys_df = events.select(natural_key).filter(f"{natural_key} is not null").distinct()
    return (
        keys_df if attributes is None else keys_df.join(attributes, natural_key, "left")
    )
