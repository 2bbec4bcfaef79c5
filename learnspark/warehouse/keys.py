"""Surrogate key generation for incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from learnspark.operators.ranking import add_shuffled_positions
from learnspark.warehouse.schema import MONTH_COLUMN, TABLES, Warehouse, with_month

STUDENTS_PER_BUCKET = 1 << 22


def get_max_value(df: DataFrame, column: str) -> int:
    """Return the maximum value of `column`, or 0 if it has no values, as before the first load."""
    return df.agg(F.max(column)).first()[0] or 0


def with_surrogate_keys(df: DataFrame, table_name: str, max_key: int) -> DataFrame:
    """Assign consecutive surrogate keys to new rows of `table_name`, starting at `max_key + 1`."""
    spec = TABLES[table_name]
    numbered_df = add_shuffled_positions(df, spec.natural_key, seed=0)
    return numbered_df.select(
        (col("position") + max_key).alias(spec.primary_key), *df.columns
    )


def repartition_facts(facts: DataFrame, table_name: str) -> DataFrame:
    """Cluster facts by month and student key range to reduce the file count and enable data skipping.

    Unlike range partitioning, this requires no sampling. Spark splits any bucket that is too large.
    """
    date_key_column = TABLES[table_name].dated_by
    bucket = expr(f"student_key div {STUDENTS_PER_BUCKET}")
    rebalanced_df = (
        with_month(facts, date_key_column)
        .withColumn("_run", bucket)
        .hint("rebalance", MONTH_COLUMN, "_run")
        .drop("_run")
    )
    return rebalanced_df.sortWithinPartitions(
        MONTH_COLUMN, "student_key", date_key_column
    )


def insert_new_rows(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    """Append rows with a new natural key, assigning them surrogate keys. Existing rows are never rewritten."""
    spec = TABLES[table_name]
    existing_df = warehouse.table(table_name)
    max_key = get_max_value(existing_df, spec.primary_key)
    new_df = df.join(existing_df, spec.natural_key, "left_anti") if max_key else df
    keyed_df = with_surrogate_keys(new_df, table_name, max_key)
    warehouse.append(
        table_name,
        repartition_facts(keyed_df, table_name) if spec.dated_by else keyed_df,
    )
