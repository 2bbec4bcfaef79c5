"""Joins and multiset differences that keep partitions balanced under key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from learnspark.operators.bounded import broadcast_if_small
from learnspark.session import spread, get_task_count

HOT_KEY_ROWS = 100_000
# Caps the number of salted keys. Any key beyond the cap holds at most 1/8 of an average task's rows.
HOT_KEYS_PER_TASK = 8
SAMPLED_ROWS_PER_HOT_KEY = 100
COPIES_PER_TASK = 1_000_000


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner, left or semi join to a table with few rows per `key`, salting the hot keys.

    Sampling is only used to detect hot keys; every row is joined. The salt comes from the input
    partition ID, so even duplicate rows are distributed and the salt is stable across task retries.
    """
    key_hash = xxhash64(key)
    sample_fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    key_counts = (
        facts.select(key)
        .sample(sample_fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    num_tasks = get_task_count(facts.sparkSession)
    hot_keys = (
        key_counts.filter(col("count") >= sample_fraction * hot_rows)
        .orderBy(desc("count"))
        .take(HOT_KEYS_PER_TASK * num_tasks)
    )
    if not hot_keys:
        return facts.join(dimension, key, how)
    is_hot = key_hash.isin([row.digest for row in hot_keys])
    num_salts = when(is_hot, num_tasks).otherwise(1)
    salted_facts = facts.withColumn("_salt", spark_partition_id() % num_salts)
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension, [key, "_salt"], how).drop("_salt")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow, persisted dimension, broadcasting it if small to avoid an extra scan and shuffle of the facts."""
    maybe_broadcast = broadcast_if_small(dimension)
    return (
        skew_aware_join(facts, dimension, key, how)
        if maybe_broadcast is dimension
        else facts.join(maybe_broadcast, key, how)
    )


def skew_aware_except_all(
    df: DataFrame, other: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Compute `exceptAll`, generating the copies of heavily duplicated rows across multiple tasks."""
    columns = df.columns
    signed = df.withColumn("_sign", lit(1)).unionByName(
        other.select(*columns, lit(-1).alias("_sign"))
    )
    net_counts = (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_copies"))
        .filter("_copies > 0")
    )
    chunks = net_counts.withColumn(
        "_first", expr(f"explode(sequence(1L, _copies, {copies_per_task}L))")
    )
    copy_index = expr(
        f"explode(sequence(_first, least(_first + {copies_per_task - 1}, _copies)))"
    )
    return (
        spread(chunks, *columns, "_first")
        .withColumn("_copy", copy_index)
        .select(*columns)
    )
