"""Running totals and ranks over groups too large for one window partition.

Rows are range-bucketed by sort order. A window function runs within each bucket, and its result is
offset by the totals of the preceding buckets, which are aggregated to one row each.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from learnspark.functions.numbers import seeded_hash
from learnspark.session import materialize, get_task_count

BUCKET_COLUMN = "_bucket"
BUCKETS_PER_TASK = 8


def add_running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """For each entry in `sum_exprs`, add its running total as NAME and its group total as NAME_total.

    `BUCKET_COLUMN` must be non-decreasing when sorted by `order_by`, and `group_cols` must not contain nulls.
    """
    bucket_keys = [*group_cols, BUCKET_COLUMN]
    group_window = Window.partitionBy(*group_cols).orderBy(BUCKET_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in sum_exprs
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_exprs),
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(f"_before_{name}") + F.sum(expr).over(bucket_window)
        for name, expr in sum_exprs.items()
    }
    return (
        bucketed_df.join(offsets, bucket_keys)
        .withColumns(running_totals)
        .drop(BUCKET_COLUMN, *(f"_before_{name}" for name in sum_exprs))
    )


def add_shuffled_positions(
    df: DataFrame, key: str, seed: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows in a seeded random order, adding a 1-based `position` and the group size `position_total`.

    The order depends only on the seed, the group and the unique `key`.
    """
    sort_hash = seeded_hash(seed, *group_cols, key)
    bucket_bits = math.ceil(
        math.log2(BUCKETS_PER_TASK * get_task_count(df.sparkSession))
    )
    return add_running_totals(
        df.withColumn(BUCKET_COLUMN, shiftright(sort_hash, 64 - bucket_bits)),
        group_cols,
        [sort_hash, key],
        {"position": lit(1)},
    )


def add_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into roughly equal-sized buckets and add the bucket ID as `BUCKET_COLUMN`.

    Range boundaries are sampled, so the result is materialized to ensure every consumer sees the same buckets.
    """
    partitioned = df.repartitionByRange(
        get_task_count(df.sparkSession), *group_cols, *order_by
    )
    return materialize(partitioned.withColumn(BUCKET_COLUMN, spark_partition_id()))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with the row number in `rank_no`.

    Spark also applies the window limit before the shuffle, so each task shuffles at most `n` rows even for a huge group.
    """
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= n)
