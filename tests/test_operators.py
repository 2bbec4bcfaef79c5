from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from learnspark.operators import blocks
from learnspark.operators.bounded import (
    SizeLimitError,
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from learnspark.operators.joins import skew_aware_join, skew_aware_except_all
from learnspark.operators.quantiles import exact_quantiles
from learnspark.operators.ranking import (
    add_range_buckets,
    add_running_totals,
    add_shuffled_positions,
)
from learnspark.operators.vectors import map_vectors
from tests.support import assert_rows, frame

QUANTILE_LEVELS = [0.0, 0.001, 0.25, 0.5, 0.95, 1.0]


@pytest.mark.parametrize("listed", [20_000, 5])
def test_quantiles_are_exact_regardless_of_scan_count(spark, listed):
    columns = {
        "spread": "exp(hash(id) / 2e8)",
        "one hot value": "if(id % 3 = 0, 5d, hash(id) / 1e8)",
        "two values": "id % 2",
        "gaps": "case when id < 3 then id when id % 2 = 0 then double('nan') end",
        "single": "if(id = 7, -2.5d, null)",
    }
    df = spark.range(60_001, numPartitions=5)
    values = frame(
        df.selectExpr(*(f"double({sql}) as `{name}`" for name, sql in columns.items()))
    )
    actual = exact_quantiles(df, columns | {"nothing": "null"}, QUANTILE_LEVELS, listed)
    assert actual.pop("nothing") == [None] * len(QUANTILE_LEVELS)
    assert actual == {
        name: pytest.approx(np.nanquantile(values[name], QUANTILE_LEVELS), rel=1e-12)
        for name in columns
    }


def test_running_totals_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id % 2 as half", "sqrt(id) as value", "id % 7 as amount"
    )
    partition_by = ["half"]
    order_by = [desc("value")]
    actual_df = add_running_totals(
        add_range_buckets(df, partition_by, order_by),
        partition_by,
        order_by,
        {"run": col("amount")},
    )
    expected_df = df.selectExpr(
        "value",
        "sum(amount) over (partition by half order by value desc) a",
        "sum(amount) over (partition by half) b",
    )
    assert_rows(actual_df.select("value", "run", "run_total"), expected_df.collect())


def test_shuffled_positions_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(1000).selectExpr("id", "int(id < 10) as rare")
    baseline, repartitioned, reseeded = (
        dict(
            add_shuffled_positions(input_df, "id", seed, ["rare"])
            .select("id", "position")
            .collect()
        )
        for input_df, seed in ((df, 1), (df.repartition(13), 1), (df, 2))
    )
    assert sorted(baseline.values()) == sorted([*range(1, 11), *range(1, 991)])
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_matches_plain_join_and_distributes_hot_key(spark, how):
    fact_df = spark.range(6000, numPartitions=8).selectExpr(
        "case id % 3 when 0 then 5 when 1 then id end as key"
    )
    dimension_df = (
        spark.range(3000).selectExpr("id as key", "-id as value").hint("merge")
    )
    joined_df = skew_aware_join(fact_df, dimension_df, "key", how, hot_rows=500)
    assert Counter(joined_df.collect()) == Counter(
        fact_df.join(dimension_df, "key", how).collect()
    )

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_counts_df = (
            joined_df.select("key", spark_partition_id().alias("task"))
            .groupBy("key", "task")
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] <= 1000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_skew_aware_except_all_returns_multiset_difference(spark):
    left_df = create_local_df(
        spark, [(1,)] * 12 + [(2,), (3,), (None,), (None,)], "value int"
    )
    right_df = create_local_df(spark, [(1,), (1,), (2,), (2,), (None,)], "value int")
    assert_rows(
        skew_aware_except_all(left_df, right_df, copies_per_task=3),
        [(1,)] * 10 + [(3,), (None,)],
    )


def test_size_checks_never_truncate(spark):
    with pytest.raises(SizeLimitError, match="at most 9 things"):
        collect_bounded(spark.range(10), "things", limit=9)
    assert len(collect_bounded(spark.range(10), "things", limit=10)) == 10
    assert [
        broadcast_if_small(spark.range(10), limit).count() for limit in (9, 10)
    ] == [10, 10]


@pytest.mark.parametrize(
    "vectors", [[None, [1.0, 2.0], None, [3.0, 4.0]], [None, None]]
)
def test_map_vectors_preserves_nulls(spark, vectors):
    df = create_local_df(
        spark, [(vector,) for vector in vectors], "vector array<double>"
    ).coalesce(1)
    doubled_df = df.select(
        map_vectors(lambda matrix: 2 * matrix, "vector", "array<double>")
    )
    assert [row[0] for row in doubled_df.collect()] == [
        vector and [2 * x for x in vector] for vector in vectors
    ]


def make_vector_df(spark, id_column, vectors, scopes):
    rows = [(i, int(scopes[i]), vector.tolist()) for i, vector in enumerate(vectors)]
    return create_local_df(
        spark, rows, f"{id_column} bigint, scope int, vector array<double>"
    )


def test_block_join_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 200)
    df = spark.range(1200).selectExpr("id", "id % 300 as cell")
    side = blocks.BlockJoinSide(df, "id", 100)
    schema = df.select("id").schema.toNullable()
    result_df = blocks.apply_to_block_pairs(
        side, side, ["cell"], lambda left, right: left.select(["id"]), schema
    )
    assert result_df.rdd.getNumPartitions() == 12
    assert_rows(result_df, [(n,) for n in range(1200)])
