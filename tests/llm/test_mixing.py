import numpy as np
import pytest
from pyspark.sql.functions import col

from learnspark.llm import mixing
from learnspark.llm.mixing import (
    MixingPolicy,
    mix_sources,
    plan_mixture,
    solve_exponent,
)
from learnspark.llm.queries import source_mixture
from learnspark.operators.bounded import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, frame

SIZES = np.array([9000.0, 900.0, 90.0, 10.0])
SCHEMA = "doc_id bigint, source string, size bigint"


def expected_weights(policy):
    raw_weights = SIZES ** solve_exponent(SIZES, np.ones(4), policy)
    return raw_weights / raw_weights.sum()


def assert_budgets_consumed_by_epoch(plan, doc_counts):
    for source, group in plan.sort_values("source_offset").groupby("source"):
        assert list(group.source_offset) == list(
            group.n_tokens.cumsum() - group.n_tokens
        )
        assert (
            group.source_offset.max()
            < group.source_budget.iloc[0]
            <= group.n_tokens.sum()
        )
        assert (
            group.epoch.is_monotonic_increasing
            and not group.duplicated(["doc_id", "epoch"]).any()
        )
        assert set(group.groupby("epoch").size()[:-1]) <= {doc_counts[source]}


def test_bisection_reaches_target_entropy_or_epoch_limit():
    weights = expected_weights(MixingPolicy(entropy_bits=1.5, max_epochs=1000))
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.5)
    assert max(
        expected_weights(MixingPolicy(entropy_bits=1.5)) * SIZES.sum() / SIZES
    ) == pytest.approx(4)
    assert expected_weights(
        MixingPolicy(entropy_bits=9, max_epochs=1000)
    ) == pytest.approx([0.25] * 4)
    for proportional_policy in (
        MixingPolicy(entropy_bits=0),
        MixingPolicy(token_budget=10**9),
    ):
        assert expected_weights(proportional_policy) == pytest.approx(
            SIZES / SIZES.sum()
        )


def test_token_shares_match_mixture_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS_PER_BUCKET", 5)
    source_expr = "case when id % 20 = 0 then 'rare' when id % 4 = 0 then 'usual' else 'hot' end as source"
    docs = spark.range(4000).selectExpr(
        "id as doc_id", source_expr, "1 + id % 37 as size"
    )
    policy = MixingPolicy(block_tokens=300)
    plan_df = plan_mixture(docs, col("size"), policy)
    plan = frame(plan_df)
    assert_budgets_consumed_by_epoch(plan, {"rare": 200, "usual": 800, "hot": 3000})
    assert plan.groupby("source").epoch.max().to_dict() == {
        "hot": 0,
        "usual": 1,
        "rare": 3,
    }
    for segment in (plan, plan[plan.position < 0.1]):
        shares = segment.groupby("source").n_tokens.sum() / segment.n_tokens.sum()
        assert list(shares) == pytest.approx(
            list(plan.groupby("source").weight.first()), abs=0.005
        )
    block_orders = (
        plan[plan.source == "rare"]
        .sort_values("position")
        .groupby("epoch")
        .block_no.unique()
    )
    assert sorted(block_orders[0]) == sorted(block_orders[1]) and list(
        block_orders[0]
    ) != list(block_orders[1])
    assert_rows(
        plan_mixture(docs.repartition(3), col("size"), policy), plan_df.collect()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, 5),
        (None, "a", 7),
        (2, "a", 10**9),
        (3, "a", 4),
        (3, "a", 4),
        (4, "b", 0),
        (5, "a", None),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "key", "epoch", "n_tokens", "row"
    )
    two_epoch_policy = MixingPolicy(entropy_bits=0, max_epochs=2, token_budget=10**12)
    mixed = mix_sources(docs, col("size"), two_epoch_policy)
    assert mixed.columns == [*docs.columns, "position"]
    expected = [(*row, "mine", epoch) for row in rows[:5] for epoch in (0, 1)]
    assert_rows(mixed.select("doc_id", "source", "size", "key", "epoch"), expected)


def test_handles_empty_input(spark):
    assert mix_sources(create_local_df(spark, [], SCHEMA), col("size")).count() == 0


def test_sample_corpus_mixture_meets_source_budgets(spark, small_sample):
    plan = frame(source_mixture(spark, small_sample))
    doc_counts = frame(
        spark.read.parquet(f"{small_sample}/documents.parquet")
    ).source.value_counts()
    assert_budgets_consumed_by_epoch(plan, doc_counts)
    assert (
        plan.groupby("source").weight.first().sum() == pytest.approx(1)
        and 0 < plan.exponent[0] < 1
    )
