from dataclasses import replace
from itertools import combinations
from math import comb
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count
from learnspark.explain import importance, queries
from learnspark.explain.sampled_shapley import (
    select_background_rows,
    sampled_shapley_values,
)
from learnspark.explain.tree_shapley import tree_shapley_values
from learnspark.features.engineered import INPUT_COLUMNS, MEASURES
from learnspark.models.starter import STARTER_RULES, build_starter_model
from learnspark.session import materialize
from learnspark.sources.tables import read_table
from tests.support import load_complete_learners, frame, starter_probability

WATCH_TIME_FEATURES = ("num__minutes_watched", "num__engagement_score")


def exact_shapley_values(features, value_fn):
    """Compute each feature's exact Shapley value by enumerating all coalitions."""
    sizes = range(len(features) + 1)
    payoffs = {
        frozenset(coalition): value_fn(coalition)
        for size in sizes
        for coalition in combinations(features, size)
    }
    return {
        feature: sum(
            (payoffs[coalition | {feature}] - payoff)
            / (len(features) * comb(len(features) - 1, len(coalition)))
            for coalition, payoff in payoffs.items()
            if feature not in coalition
        )
        for feature in features
    }


def shapley_values_by_learner(shapley_df):
    """Pivot Shapley values to learners by features, asserting that each row sums to prediction minus base value."""
    rows = frame(shapley_df)
    pivoted = rows.pivot(index="row_id", columns="feature", values="shapley_value")
    expected_sums = (rows.prediction - rows.base_value).groupby(rows.row_id).first()
    np.testing.assert_allclose(pivoted.sum(axis=1), expected_sums, atol=1e-9)
    return pivoted


def test_tree_shapley_matches_exact_values(spark, source):
    learners = load_complete_learners(source)

    def expectation(node, node_rows, coalition):
        if not isinstance(node, tuple):
            return np.full(len(learners), node)
        name, threshold, left, right = node
        goes_left = node_rows[name] <= threshold
        left_weight = (
            learners[name] <= threshold
            if name in coalition
            else goes_left.mean() if len(node_rows) else 0.5
        )
        left_value = expectation(left, node_rows[goes_left], coalition)
        right_value = expectation(right, node_rows[~goes_left], coalition)
        return left_weight * left_value + (1 - left_weight) * right_value

    values = shapley_values_by_learner(queries.tree_shapley_values(spark, source))
    assert set(values) == {
        "minutes_watched",
        "practice_exams_passed",
        "days_on_platform",
    }
    for name, exact in exact_shapley_values(
        list(values), lambda coalition: expectation(STARTER_RULES, learners, coalition)
    ).items():
        np.testing.assert_allclose(values[name], exact, atol=1e-12)


def test_sampled_shapley_approximates_exact_values(spark, source):
    learners = load_complete_learners(source)
    background = learners.head(300)
    sampled = learners.sample(25, random_state=0)
    repeated = sampled.loc[sampled.index.repeat(len(background))]
    tiled_background = background.iloc[
        np.tile(np.arange(len(background)), len(sampled))
    ]

    def coalition_value(coalition):
        masked_rows = tiled_background.assign(
            **{name: repeated[name].to_numpy() for name in coalition}
        )
        return (
            starter_probability(masked_rows)
            .to_numpy()
            .reshape(len(sampled), -1)
            .mean(axis=1)
        )

    values = shapley_values_by_learner(queries.sampled_shapley_values(spark, source))
    assert values.shape == (len(learners), len(INPUT_COLUMNS))
    for name, exact in exact_shapley_values(INPUT_COLUMNS, coalition_value).items():
        np.testing.assert_allclose(values.loc[sampled.row_id, name], exact, atol=0.01)


@pytest.mark.parametrize("folder", ["small_sample", "awkward"])
def test_permutation_importance_approximates_expected_value(spark, request, folder):
    source = request.getfixturevalue(folder)
    learners = load_complete_learners(source)

    def accuracy(rows):
        return ((starter_probability(rows) >= 0.5) == rows.purchased).mean()

    results = {
        row.feature: row
        for row in queries.permutation_importance(spark, source).collect()
    }
    assert set(results) == set(INPUT_COLUMNS)
    assert (
        results["student_country"].importance
        == results["minutes_spent_on_exams"].importance
        == 0
    )
    repeated_learners = learners.loc[learners.index.repeat(len(learners))]
    for name, row in results.items():
        permuted = repeated_learners.assign(
            **{name: np.tile(learners[name], len(learners))}
        )
        assert row.baseline_accuracy == pytest.approx(accuracy(learners))
        assert row.importance == pytest.approx(
            accuracy(learners) - accuracy(permuted), abs=0.5 / len(learners) ** 0.5
        )


def test_sampled_shapley_deduplicates_model_inputs_across_permutations(spark):
    measure_exprs = (f"id % {n + 2} as {name}" for n, name in enumerate(MEASURES))
    learners_df = spark.range(50).selectExpr(
        "id as row_id", "'DE' as student_country", *measure_exprs
    )
    observation = Observation()
    counting_model = SimpleNamespace(
        transform=lambda df: build_starter_model().transform(
            df.observe(observation, count("*"))
        )
    )
    values = shapley_values_by_learner(
        materialize(
            sampled_shapley_values(counting_model, learners_df, learners_df, walks=600)
        )
    )
    assert sum(observation.get.values()) < 0.5 * 50 * 600 * (len(INPUT_COLUMNS) + 1)
    assert not values[["student_country", "minutes_spent_on_exams"]].to_numpy().any()
