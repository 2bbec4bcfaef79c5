"""Purchase model explanations for the learners in a source directory that have no missing inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnspark.explain import importance, sampled_shapley, tree_shapley
from learnspark.features.encoding import plain_preprocessing
from learnspark.features.engineered import drop_incomplete_rows
from learnspark.models.starter import build_rule_tree, build_starter_model
from learnspark.sources.tables import read_table


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the starter model's drop in accuracy when each input column is permuted."""
    return importance.permutation_importance(
        build_starter_model(), _read_complete_learners(spark, sf_dir)
    )


def tree_shapley_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact Shapley values for each learner using the starter rule tree."""
    learners_df = _read_complete_learners(spark, sf_dir)
    model = build_rule_tree(spark).covered_by(learners_df)
    return tree_shapley.tree_shapley_values(
        model, learners_df, [feature.name for feature in model.encoder.numeric]
    )


def sampled_shapley_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate Shapley values for each learner using the starter model."""
    learners_df = _read_complete_learners(spark, sf_dir)
    return sampled_shapley.sampled_shapley_values(
        build_starter_model(),
        learners_df,
        sampled_shapley.select_background_rows(learners_df),
    )


def _read_complete_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    return drop_incomplete_rows(read_table(spark, source_dir, "purchase_training"))
