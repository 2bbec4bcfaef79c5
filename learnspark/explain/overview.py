"""Global model explanations, with the method selected by model type."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from learnspark.config import DEFAULTS, Settings
from learnspark.explain.importance import (
    get_top_features,
    permutation_importance,
    summarize_shapley_values,
    impurity_importance,
)
from learnspark.explain.sampled_shapley import (
    select_background_rows,
    sampled_shapley_values,
)
from learnspark.explain.tree_shapley import tree_shapley_values
from learnspark.features.splits import Split
from learnspark.models.trees import TreeEnsemble


class ModelExplanation(NamedTuple):
    """The most important features, and all features ranked by their mean absolute Shapley value."""

    feature_importance: DataFrame
    shapley_summary: DataFrame


def explain_model(
    model: Transformer, split: Split, settings: Settings = DEFAULTS
) -> ModelExplanation:
    """Explain a model on the full test set.

    Tree models use impurity importance and exact Shapley values per encoded feature. Other models use
    permutation importance and sampled Shapley values per raw column.
    """
    if isinstance(model, TreeEnsemble):
        importances_df = impurity_importance(model)
        shapley_df = tree_shapley_values(model, split.test)
    else:
        background_df = select_background_rows(split.train, settings.shapley_background)
        seed = settings.seed
        importances_df = permutation_importance(model, split.test, seed=seed)
        shapley_df = sampled_shapley_values(
            model, split.test, background_df, walks=settings.shapley_walks, seed=seed
        )
    return ModelExplanation(
        get_top_features(importances_df), summarize_shapley_values(shapley_df)
    )
