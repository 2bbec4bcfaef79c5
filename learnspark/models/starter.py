"""Models with hard-coded parameters, so scoring, monitoring and explanation can run before any model is trained."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from learnspark.features.encoding import FeatureEncoder, NumericFeature
from learnspark.features.engineered import feature_formulas
from learnspark.models.bundle import ModelBundle
from learnspark.models.logistic import LogisticModel
from learnspark.models.tree_arrays import LEAF, Tree
from learnspark.models.trees import TreeEnsemble, ensemble_of
from learnspark.scoring.drift import Baseline

STARTER_INTERCEPT = -4.0
STARTER_WEIGHTS = {"engagement_score": 0.013, "exam_success_rate": 2.5}
STARTER_THRESHOLD = 0.6

# A rule is either a leaf probability or a split: (feature, threshold, rule if <= threshold, rule if > threshold).
Rule = float | tuple[str, float, "Rule", "Rule"]
STARTER_RULES: Rule = (
    "minutes_watched",
    150,
    ("practice_exams_passed", 1, 0.02, 0.15),
    ("days_on_platform", 45, 0.8, ("minutes_watched", 400, 0.35, 0.9)),
)


def build_starter_model() -> LogisticModel:
    """Build a logistic model that uses only the engagement score and exam success rate."""
    return LogisticModel(
        _build_unscaled_encoder(list(STARTER_WEIGHTS)),
        list(STARTER_WEIGHTS.values()),
        STARTER_INTERCEPT,
    )


def save_starter_bundle(
    spark: SparkSession, model_dir: str, baseline: Baseline | None = None
) -> str:
    """Save the starter model and its threshold as a bundle in `model_dir`, and return that path."""
    ModelBundle(build_starter_model(), STARTER_THRESHOLD, baseline).save(
        spark, model_dir
    )
    return model_dir


def build_rule_tree(spark: SparkSession, rules: Rule = STARTER_RULES) -> TreeEnsemble:
    """Build a decision tree model from nested rules over unscaled features."""
    feature_names, nodes, queue = [], [], [rules]
    for rule in queue:
        if not isinstance(rule, tuple):
            nodes.append((LEAF, 0.0, LEAF, LEAF, float(rule), 0.0))
            continue
        name, threshold, *branches = rule
        if name not in feature_names:
            feature_names.append(name)
        nodes.append(
            (
                feature_names.index(name),
                float(threshold),
                len(queue),
                len(queue) + 1,
                0.0,
                0.0,
            )
        )
        queue.extend(branches)
    return ensemble_of(
        spark,
        _build_unscaled_encoder(feature_names),
        [Tree(*map(np.array, zip(*nodes, strict=True)))],
    )


def _build_unscaled_encoder(feature_names: list[str]) -> FeatureEncoder:
    formulas = feature_formulas()
    return FeatureEncoder(
        [NumericFeature(name, formulas[name]) for name in feature_names]
    )
