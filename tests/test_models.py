from dataclasses import replace

import numpy as np
import pytest

from learnspark.config import Settings
from learnspark.models import queries
from learnspark.scoring.predict import with_probability
from learnspark.sources.tables import read_table
from tests.support import load_complete_learners, frame, build_design_matrix, roc_auc

SMALL_FOREST_SETTINGS = Settings(forest_trees=30)


def predict_probabilities(model, learners_df):
    return with_probability(learners_df, model).select("row_id", "probability")


def score_learners(query, spark, source):
    learners = load_complete_learners(source)
    scored = learners.merge(
        frame(query(spark, source)), "outer", ["row_id", "purchased"], validate="1:1"
    )
    assert len(scored) == len(learners) and scored.probability.between(0, 1).all()
    return scored


def assert_auc_near_watch_time_baseline(scored, tolerance):
    test = scored[scored.subset == "test"]
    assert (
        roc_auc(test.probability, test.purchased)
        > roc_auc(test.minutes_watched, test.purchased) - tolerance
    )


def fit_logistic_newton(features, targets, penalty):
    """Return the intercept and weights that minimize log loss, with an L2 `penalty` on the weights only."""
    design = np.c_[np.ones(len(features)), features]
    weights = np.zeros(design.shape[1])
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - np.asarray(targets)) + ridge @ weights
        weights -= np.linalg.solve(
            design.T * (probabilities * (1 - probabilities)) @ design + ridge, gradient
        )
    return weights[0], weights[1:]


def reference_knn_predict(train_rows, learners):
    """Return the purchase rate and maximum distance among each learner's seven nearest training rows."""
    train_vectors = build_design_matrix(train_rows, train_rows)
    labels = train_rows.purchased.to_numpy()
    predictions = []
    for vector in build_design_matrix(train_rows, learners):
        distances = np.linalg.norm(train_vectors - vector, axis=1)
        nearest_indices = np.argsort(distances.round(9), kind="stable")[:7]
        predictions.append(
            (labels[nearest_indices].mean(), distances[nearest_indices].max())
        )
    return np.transpose(predictions)


def test_logistic_model_matches_l2_regularized_reference(spark, source):
    scored = score_learners(queries.logistic_purchase_model, spark, source)
    features = build_design_matrix(scored, scored)
    intercept, weights = fit_logistic_newton(features, scored.purchased, penalty=1.0)
    np.testing.assert_allclose(
        scored.probability, 1 / (1 + np.exp(-intercept - features @ weights)), atol=1e-5
    )
