"""Cross-validated sigmoid calibration (Platt scaling): map scores to probabilities using held-out rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnspark.config import DEFAULTS, Settings
from learnspark.features.engineered import LABEL
from learnspark.models.selection import Classifier, Fold
from learnspark.models.sigmoid import Sigmoid, fit_sigmoid
from learnspark.scoring.predict import with_raw_score
from learnspark.session import materialize, run_concurrently
from learnspark.stages import Stage


@dataclass(eq=False)
class CalibratedModel(Stage):
    """Adds `probability`, the mean of the ensemble members' sigmoid-calibrated scores."""

    members: Sequence[Transformer]
    sigmoids: Sequence[Sigmoid]

    def _transform(self, learners: DataFrame) -> DataFrame:
        score_cols = [f"_member{index}" for index in range(len(self.members))]
        for member, score_col in zip(self.members, score_cols, strict=True):
            learners = with_raw_score(learners, member, score_col)
        sum_sql = " + ".join(
            sigmoid.sql(score_col)
            for sigmoid, score_col in zip(self.sigmoids, score_cols, strict=True)
        )
        return learners.withColumn(
            "probability", expr(f"({sum_sql}) / {len(score_cols)}")
        ).drop(*score_cols)


def calibrate(folds: Sequence[Fold], models: Sequence[Transformer]) -> CalibratedModel:
    """Calibrate each fold's fitted model on that fold's held-out rows."""

    def calibrate_fold(fold: Fold, model: Transformer) -> Sigmoid:
        return fit_sigmoid(
            materialize(
                with_raw_score(fold.held_out, model, "score").select("score", LABEL)
            ),
            "score",
        )

    fit_jobs = [
        partial(calibrate_fold, fold, model)
        for fold, model in zip(folds, models, strict=True)
    ]
    return CalibratedModel(
        models, run_concurrently(folds[0].fitting.sparkSession, fit_jobs)
    )


def fit_calibrated(
    folds: Sequence[Fold], classifier: Classifier, settings: Settings = DEFAULTS
) -> CalibratedModel:
    """Fit a classifier on every fold and calibrate it."""
    fit_jobs = [
        partial(classifier, fold.fitting, fold.encoder, settings) for fold in folds
    ]
    return calibrate(folds, run_concurrently(folds[0].fitting.sparkSession, fit_jobs))
