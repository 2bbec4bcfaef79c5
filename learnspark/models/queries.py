"""Queries that fit each classifier on a source folder's labelled learners, then save, reload and score with it."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from learnspark.config import DEFAULTS
from learnspark.features.encoding import plain_preprocessing
from learnspark.features.engineered import LABEL, ROW_ID, drop_incomplete_rows
from learnspark.models.calibration import fit_calibrated
from learnspark.models.logistic import fit_logistic
from learnspark.scoring.requests import extract_valid_records
from learnspark.session import spread
from learnspark.sources.tables import read_table
from learnspark.stages import save_and_reload

SCORED_SPLIT_COLUMNS = (ROW_ID, LABEL, "subset", "probability")


def logistic_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a regularized logistic regression on all complete learner rows and return their purchase probabilities."""
    learners = _read_complete_learners(spark, sf_dir)
    model = save_and_reload(
        spark, fit_logistic(learners, plain_preprocessing().fit(learners))
    )
    return model.transform(learners).select(ROW_ID, LABEL, "probability")


def _read_complete_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    return drop_incomplete_rows(read_table(spark, source_dir, "purchase_training"))
