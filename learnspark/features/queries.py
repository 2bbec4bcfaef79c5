"""Feature preparation queries over the labelled learners in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from learnspark.config import DEFAULTS, Settings
from learnspark.features.encoding import Preprocessing, robust_preprocessing
from learnspark.features.engineered import (
    COUNTRY,
    DERIVED_FEATURES,
    INPUT_COLUMNS,
    LABEL,
    MEASURES,
    ROW_ID,
    with_derived_features,
)
from learnspark.functions.numbers import number_sql
from learnspark.scoring.requests import extract_valid_records
from learnspark.sources.tables import read_table
from learnspark.stages import save_and_reload

_MEASURE_FORMULAS = {name: number_sql(name) for name in MEASURES}


def engineered_features(
    spark: SparkSession, sf_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the engagement score, exam success rate and learning consistency of each learner."""
    return with_derived_features(
        read_table(spark, sf_dir, "purchase_training"), settings
    ).select(ROW_ID, *DERIVED_FEATURES)


def impute_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing measures with the median and missing countries with the mode."""
    learners_df = read_table(spark, sf_dir, "purchase_training")
    imputer = Preprocessing(_MEASURE_FORMULAS, [COUNTRY], fill=True, encode=False).fit(
        learners_df
    )
    return (
        save_and_reload(spark, imputer)
        .prepare(learners_df)
        .select(ROW_ID, *INPUT_COLUMNS)
    )


def clip_outliers(
    spark: SparkSession, sf_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clip each measure to its IQR-based outlier bounds without dropping any rows."""
    learners_df = read_table(spark, sf_dir, "purchase_training")
    clipper = Preprocessing(
        _MEASURE_FORMULAS, clip_factor=settings.outlier_factor, encode=False
    ).fit(learners_df)
    return (
        save_and_reload(spark, clipper).prepare(learners_df).select(ROW_ID, *MEASURES)
    )


def encode_scoring_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize and encode scoring request records with an encoder fitted only on the training table."""
    encoder = Preprocessing(_MEASURE_FORMULAS, [COUNTRY]).fit(
        read_table(spark, sf_dir, "purchase_training")
    )
    encoder = save_and_reload(spark, encoder)
    records_df = extract_valid_records(read_table(spark, sf_dir, "scoring_requests"))
    return encoder.prepare(encoder.with_slots(records_df)).select(
        "request_id",
        "record_no",
        *MEASURES,
        lit(encoder.categorical[0].count()).alias("country_slots"),
        expr("slots[0] as country_index"),
    )


def prepare_features(
    spark: SparkSession, sf_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the long-format feature matrix after imputation, clipping, standardization and one-hot encoding."""
    learners_df = read_table(spark, sf_dir, "purchase_training")
    return save_and_reload(
        spark, robust_preprocessing(settings).fit(learners_df)
    ).entries(learners_df, ROW_ID)
