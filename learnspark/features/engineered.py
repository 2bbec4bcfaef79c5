"""Learner column definitions and the three features derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnspark.config import DEFAULTS, Settings
from learnspark.functions.numbers import number_sql

ROW_ID = "row_id"
LABEL = "purchased"
COUNTRY = "student_country"
MEASURE_TYPES = {
    "days_on_platform": "bigint",
    "minutes_watched": "double",
    "courses_started": "bigint",
    "practice_exams_started": "bigint",
    "practice_exams_passed": "bigint",
    "minutes_spent_on_exams": "double",
}
MEASURES = tuple(MEASURE_TYPES)
INPUT_COLUMNS = (COUNTRY, *MEASURES)
DERIVED_FEATURES = ("engagement_score", "exam_success_rate", "learning_consistency")


def feature_formulas(settings: Settings = DEFAULTS) -> dict[str, str]:
    """Return SQL expressions over raw columns for the nine numeric features.

    Missing inputs yield null, except that `exam_success_rate` is 0 unless `practice_exams_started` is positive.
    """
    measure_exprs = {name: number_sql(name) for name in MEASURES}
    days, minutes, courses, exams_started, exams_passed, _ = measure_exprs.values()
    return measure_exprs | {
        "engagement_score": (
            f"{settings.minutes_watched_weight}d * {minutes} + {settings.days_on_platform_weight}d * {days} "
            f"+ {settings.courses_started_weight}d * {courses}"
        ),
        "exam_success_rate": f"if({exams_started} > 0, {exams_passed} / ({exams_started} + {settings.epsilon}d), 0d)",
        "learning_consistency": f"{minutes} / if({days} < 1, 1d, {days})",
    }


def with_derived_features(
    learners_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add engagement score, exam success rate and learning consistency."""
    formulas = feature_formulas(settings)
    return learners_df.withColumns(
        {name: expr(formulas[name]) for name in DERIVED_FEATURES}
    )


def drop_incomplete_rows(learners_df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any input column."""
    return learners_df.dropna(subset=INPUT_COLUMNS)
