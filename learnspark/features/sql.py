"""DuckDB reference queries for feature preparation, used by the tests to verify the Spark jobs."""

from collections.abc import Sequence

from learnspark.features.engineered import DERIVED_FEATURES, MEASURES
from learnspark.scoring.requests_sql import VALID_RECORDS

NUMERIC_FEATURES = (*MEASURES, *DERIVED_FEATURES)


def build_select_list(template: str, columns: Sequence[str] = MEASURES) -> str:
    """Build a select list by substituting each column name for `{x}` in `template`."""
    return ", ".join(template.format(x=column) for column in columns)


def derived_features_sql(source_query: str) -> str:
    """Wrap a learner query to replace NaN with null and add the three derived features."""
    return f"""
        SELECT *, 0.6::DOUBLE * minutes_watched + 0.3::DOUBLE * days_on_platform + 10::DOUBLE * courses_started
                      AS engagement_score,
               if(practice_exams_started > 0, practice_exams_passed / (practice_exams_started + 1e-6), 0)
                      AS exam_success_rate,
               if(days_on_platform IS NULL, NULL, minutes_watched / greatest(days_on_platform, 1))
                      AS learning_consistency
        FROM (SELECT * REPLACE ({build_select_list("if(isnan({x}), NULL, {x}) AS {x}")}) FROM ({source_query}))
    """


LEARNERS = derived_features_sql("SELECT * FROM purchase_training")

ENGINEERED_FEATURES = (
    f"SELECT row_id, {build_select_list('{x}', DERIVED_FEATURES)} FROM ({LEARNERS})"
)

_MOST_FREQUENT_COUNTRY = """
    SELECT student_country FROM purchase_training WHERE student_country IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
"""
_IMPUTED_LEARNERS = f"""
    SELECT row_id, coalesce(student_country, ({_MOST_FREQUENT_COUNTRY})) AS student_country,
           {build_select_list("coalesce({x}, median({x}::DOUBLE) OVER ()) AS {x}", NUMERIC_FEATURES)}
    FROM ({LEARNERS})
"""
_CLIP_TEMPLATE = """
    if({x} IS NULL, NULL, least(
        greatest({x}, 2.5 * quantile_cont({x}::DOUBLE, 0.25) OVER () - 1.5 * quantile_cont({x}::DOUBLE, 0.75) OVER ()),
        2.5 * quantile_cont({x}::DOUBLE, 0.75) OVER () - 1.5 * quantile_cont({x}::DOUBLE, 0.25) OVER ())) AS {x}
"""

IMPUTE_MISSING = f"SELECT row_id, student_country, {build_select_list('{x}')} FROM ({_IMPUTED_LEARNERS})"

CLIP_OUTLIERS = f"SELECT row_id, {build_select_list(_CLIP_TEMPLATE)} FROM ({LEARNERS})"

_TRAINING_SCALE_TEMPLATE = """
    ({x} - (SELECT avg({x}) FROM learners)) / (SELECT coalesce(nullif(stddev_pop({x}), 0), 1) FROM learners) AS {x}
"""

ENCODE_SCORING_RECORDS = f"""
    WITH learners AS ({LEARNERS}),
    countries AS (
        SELECT student_country, (row_number() OVER (ORDER BY student_country) - 1)::INT AS country_index
        FROM learners WHERE student_country IS NOT NULL GROUP BY 1)
    SELECT request_id, record_no, {build_select_list(_TRAINING_SCALE_TEMPLATE)},
           (SELECT count(*)::INT FROM countries) AS country_slots, country_index
    FROM ({VALID_RECORDS}) LEFT JOIN countries USING (student_country)
"""

_STANDARDIZE_TEMPLATE = (
    "coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_pop({x}) OVER (), 0), 0)"
)

PREPARE_FEATURES = f"""
    WITH clipped AS (SELECT row_id, student_country, {build_select_list(_CLIP_TEMPLATE, NUMERIC_FEATURES)} FROM ({_IMPUTED_LEARNERS}))
    SELECT row_id, unnest(range(9))::INT AS feature_index, 'num__' || unnest({list(NUMERIC_FEATURES)}) AS feature,
           unnest(numbers) AS feature_value
    FROM (SELECT row_id, [{build_select_list(_STANDARDIZE_TEMPLATE, NUMERIC_FEATURES)}] AS numbers FROM clipped)
    UNION ALL
    SELECT row_id, (8 + dense_rank() OVER (ORDER BY student_country))::INT,
           'cat__student_country_' || student_country, 1
    FROM clipped WHERE student_country IS NOT NULL
"""
