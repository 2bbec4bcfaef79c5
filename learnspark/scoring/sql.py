"""DuckDB reference queries that the tests use to verify the Spark scoring and monitoring jobs."""

from learnspark.features.sql import (
    LEARNERS,
    NUMERIC_FEATURES,
    build_select_list,
    derived_features_sql,
)
from learnspark.scoring.requests_sql import VALIDATED_RECORDS, VALID_RECORDS

STARTER_PROBABILITY = (
    "1 / (1 + exp(-(-4 + 0.013 * engagement_score + 2.5 * exam_success_rate)))"
)
SCORED_LEARNERS = f"SELECT *, {STARTER_PROBABILITY} AS probability FROM ({LEARNERS})"
SCORED_RECORDS = f"SELECT *, {STARTER_PROBABILITY} AS probability FROM ({derived_features_sql(VALID_RECORDS)})"

VALIDATE_SCORING_RECORDS = (
    f"SELECT request_id, record_no, errors, request_accepted FROM ({VALIDATED_RECORDS})"
)

NEAR_THRESHOLD_OUTREACH = f"""
    SELECT student_country,
           row_number() OVER (PARTITION BY student_country ORDER BY round(probability, 9) DESC, row_id)::INT AS rank_no,
           row_id, probability
    FROM ({SCORED_LEARNERS}) WHERE COLUMNS(*) IS NOT NULL AND purchased = 0 AND probability < 0.6
    QUALIFY rank_no <= 20
"""

DRIFT_BASELINE = f"""
    SELECT unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{build_select_list("avg({x})", NUMERIC_FEATURES)}]) AS baseline_mean,
           unnest([{build_select_list("coalesce(nullif(stddev_pop({x}), 0), 1)", NUMERIC_FEATURES)}]) AS baseline_std,
           avg(purchased) AS training_positive_rate, count(*) AS training_sample_size
    FROM ({LEARNERS})
"""


def feature_shifts_sql(period_expr: str) -> str:
    """Build a query for each feature's absolute z-score over the valid records, grouped by `period_expr`."""
    return f"""
        SELECT *, abs(current_mean - baseline_mean) / greatest(baseline_std, 1e-6) AS abs_z, abs_z >= 3 AS drifted
        FROM (SELECT {period_expr} AS period, count(*) AS samples, avg((probability >= 0.6)::INT) AS predicted_rate,
                     unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{build_select_list("avg({x})", NUMERIC_FEATURES)}]) AS current_mean
              FROM ({SCORED_RECORDS}) GROUP BY period)
        JOIN ({DRIFT_BASELINE}) USING (feature)
    """


FEATURE_DRIFT = f"""
    SELECT feature, samples, baseline_mean, baseline_std, current_mean, abs_z, drifted
    FROM ({feature_shifts_sql("true")}) WHERE abs_z IS NOT NULL
"""

DRIFT_REASON = """
    CASE WHEN count(*) = 0 THEN 'no_predictions_observed'
         WHEN max(samples) < 50 THEN 'insufficient_samples'
         WHEN count(*) FILTER (drifted) >= 2 THEN 'feature_distribution_drift'
         WHEN abs(max(predicted_rate) - max(training_positive_rate)) >= 0.1 THEN 'prediction_rate_shift'
         ELSE 'below_threshold' END
"""
SHOULD_RETRAIN = (
    f"{DRIFT_REASON} IN ('feature_distribution_drift', 'prediction_rate_shift')"
)

DRIFT_VERDICT = f"""
    SELECT coalesce(max(samples), 0) AS samples_observed, coalesce(max(abs_z), 0) AS drift_score_max_abs_z,
           coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (drifted), '') AS drifted_features,
           coalesce(max(predicted_rate), 0) AS predicted_positive_rate,
           (SELECT avg(purchased) FROM purchase_training) AS training_positive_rate,
           {SHOULD_RETRAIN} AS should_retrain, {DRIFT_REASON} AS reason,
           CASE reason WHEN 'no_predictions_observed' THEN 'collect_inference_samples'
                       WHEN 'insufficient_samples' THEN 'collect_more_samples'
                       WHEN 'below_threshold' THEN 'continue_monitoring'
                       ELSE 'trigger_retraining_pipeline' END AS recommended_action
    FROM ({feature_shifts_sql("true")})
"""

QUEUE_HEALTH = """
    SELECT count(*) AS produced, count(latency) AS consumed, produced - consumed AS dropped,
           coalesce(dropped / nullif(produced, 0), 0) AS drop_rate,
           coalesce(quantile_cont(latency, 0.5), 0) AS latency_ms_p50,
           coalesce(quantile_cont(latency, 0.95), 0) AS latency_ms_p95
    FROM (SELECT DISTINCT request_id, (epoch_us(finished_at) - epoch_us(received_at)) / 1000 AS latency
          FROM scoring_requests)
"""
