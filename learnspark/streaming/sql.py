"""Batch DuckDB reference queries that tests use to verify each stream's final result."""

from learnspark.answers.sql import ANSWER_QUALITY
from learnspark.features.sql import build_select_list
from learnspark.kpi.sql import COHORT_RETENTION, CONVERSION_FUNNEL
from learnspark.plans.sql import ANSWER_QUESTIONS
from learnspark.scoring.sql import (
    DRIFT_VERDICT,
    DRIFT_REASON,
    SCORED_RECORDS,
    SHOULD_RETRAIN,
    feature_shifts_sql,
)
from learnspark.warehouse.sql import LOADABLE_VIEWINGS

CONVERSION_FUNNEL_STREAM = CONVERSION_FUNNEL

COHORT_RETENTION_STREAM = COHORT_RETENTION

DAILY_WATCH_FACT_STREAM = f"""
    SELECT student_id, course_id, watch_date_key, sum(seconds)::BIGINT AS seconds_watched,
           count(*) AS watch_events_count
    FROM ({LOADABLE_VIEWINGS}) GROUP BY ALL
"""

SERVE_PREDICTION_STREAM = f"""
    SELECT request_id, record_no, student_country, {build_select_list("{x}")}, 0.6::DOUBLE AS threshold,
           probability AS predicted_purchase_probability, (probability >= 0.6)::INT AS predicted_purchase
    FROM ({SCORED_RECORDS})
"""

SERVE_ANSWER_STREAM = ANSWER_QUESTIONS

DRIFT_VERDICT_STREAM = DRIFT_VERDICT

DAILY_DRIFT_STREAM = f"""
    SELECT period AS request_date, max(samples) AS samples, coalesce(max(abs_z), 0) AS max_abs_z,
           count(*) FILTER (drifted)::INT AS drifted_count, max(predicted_rate) AS predicted_positive_rate,
           {DRIFT_REASON} AS reason, {SHOULD_RETRAIN} AS should_retrain
    FROM ({feature_shifts_sql("received_at::DATE")}) GROUP BY period
"""

QA_MONITORING_STREAM = ANSWER_QUALITY
