"""DuckDB reference queries that the tests use to verify the output of the end-to-end jobs."""

from learnspark.answers.sql import (
    GROUNDED_QUESTIONS,
    audit_replies_sql,
    format_citation_sql,
    strip_sql,
)
from learnspark.kpi import sql as kpi
from learnspark.scoring.sql import SCORED_LEARNERS
from learnspark.warehouse.sql import DIM_DATE, LOADABLE_VIEWINGS

KPI_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({count_col}), 0)::BIGINT AS students FROM ({query})"
    for name, count_col, query in (
        ("conversion_funnel", "users", kpi.CONVERSION_FUNNEL),
        ("cohort_retention", "retained_users", kpi.COHORT_RETENTION),
        ("time_to_purchase", "converted_students", kpi.TIME_TO_PURCHASE),
        ("purchase_week_buckets", "students", kpi.PURCHASE_WEEK_BUCKETS),
        ("certificate_performance", "students", kpi.CERTIFICATE_PERFORMANCE),
    )
)

WAREHOUSE_LOAD = f"""
    SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::BIGINT AS measure_total FROM ({DIM_DATE})
    UNION ALL SELECT 'dim_student', count(*), NULL FROM student_info
    UNION ALL SELECT 'dim_plan', count(DISTINCT plan_id), NULL FROM student_purchases
    UNION ALL SELECT 'dim_course', count(DISTINCT course_id), NULL FROM student_video_watched
    UNION ALL SELECT 'fact_watch_events', count(*), coalesce(sum(seconds), 0)::BIGINT FROM ({LOADABLE_VIEWINGS})
    UNION ALL SELECT 'fact_purchases', count(*), count(date_refunded)
              FROM student_purchases SEMI JOIN student_info USING (student_id)
    UNION ALL SELECT 'fact_certificates', count(*), count(*)
              FROM student_certificates SEMI JOIN student_info USING (student_id)
"""

BATCH_AND_STREAM_INFERENCE = f"""
    SELECT row_id, unnest(['batch', 'stream']) AS run_mode, probability AS score, (score >= 0.5)::INT AS prediction
    FROM ({SCORED_LEARNERS})
"""

_EXTRACTIVE_ANSWERS = f"""
    SELECT *, if(len(sources) > 0, {strip_sql("sources[1].text")} || chr(10) || {format_citation_sql("sources[1]")},
                 'I don''t have enough context to answer confidently.') AS reply
    FROM ({GROUNDED_QUESTIONS})
"""

ANSWER_QUESTIONS = f"""
    SELECT question_id, len(sources)::INT AS passages, sources[1].passage_id AS top_passage_id, reply AS answer,
           citation_count, retrieval_accuracy, hallucination_flag, confidence
    FROM ({audit_replies_sql(_EXTRACTIVE_ANSWERS)})
"""
