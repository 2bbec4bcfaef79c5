"""DuckDB reference queries over the source tables, used by the tests to validate the Spark warehouse jobs."""

DIM_DATE = """
    WITH dates AS (
        SELECT date_registered AS d FROM student_info
        UNION ALL SELECT date_watched FROM student_video_watched
        UNION ALL SELECT unnest([date_purchased, date_refunded]) FROM student_purchases
        UNION ALL SELECT date_issued FROM student_certificates)
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, day(d)::TINYINT AS day_of_month,
           month(d)::TINYINT AS month_number, monthname(d) AS month_name, quarter(d)::TINYINT AS quarter_number,
           year(d)::SMALLINT AS year_number, week(d)::TINYINT AS week_of_year, isodow(d) >= 6 AS is_weekend
    FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM dates)
"""

LOADABLE_VIEWINGS = """
    SELECT student_id, course_id, date_watched, strftime(date_watched, '%Y%m%d')::INT AS watch_date_key,
           coalesce(seconds_watched, 0) AS seconds
    FROM student_video_watched SEMI JOIN student_info USING (student_id)
    WHERE course_id IS NOT NULL AND date_watched IS NOT NULL
"""

COURSE_ENGAGEMENT_BY_MONTH = f"""
    SELECT course_id, year(date_watched)::INT AS year_number, month(date_watched)::INT AS month_number,
           count(*) AS watch_events, count(DISTINCT student_id) AS students, sum(seconds)::BIGINT AS seconds_watched,
           sum(if(isodow(date_watched) >= 6, seconds, 0))::BIGINT AS weekend_seconds
    FROM ({LOADABLE_VIEWINGS}) GROUP BY ALL
"""

PLAN_REFUNDS_BY_QUARTER = """
    SELECT plan_id, year(date_purchased)::INT AS year_number, quarter(date_purchased)::INT AS quarter_number,
           count(*) AS purchases, count(DISTINCT student_id) AS buyers, count(date_refunded) AS refunds,
           (refunds * 20000 + purchases) // (2 * purchases) / 10000 AS refund_rate
    FROM student_purchases SEMI JOIN student_info USING (student_id)
    GROUP BY plan_id, year_number, quarter_number
"""

_NOT_NULL_CHECK = "SELECT '{0}', 'not_null', '{1}', count(*) - count({1}) FROM {0}"
_UNIQUE_CHECK = (
    "SELECT '{0}', 'unique', '{1}', count(*) - count(DISTINCT ({1})) FROM (SELECT {1} FROM {0}) "
    "WHERE COLUMNS(*) IS NOT NULL"
)
_FOREIGN_KEY_CHECK = "SELECT '{0}', 'foreign_key', 'student_id', count(student_id) FROM {0} ANTI JOIN student_info USING (student_id)"
_CONSTRAINT_CHECKS = (
    _NOT_NULL_CHECK.format("student_info", "student_id"),
    _UNIQUE_CHECK.format("student_info", "student_id"),
    _NOT_NULL_CHECK.format("student_video_watched", "student_id"),
    _NOT_NULL_CHECK.format("student_video_watched", "course_id"),
    _NOT_NULL_CHECK.format("student_video_watched", "date_watched"),
    _NOT_NULL_CHECK.format("student_video_watched", "seconds_watched"),
    _UNIQUE_CHECK.format("student_video_watched", "student_id,course_id,date_watched"),
    _FOREIGN_KEY_CHECK.format("student_video_watched"),
    _NOT_NULL_CHECK.format("student_purchases", "purchase_id"),
    _NOT_NULL_CHECK.format("student_purchases", "student_id"),
    _UNIQUE_CHECK.format("student_purchases", "purchase_id"),
    _FOREIGN_KEY_CHECK.format("student_purchases"),
    _NOT_NULL_CHECK.format("student_certificates", "certificate_id"),
    _NOT_NULL_CHECK.format("student_certificates", "student_id"),
    _UNIQUE_CHECK.format("student_certificates", "certificate_id"),
    _FOREIGN_KEY_CHECK.format("student_certificates"),
)

CONSTRAINT_AUDIT = f"""
    SELECT * FROM ({" UNION ALL ".join(_CONSTRAINT_CHECKS)}) AS audit(table_name, rule, column_names, violations)
"""
