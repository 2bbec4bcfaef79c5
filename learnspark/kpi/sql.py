"""DuckDB reference queries for the KPIs, used by the tests to verify the Spark jobs."""

_STAGES_REACHED = """
    SELECT student_id,
           student_id IN (SELECT student_id FROM student_video_watched) IS TRUE AS engaged,
           student_id IN (SELECT student_id FROM student_purchases
                          WHERE coalesce(date_refunded < date_purchased, date_refunded IS NULL)) IS TRUE AS bought,
           student_id IN (SELECT student_id FROM student_certificates) IS TRUE AS certified
    FROM student_info
"""

CONVERSION_FUNNEL = f"""
    WITH heads AS (
        SELECT [count(*), count(*) FILTER (engaged), count(*) FILTER (bought), count(*) FILTER (certified)] AS n
        FROM ({_STAGES_REACHED}))
    SELECT ['registered_students', 'engaged_students', 'purchasers', 'certified_students'][i] AS stage,
           i::INT AS stage_order, n[i] AS users,
           (n[i] * 20000 + n[1]) // nullif(2 * n[1], 0) / 10000 AS conversion_from_registered
    FROM (SELECT n, unnest([1, 2, 3, 4]) AS i FROM heads)
"""

FUNNEL_BY_GOAL = f"""
    WITH latest AS (
        SELECT user_id AS student_id, onboarding_goals_label AS goal FROM onboarding_survey
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_id DESC) = 1)
    SELECT goal, count(*) AS registered_students, count(*) FILTER (engaged) AS engaged_students,
           count(*) FILTER (bought) AS purchasers, count(*) FILTER (certified) AS certified_students,
           (purchasers * 20000 + count(*)) // (2 * count(*)) / 10000 AS purchase_conversion
    FROM ({_STAGES_REACHED}) LEFT JOIN latest USING (student_id)
    GROUP BY goal
"""

COHORT_RETENTION = """
    WITH members AS (
        SELECT student_id, date_trunc('month', date_registered) AS cohort,
               count(*) OVER (PARTITION BY date_trunc('month', date_registered)) AS cohort_users
        FROM student_info)
    SELECT strftime(cohort, '%Y-%m-%d') AS cohort_month,
           date_diff('month', cohort, date_trunc('month', date_watched))::INT AS month_number,
           count(DISTINCT student_id) AS retained_users, cohort_users,
           (retained_users * 20000 + cohort_users) // (2 * cohort_users) / 10000 AS retention_rate
    FROM members JOIN student_video_watched USING (student_id)
    WHERE date_watched >= cohort
    GROUP BY cohort_month, month_number, cohort_users
"""

_PURCHASE_LAGS = """
    SELECT min(date_purchased - date_registered) AS days
    FROM student_info JOIN student_purchases USING (student_id)
    WHERE coalesce(date_refunded < date_purchased, date_refunded IS NULL)
    GROUP BY student_id HAVING days IS NOT NULL
"""

TIME_TO_PURCHASE = f"""
    SELECT count(*) AS converted_students,
           sign(sum(days)) * ((abs(sum(days)) * 200 + count(*)) // (2 * count(*))) / 100 AS avg_days_to_purchase,
           min(days)::INT AS min_days_to_purchase, max(days)::INT AS max_days_to_purchase
    FROM ({_PURCHASE_LAGS})
"""

PURCHASE_WEEK_BUCKETS = f"""
    SELECT floor(days / 7)::INT AS week_bucket, count(*) AS students FROM ({_PURCHASE_LAGS}) GROUP BY ALL
"""

STUDENT_ROLLUP = """
    SELECT s.student_id,
           (SELECT count(*) FROM student_certificates WHERE student_id = s.student_id) AS certificates_earned,
           coalesce((SELECT sum(seconds_watched) FROM student_video_watched WHERE student_id = s.student_id),
                    0)::BIGINT AS total_seconds_watched,
           (SELECT count(*) FROM student_purchases WHERE student_id = s.student_id) AS purchases,
           (SELECT count(*) FROM student_purchases
            WHERE student_id = s.student_id AND date_refunded >= date_purchased) AS refunded_purchases
    FROM student_info s
"""

CERTIFICATE_PERFORMANCE = f"""
    SELECT if(certificates_earned > 0, 'certified', 'not_certified') AS certificate_group, count(*) AS students,
           (sum(total_seconds_watched) * 200 + students) // (2 * students) / 100 AS avg_seconds_watched,
           (sum(purchases) * 200 + students) // (2 * students) / 100 AS avg_purchases,
           (sum(refunded_purchases) * 200 + students) // (2 * students) / 100 AS avg_refunded_purchases,
           (count(*) FILTER (purchases > 0) * 20000 + students) // (2 * students) / 10000 AS purchase_rate
    FROM ({STUDENT_ROLLUP}) GROUP BY certificate_group
"""
