"""DuckDB reference queries that the tests use to validate the Spark segmentation jobs."""

_MODE_TEMPLATE = """
    (SELECT {0} FROM members WHERE segment = each.segment AND {0} IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

SEGMENT_PROFILES = f"""
    WITH members AS (
        SELECT *, coalesce(year(date_registered), 0)::INT AS segment
        FROM onboarding_survey LEFT JOIN student_info ON user_id = student_id)
    SELECT *, {_MODE_TEMPLATE.format("onboarding_country")} AS top_country,
           {_MODE_TEMPLATE.format("onboarding_goals_label")} AS top_goal,
           {_MODE_TEMPLATE.format("onboarding_learn_label")} AS top_learning_interest
    FROM (SELECT segment, count(*) AS segment_size, avg(user_paid) AS paid_share FROM members GROUP BY 1) AS each
"""
