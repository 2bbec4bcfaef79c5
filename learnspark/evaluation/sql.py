"""DuckDB reference queries for the evaluation metrics, used by tests to verify the Spark jobs."""

_VALID_SCORES = "SELECT DISTINCT * FROM holdout_scores WHERE NOT isnan(score)"

MODEL_LEADERBOARD = f"""
    WITH ranked AS (
        SELECT *, (score >= 0.5)::INT AS predicted,
               (rank() OVER scoring + count(*) OVER scoring) / 2 AS middle_rank
        FROM ({_VALID_SCORES}) WINDOW scoring AS (PARTITION BY model, backend ORDER BY score)),
    measured AS (
        SELECT model, backend, count(*) AS examples, avg((predicted = purchased)::INT) AS accuracy,
               coalesce(avg(purchased) FILTER (predicted = 1), 0) AS "precision",
               coalesce(avg(predicted) FILTER (purchased = 1), 0) AS recall,
               coalesce(2 * sum(predicted * purchased) / nullif(sum(predicted + purchased), 0), 0) AS f1,
               (sum(middle_rank * purchased) - sum(purchased) * (sum(purchased) + 1) / 2)
                   / nullif(sum(purchased) * sum(1 - purchased), 0) AS roc_auc
        FROM ranked GROUP BY model, backend)
    SELECT *, row_number() OVER (PARTITION BY backend ORDER BY roc_auc DESC NULLS LAST, model)::INT AS rank_no
    FROM measured
"""

CONFUSION_MATRICES = f"""
    SELECT model, backend, actual, predicted,
           count(*) FILTER (purchased = actual AND (score >= 0.5)::INT = predicted) AS examples
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM ({_VALID_SCORES}))
    GROUP BY ALL
"""

PRECISION_RECALL_CURVES = f"""
    SELECT DISTINCT model, backend, score AS threshold, sum(purchased) OVER above::BIGINT AS true_positives,
           sum(1 - purchased) OVER above::BIGINT AS false_positives,
           sum(purchased) OVER above / count(*) OVER above AS "precision",
           coalesce(sum(purchased) OVER above / nullif(sum(purchased) OVER (PARTITION BY model, backend), 0), 0)
               AS recall
    FROM ({_VALID_SCORES}) WINDOW above AS (PARTITION BY model, backend ORDER BY score DESC)
"""

TUNE_THRESHOLDS = f"""
    SELECT model, backend, threshold, "precision" >= 0.9 AS target_met, true_positives + false_positives AS flagged,
           "precision", recall
    FROM ({PRECISION_RECALL_CURVES})
    QUALIFY row_number() OVER (PARTITION BY model, backend
                               ORDER BY target_met DESC, if(target_met, recall, "precision") DESC, threshold) = 1
"""

CLASSIFICATION_REPORT = f"""
    WITH decided AS (
        SELECT model, backend, purchased, (score >= threshold)::INT AS predicted, unnest([0, 1]) AS class
        FROM ({_VALID_SCORES}) JOIN ({TUNE_THRESHOLDS}) USING (model, backend)),
    classes AS (
        SELECT model, backend, class, coalesce(avg((purchased = class)::INT) FILTER (predicted = class), 0) AS p,
               coalesce(avg((predicted = class)::INT) FILTER (purchased = class), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (purchased = class) AS n,
               avg((purchased = predicted)::INT) AS a
        FROM decided GROUP BY model, backend, class)
    SELECT model, backend, class::VARCHAR AS report_line, p AS "precision", r AS recall, f AS f1, n AS support
    FROM classes
    UNION ALL
    SELECT model, backend, unnest(['accuracy', 'macro avg', 'weighted avg']),
           unnest([max(a), avg(p), sum(p * n) / sum(n)]), unnest([max(a), avg(r), sum(r * n) / sum(n)]),
           unnest([max(a), avg(f), sum(f * n) / sum(n)]), sum(n)::BIGINT
    FROM classes GROUP BY model, backend
"""
