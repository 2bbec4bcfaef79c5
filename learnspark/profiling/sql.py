"""DuckDB reference queries that the tests use to verify the Spark profiling jobs."""

from learnspark.features.engineered import MEASURES
from learnspark.sources.tables import SCHEMAS

MISSING_VALUE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({f"if(isnan({column}), NULL, {column})" if data_type == "double" else column}) AS missing
    FROM {table}
    """
    for table in ("purchase_training", "onboarding_survey")
    for column, data_type in map(str.split, SCHEMAS[table].split(","))
)

_MEASURE_VALUES = f"""
    SELECT * FROM (SELECT unnest({list(MEASURES)}) AS feature, unnest([{", ".join(MEASURES)}]::DOUBLE[]) AS x
                   FROM purchase_training)
    WHERE NOT isnan(x)
"""

DESCRIBE_MEASURES = f"""
    SELECT feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max_value
    FROM (SELECT unnest({list(MEASURES)}) AS feature) LEFT JOIN ({_MEASURE_VALUES}) USING (feature)
    GROUP BY feature
"""

MEASURE_HISTOGRAMS = f"""
    WITH ranges AS (
        SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
               list(x) AS xs
        FROM ({_MEASURE_VALUES}) GROUP BY feature)
    SELECT feature, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
           len([x FOR x IN xs IF least(floor(30 * (x - lo) / (hi - lo)), 29) = bin_no]) AS value_count
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges)
"""

CLASS_BALANCE = """
    WITH classes AS (SELECT purchased, count(*) AS n, round(n / 5)::BIGINT AS held FROM purchase_training GROUP BY 1)
    SELECT subset, purchased, learners, learners / sum(learners) OVER (PARTITION BY subset) AS class_share
    FROM (SELECT purchased, unnest(['full', 'train', 'test']) AS subset, unnest([n, n - held, held]) AS learners
          FROM classes)
    WHERE learners > 0
"""
