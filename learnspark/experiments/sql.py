"""DuckDB reference queries for the experiment reports, used by tests to verify the Spark jobs."""

_TELEMETRY_MEAN_TEMPLATE = "coalesce(avg({0}) FILTER (NOT isnan({0})), 0)"

SCENARIO_MEANS = f"""
    SELECT scenario, avg(accuracy) AS accuracy, avg(latency_ms_per_sample) AS latency_ms_per_sample,
           avg(throughput_samples_per_sec) AS throughput_samples_per_sec,
           {_TELEMETRY_MEAN_TEMPLATE.format("memory_mb_measured")} AS memory_mb,
           {_TELEMETRY_MEAN_TEMPLATE.format("energy_uj_measured")} AS energy_uj_measured,
           {_TELEMETRY_MEAN_TEMPLATE.format("cpu_percent_avg")} AS cpu_percent_avg,
           avg(latency_ms_per_sample) * {_TELEMETRY_MEAN_TEMPLATE.format("cpu_percent_avg")} AS energy_mj_proxy
    FROM (SELECT DISTINCT * FROM inference_runs) GROUP BY scenario
"""

SCENARIO_DASHBOARD = f"""
    WITH scored AS (
        SELECT scenario, accuracy, latency_ms_per_sample, memory_mb, energy_mj_proxy,
               0.4 * accuracy + 0.2 / nullif(1 + latency_ms_per_sample, 0) + 0.2 / nullif(1 + memory_mb, 0)
                   + 0.2 / nullif(1 + energy_mj_proxy, 0) AS composite_score
        FROM ({SCENARIO_MEANS}))
    SELECT *, composite_score IS NOT NULL AND row_number() OVER (ORDER BY composite_score DESC, scenario) = 1
                  AS best_composite,
           row_number() OVER (ORDER BY latency_ms_per_sample, scenario) = 1 AS lowest_latency,
           row_number() OVER (ORDER BY memory_mb, scenario) = 1 AS lowest_memory,
           row_number() OVER (ORDER BY energy_mj_proxy, scenario) = 1 AS lowest_energy
    FROM scored
"""

SCORE_PARITY_GATE = """
    WITH scores AS (SELECT DISTINCT * REPLACE (if(isnan(score), NULL, score) AS score) FROM holdout_scores),
    gaps AS (
        SELECT *, abs(score - max(score) FILTER (backend = 'native_fp32') OVER (PARTITION BY model, example_id)) AS gap
        FROM scores)
    SELECT model, backend, count(gap) AS samples, max(gap) AS max_abs_diff, avg(gap) AS mean_abs_diff,
           0.04::DOUBLE AS abs_tol, 0.01::DOUBLE AS mean_tol, (max(gap) <= 0.04 AND avg(gap) <= 0.01) IS TRUE AS passed
    FROM gaps WHERE backend != 'native_fp32' GROUP BY model, backend
"""
