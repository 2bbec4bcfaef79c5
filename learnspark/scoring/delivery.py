"""Request queue health metrics: served and dropped request counts, and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, percentile_approx

from learnspark.functions.dates import milliseconds_between
from learnspark.functions.numbers import ratio_or_zero
from learnspark.operators.quantiles import exact_quantiles
from learnspark.session import materialize

LATENCY_PERCENTILES = {"latency_ms_p50": 0.5, "latency_ms_p95": 0.95}
# Bounds the relative rank error of percentile_approx at 0.1%.
LATENCY_ACCURACY = 1000


def extract_deliveries(requests_df: DataFrame) -> DataFrame:
    """Return each request's ID, date and `latency_ms`, which is null for dropped requests."""
    latency = milliseconds_between("received_at", "finished_at")
    return requests_df.select(
        "request_id",
        expr("date(received_at) as request_date"),
        latency.alias("latency_ms"),
    )


def queue_health(unique_deliveries_df: DataFrame) -> DataFrame:
    """Return one row of delivery counts and exact latency quantiles, defaulting to 0 when there is no data."""
    latencies_df = materialize(unique_deliveries_df.select("latency_ms"))
    (quantiles,) = exact_quantiles(
        latencies_df, {"latency": "latency_ms"}, list(LATENCY_PERCENTILES.values())
    ).values()
    latency_cols = (
        lit(value or 0.0).alias(name)
        for name, value in zip(LATENCY_PERCENTILES, quantiles, strict=True)
    )
    return latencies_df.agg(*_delivery_count_columns(), *latency_cols)


def daily_queue_health(unique_deliveries_df: DataFrame) -> DataFrame:
    """Return queue health metrics per day, using approximate quantiles to keep streaming state small."""
    quantiles = percentile_approx(
        "latency_ms", list(LATENCY_PERCENTILES.values()), LATENCY_ACCURACY
    )
    latency_cols = (
        coalesce(quantiles[i], lit(0.0)).alias(name)
        for i, name in enumerate(LATENCY_PERCENTILES)
    )
    return unique_deliveries_df.groupBy("request_date").agg(
        *_delivery_count_columns(), *latency_cols
    )


def _delivery_count_columns() -> list[Column]:
    return [
        expr("count(*) as produced"),
        expr("count(latency_ms) as consumed"),
        expr("count(*) - count(latency_ms) as dropped"),
        ratio_or_zero("count(*) - count(latency_ms)", "count(*)").alias("drop_rate"),
    ]
