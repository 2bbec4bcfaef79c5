"""Monitors for the request streams of the prediction and question-answering services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from learnspark.answers.citations import answer_quality, select_quality_metrics
from learnspark.config import DEFAULTS, Settings
from learnspark.models.bundle import ModelBundle
from learnspark.scoring.delivery import daily_queue_health, extract_deliveries
from learnspark.scoring.drift import (
    TOTALS_SCHEMA,
    VERDICT_SCHEMA,
    drift_verdict,
    request_totals,
)
from learnspark.scoring.predict import predict
from learnspark.scoring.requests import accepted_records, validate_requests
from learnspark.sources.formats import publish_json, read_published_json
from learnspark.sources.upsert import PartitionedTable
from learnspark.streaming.runner import deduplicate_stream, start
from learnspark.streaming.totals import LAST_BATCH, GrandTotals, merge_batch_totals

REQUEST_YEAR = "request_year"


def monitor_drift(
    requests: DataFrame,
    model_folder: str,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the cumulative drift verdict for valid requests at startup and after every micro-batch."""
    bundle = ModelBundle.load(requests.sparkSession, model_folder, settings)
    totals = GrandTotals(requests.sparkSession, f"{output}/totals.json", TOTALS_SCHEMA)

    def publish_verdict() -> None:
        publish_json(
            drift_verdict(totals.read(), bundle.baseline, settings=settings),
            f"{output}/drift_verdict.json",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(
            request_totals(_score_requests(batch_df, bundle), settings=settings),
            batch_id,
        )
        publish_verdict()

    publish_verdict()
    return start(
        requests.dropDuplicates(["request_id"]),
        process_batch,
        output,
        interval=interval,
    )


def read_current_drift_verdict(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest verdict published by `monitor_drift`."""
    return read_published_json(spark, f"{output}/drift_verdict.json", VERDICT_SCHEMA)


def monitor_daily_drift(
    requests: DataFrame,
    model_folder: str,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert daily totals and verdicts so old traffic cannot mask new drift. Late requests update their date's row."""
    bundle = ModelBundle.load(requests.sparkSession, model_folder, settings)
    table = daily_drift_table(requests.sparkSession, output)
    date_cols = [
        expr("date(received_at) as request_date"),
        expr(f"year(received_at) as {REQUEST_YEAR}"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = request_totals(
            _score_requests(batch_df, bundle), date_cols, settings
        )
        daily_totals = merge_batch_totals(
            table, batch_totals, ["request_date"], batch_id
        )
        table.upsert(
            drift_verdict(
                daily_totals, bundle.baseline, daily_totals.columns, settings
            ),
            ["request_date"],
        )

    return start(
        requests.dropDuplicates(["request_id"]),
        process_batch,
        output,
        interval=interval,
    )


def daily_drift_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table maintained by `monitor_daily_drift`."""
    schema = f"request_date date, {VERDICT_SCHEMA}, {TOTALS_SCHEMA}, {LAST_BATCH} bigint, {REQUEST_YEAR} int"
    return PartitionedTable(spark, f"{output}/daily_drift", schema, REQUEST_YEAR)


def monitor_queue(
    requests: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish dropped-request counts and latency percentiles for each day so far, after every micro-batch."""
    health = daily_queue_health(
        deduplicate_stream(extract_deliveries(requests), ["request_id"])
    )
    return start(
        health,
        lambda df, _: publish_json(df, f"{output}/queue_health.json"),
        output,
        "complete",
        interval,
    )


def read_current_queue_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics published by `monitor_queue`."""
    schema = (
        "request_date date, produced bigint, consumed bigint, dropped bigint, drop_rate double, "
        "latency_ms_p50 double, latency_ms_p95 double"
    )
    return read_published_json(spark, f"{output}/queue_health.json", schema)


def monitor_answers(
    questions: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the count, latency, citation accuracy and hallucination rate of all answered questions."""
    metrics = answer_quality(
        deduplicate_stream(select_quality_metrics(questions), ["question_id"])
    )
    path = f"{output}/answer_quality.json"
    return start(
        metrics, lambda df, _: publish_json(df, path), output, "complete", interval
    )


def read_current_answer_quality(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics published by `monitor_answers`."""
    schema = "requests_total bigint, avg_latency_ms double, avg_retrieval_accuracy double, hallucination_rate double"
    return read_published_json(spark, f"{output}/answer_quality.json", schema)


def _score_requests(requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    return predict(
        accepted_records(validate_requests(requests)), bundle.model, bundle.threshold
    )
