"""Prediction and answer services: each serves a stream and updates monitoring metrics from its logged records."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from learnspark.answers.answering import Answerer, quote_nearest_passage
from learnspark.answers.citations import (
    QUALITY_TOTALS_SCHEMA,
    quality_figures,
    quality_sums,
)
from learnspark.answers.hosted import ChatService
from learnspark.config import load_settings
from learnspark.models.bundle import ModelBundle
from learnspark.scoring.drift import TOTALS_SCHEMA, drift_verdict, request_totals
from learnspark.sources.formats import publish_json
from learnspark.streaming.serving import OnLogged, serve_questions, serve_requests
from learnspark.streaming.totals import GrandTotals
from learnspark.transcripts.index import ChunkIndex

BatchTransform = Callable[[DataFrame], DataFrame]


def run_prediction_service(
    requests: DataFrame, config_path: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Serve the configured model and publish the drift verdict for all predictions served so far.

    Model and threshold changes apply on restart. Logged predictions are not reclassified in the log or the totals.
    """
    spark = requests.sparkSession
    settings = load_settings(spark, config_path)
    baseline = ModelBundle.load(spark, settings.model_dir, settings).baseline
    monitor = _start_monitor(
        GrandTotals(spark, f"{output}/totals.json", TOTALS_SCHEMA),
        lambda logged_df: request_totals(
            logged_df.select("predicted_purchase", "features.*"), settings=settings
        ),
        partial(drift_verdict, baseline=baseline, settings=settings),
        f"{output}/drift_verdict.json",
    )
    return serve_requests(
        requests, settings.model_dir, output, interval, settings, monitor
    )


def run_answer_service(
    questions: DataFrame,
    index: ChunkIndex,
    links: DataFrame,
    output: str,
    answerer: Answerer | ChatService | None = quote_nearest_passage,
    interval: str | None = None,
) -> StreamingQuery:
    """Answer each micro-batch of questions from the latest stored index, and publish latency and quality metrics."""
    index.require_built()
    totals = GrandTotals(
        questions.sparkSession, f"{output}/totals.json", QUALITY_TOTALS_SCHEMA
    )
    monitor = _start_monitor(
        totals, quality_sums, quality_figures, f"{output}/answer_quality.json"
    )
    load_passages = partial(index.as_passages, links)
    return serve_questions(
        questions, load_passages, output, answerer, interval, index.encoder, monitor
    )


def _start_monitor(
    totals: GrandTotals, aggregate: BatchTransform, evaluate: BatchTransform, path: str
) -> OnLogged:
    """Publish the current metrics and return a callback that updates them after each logged batch."""

    def on_logged(logged_df: DataFrame, batch_id: int) -> None:
        totals.add(aggregate(logged_df), batch_id)
        publish_json(evaluate(totals.read()), path)

    publish_json(evaluate(totals.read()), path)
    return on_logged
