"""Validation, scoring and monitoring queries over the request and learner tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnspark.models.starter import STARTER_THRESHOLD, build_starter_model
from learnspark.scoring import delivery, requests
from learnspark.scoring.predict import find_near_threshold_learners, predict
from learnspark.session import new_scratch_dir
from learnspark.sources.formats import publish_json, read_published_json
from learnspark.sources.tables import read_table


def validate_scoring_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all validation errors for each record in the request log."""
    return requests.route_requests(
        read_table(spark, sf_dir, "scoring_requests"),
        new_scratch_dir(spark, "requests"),
    )


def near_threshold_outreach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's 20 top-scoring non-buyers below the starter model's threshold."""
    return find_near_threshold_learners(
        read_table(spark, sf_dir, "purchase_training"),
        build_starter_model(),
        STARTER_THRESHOLD,
    )


def queue_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return served and dropped request counts with exact p50 and p95 latency."""
    health_df = delivery.queue_health(
        delivery.extract_deliveries(
            read_table(spark, sf_dir, "scoring_requests")
        ).distinct()
    )
    path = f"{new_scratch_dir(spark, 'queue')}/queue_health.json"
    publish_json(health_df, path)
    return read_published_json(spark, path, health_df.schema)
