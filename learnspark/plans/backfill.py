"""Backfill job that rescores a prediction log with a new model to find which served predictions would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, from_json

from learnspark.config import DEFAULTS, Settings
from learnspark.features.engineered import INPUT_COLUMNS
from learnspark.functions.columns import evaluate_once
from learnspark.models.bundle import ModelBundle
from learnspark.scoring.predict import predict
from learnspark.sources import storage
from learnspark.sources.formats import write_table
from learnspark.streaming.serving import PREDICTION_LOG_SCHEMA

_REQUIRED_FIELDS = (
    "timestamp_utc",
    "predicted_purchase_probability",
    "predicted_purchase",
    *(f"features.{x}" for x in INPUT_COLUMNS),
)
_IS_READABLE = " and ".join(
    ["entry.flaw is null", *(f"entry.{name} is not null" for name in _REQUIRED_FIELDS)]
)


def rescore_log(
    spark: SparkSession,
    log_path: str,
    model_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every logged record with its old and new prediction, and return the changes per UTC day.

    Malformed lines are quarantined. The log is never modified, and a rerun overwrites the three tables under `output_dir`.
    """
    bundle = ModelBundle.load(spark, model_dir, settings)
    storage.require_path(spark, log_path, "prediction log")
    json_options = {"columnNameOfCorruptRecord": "flaw", "timeZone": "UTC"}
    entry = evaluate_once(
        from_json("value", f"{PREDICTION_LOG_SCHEMA}, flaw string", json_options)
    )
    lines = spark.read.text(log_path, recursiveFileLookup=True).select(
        "_metadata.file_path", "value", entry.alias("entry")
    )
    malformed_lines = lines.filter(f"not ({_IS_READABLE})").selectExpr(
        "file_path", "value as line"
    )
    write_table(malformed_lines, f"{output_dir}/unreadable_lines")

    valid_records = lines.filter(_IS_READABLE).selectExpr(
        "entry.request_id",
        "entry.record_no",
        "date_from_unix_date(int(floor(unix_seconds(entry.timestamp_utc) / 86400))) as log_date",
        "entry.features.*",
        "entry.predicted_purchase_probability as logged_probability",
        "entry.predicted_purchase as logged_class",
    )
    rescored = predict(
        valid_records, bundle.model, bundle.threshold, ("new_probability", "new_class")
    )
    return write_table(
        daily_changes(write_table(rescored, f"{output_dir}/rescored_records")),
        f"{output_dir}/daily_changes",
    )


def daily_changes(rescored: DataFrame) -> DataFrame:
    """Aggregate old and new positive counts, class flips in each direction, and absolute score differences by `log_date`."""
    abs_diff = F.abs(col("new_probability") - col("logged_probability"))
    return rescored.groupBy("log_date").agg(
        expr("count(*) as records"),
        expr("count_if(logged_class = 1) as logged_positives"),
        expr("count_if(new_class = 1) as new_positives"),
        expr("count_if(new_class > logged_class) as gained"),
        expr("count_if(new_class < logged_class) as lost"),
        avg(abs_diff).alias("mean_abs_diff"),
        F.max(abs_diff).alias("max_abs_diff"),
    )
