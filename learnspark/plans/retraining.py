"""Retraining job that publishes a new model version only when triggered by the drift monitor."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from learnspark.config import Settings, save_settings
from learnspark.evaluation.metrics import quality, tune_threshold
from learnspark.features.encoding import plain_preprocessing
from learnspark.features.engineered import drop_incomplete_rows
from learnspark.lineage.digests import table_fingerprint
from learnspark.models.bundle import ModelBundle
from learnspark.models.logistic import fit_logistic
from learnspark.models.selection import Classifier, held_out_scores
from learnspark.models.store import ModelStore
from learnspark.operators.bounded import create_local_df
from learnspark.plans.training import read_labelled, record_model_lineage
from learnspark.scoring.drift import drift_verdict, fit_baseline, request_totals
from learnspark.scoring.predict import predict
from learnspark.scoring.requests import extract_valid_records
from learnspark.sources import storage

OUTCOME_SCHEMA = "reason string, retrained boolean, active_version int, training_rows bigint, training_roc_auc double"


def retrain_if_drifted(
    store: ModelStore,
    request_log: DataFrame,
    settings: Settings,
    classifier: Classifier = fit_logistic,
) -> DataFrame:
    """Check the requests for drift against the active model version, and retrain on the configured data if needed.

    Drift verdicts and model versions are keyed by the request log's fingerprint, so reruns on the same
    requests are idempotent. Returns a one-row summary read from the store.
    """
    spark = store.spark
    fingerprint = table_fingerprint(request_log.distinct()).first().fingerprint
    verdict_path = f"{store.root}/verdicts/{fingerprint}.json"
    if not storage.exists(spark, verdict_path):
        active_bundle = store.load()
        totals = request_totals(
            predict(
                extract_valid_records(request_log),
                active_bundle.model,
                active_bundle.threshold,
            ),
            settings=settings,
        )
        storage.write_json(
            spark,
            verdict_path,
            drift_verdict(totals, active_bundle.baseline, (), settings)
            .first()
            .asDict(),
        )
    verdict = storage.read_json(spark, verdict_path)

    version_record = next(
        (
            record
            for record in map(store.record, store.versions())
            if record.get("evidence") == fingerprint
        ),
        {},
    )
    if verdict["should_retrain"] and not version_record:
        version_record = store.record(
            _train_and_publish(store, settings, classifier, fingerprint)
        )
    training_metrics = (
        version_record.get("training_rows"),
        version_record.get("training_roc_auc"),
    )
    return create_local_df(
        spark,
        [
            (
                verdict["reason"],
                bool(version_record),
                store.active_version(),
                *training_metrics,
            )
        ],
        OUTCOME_SCHEMA,
    )


def _train_and_publish(
    store: ModelStore, settings: Settings, classifier: Classifier, fingerprint: str
) -> int:
    spark, model_dir = store.spark, store.new_folder()
    settings = replace(settings, model_dir=model_dir)
    train_df = drop_incomplete_rows(read_labelled(spark, settings))
    model = classifier(train_df, plain_preprocessing(settings).fit(train_df), settings)
    scores = held_out_scores(model, train_df)
    threshold = (
        tune_threshold(scores, target_precision=settings.target_precision)
        .first()
        .threshold
    )
    training_metrics = quality(scores).first()
    ModelBundle(model, threshold, fit_baseline(train_df, settings)).save(
        spark, model_dir, settings
    )
    record_model_lineage(spark, settings, save_settings(spark, settings, model_dir))
    return store.publish(
        model_dir,
        evidence=fingerprint,
        training_rows=training_metrics.examples,
        training_roc_auc=training_metrics.roc_auc,
    )
