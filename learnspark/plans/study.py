"""Model selection study: profile the data, compare all classifiers, then calibrate, tune and explain the best model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from learnspark.config import DEFAULTS, Settings
from learnspark.evaluation import metrics
from learnspark.explain.overview import explain_model
from learnspark.features.encoding import robust_preprocessing
from learnspark.features.engineered import (
    DERIVED_FEATURES,
    LABEL,
    MEASURES,
    with_derived_features,
)
from learnspark.features.splits import Split, hold_out
from learnspark.models.calibration import calibrate
from learnspark.models.selection import (
    CLASSIFIERS,
    Classifier,
    Comparison,
    cross_validate,
    held_out_scores,
    make_folds,
)
from learnspark.operators.bounded import create_local_df, union_all
from learnspark.profiling import summaries
from learnspark.session import materialize, run_concurrently
from learnspark.sources.formats import write_table

VALIDATION_SCHEMA = (
    "model string, cv_roc_auc double, is_best boolean, tuned_threshold double, tuned_precision double, "
    "tuned_recall double"
)


def run_study(
    learners: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
) -> DataFrame:
    """Write each report as a table under `output_dir` and return the model comparison, one row per classifier.

    The data is split before any fitting, so the test set cannot leak into imputation, clipping or scaling.
    """
    spark = learners.sparkSession
    split = hold_out(learners, settings)
    preprocessing = robust_preprocessing(settings)
    folds, encoder = run_concurrently(
        spark,
        [
            partial(make_folds, split.train, preprocessing, settings),
            partial(preprocessing.fit, split.train),
        ],
    )

    def fit_and_score(name: str) -> tuple[Transformer, DataFrame]:
        model = classifiers[name](split.train, encoder, settings)
        return model, held_out_scores(model, split.test).withColumn("model", lit(name))

    fit_jobs = [partial(fit_and_score, name) for name in classifiers]
    comparison, *fit_results = run_concurrently(
        spark, [partial(cross_validate, folds, classifiers, settings), *fit_jobs]
    )
    scores = union_all(test_scores for _, test_scores in fit_results)
    best_model, _ = fit_results[list(classifiers).index(comparison.best)]

    calibrated_model = calibrate(folds, comparison.fold_models[comparison.best])
    tuned_metrics = materialize(
        metrics.tune_threshold(
            held_out_scores(calibrated_model, split.test), (), settings.target_precision
        )
    )

    reports = {
        "model_comparison": _build_comparison_table(scores, comparison, tuned_metrics),
        "confusion_matrices": metrics.confusion_matrix(scores, ["model"]),
        "tuned_classification_report": metrics.classification_report(tuned_metrics),
        **explain_model(best_model, split, settings)._asdict(),
        **_profile_data(split, settings),
    }
    return run_concurrently(
        spark,
        [
            partial(write_table, table, f"{output_dir}/{name}")
            for name, table in reports.items()
        ],
    )[0]


def _build_comparison_table(
    scores: DataFrame, comparison: Comparison, tuned_metrics: DataFrame
) -> DataFrame:
    operating_point = tuned_metrics.first()
    tuning_by_model = {
        comparison.best: (
            operating_point.threshold,
            operating_point.precision,
            operating_point.recall,
        )
    }
    rows = [
        (
            result["model"],
            result["cv_roc_auc_mean"],
            result["model"] in tuning_by_model,
            *tuning_by_model.get(result["model"], [None] * 3),
        )
        for result in comparison.ranking
    ]
    validation_df = create_local_df(scores.sparkSession, rows, VALIDATION_SCHEMA)
    test_metric_exprs = (
        f"{name} as test_{name}"
        for name in ("roc_auc", "accuracy", "precision", "recall", "f1")
    )
    joined = metrics.quality(scores, ["model"]).join(validation_df, "model")
    return joined.selectExpr(
        "model",
        "examples as test_rows",
        "cv_roc_auc",
        *test_metric_exprs,
        *validation_df.columns[2:],
    )


def _profile_data(split: Split, settings: Settings) -> dict[str, DataFrame]:
    train_df = with_derived_features(split.train, settings)
    numeric_cols = (*MEASURES, *DERIVED_FEATURES)
    return {
        "class_balance": summaries.class_balance(split.rows, LABEL),
        "missing_counts": summaries.missing_counts(train_df),
        "summaries": summaries.describe(train_df, numeric_cols),
        "histograms": summaries.histograms(train_df, numeric_cols),
    }
