"""Global feature importance based on Shapley values, impurity decrease or permutation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    struct,
)

from learnspark.config import DEFAULTS
from learnspark.evaluation.metrics import EVEN_ODDS
from learnspark.features.engineered import INPUT_COLUMNS, LABEL, ROW_ID
from learnspark.models.trees import TreeEnsemble
from learnspark.operators.bounded import create_local_df
from learnspark.operators.ranking import add_shuffled_positions
from learnspark.scoring.predict import predict
from learnspark.session import spread

TOP_FEATURES = 15


def rank_features(features_df: DataFrame, metric_col: str) -> DataFrame:
    """Add `rank_no`, ordered by `metric_col` descending and then by name. Expects one row per model feature."""
    return features_df.withColumn(
        "rank_no", row_number().over(Window.orderBy(desc(metric_col), "feature"))
    )


def get_top_features(importances_df: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return the `top_n` most important features from a DataFrame with `feature` and `importance` columns."""
    top_df = rank_features(importances_df, "importance").filter(col("rank_no") <= top_n)
    return top_df.select("rank_no", "feature", "importance")


def summarize_shapley_values(shapley_df: DataFrame) -> DataFrame:
    """Aggregate exact or sampled Shapley values per feature and rank by mean absolute value."""
    summary_df = shapley_df.groupBy("feature").agg(
        count("*").alias("explained_rows"),
        avg("base_value").alias("base_value"),
        avg("shapley_value").alias("mean_shapley"),
        avg(F.abs("shapley_value")).alias("mean_abs_shapley"),
    )
    return rank_features(summary_df, "mean_abs_shapley")


def impurity_importance(model: TreeEnsemble) -> DataFrame:
    """Return each encoded feature's share of the total impurity decrease (0 for unused features)."""
    rows = zip(model.encoder.feature_names, model.importances().tolist(), strict=True)
    return create_local_df(
        model.table.sparkSession, rows, "feature string, importance double"
    )


def permutation_importance(
    model: Transformer,
    learners_df: DataFrame,
    columns: Sequence[str] = INPUT_COLUMNS,
    repeats: int = 8,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Compute the mean drop in accuracy when each raw column is permuted across all learners.

    Rows are permuted by joining two random orderings on position, which pairs each learner with one donor row
    per repeat. Each pair is scored once unchanged and once per column with the donor's value swapped in.
    """
    input_df = learners_df.select(ROW_ID, LABEL, *columns)
    recipients_df = add_shuffled_positions(input_df, ROW_ID, seed).drop(
        "position_total"
    )
    repeated_df = input_df.withColumn(
        "repeat", expr(f"explode(sequence(1, {repeats}))")
    )
    shuffled_df = add_shuffled_positions(repeated_df, ROW_ID, seed, ["repeat"])
    donors_df = shuffled_df.select("position", struct(*columns).alias("donor"))
    baseline_index = len(columns)
    pairs_df = spread(recipients_df.join(donors_df, "position"), "position")
    variants_df = pairs_df.withColumn(
        "swapped", expr(f"explode(sequence(0, {baseline_index}))")
    ).selectExpr(
        ROW_ID,
        LABEL,
        "swapped",
        *(
            f"if(swapped = {index}, donor.{name}, {name}) as {name}"
            for index, name in enumerate(columns)
        ),
    )

    # Subtract integer counts before dividing, so a column that the model ignores gets exactly 0.
    correct = [
        f"count_if(swapped = {index} and predicted_purchase = {LABEL})"
        for index in range(baseline_index + 1)
    ]
    total = f"nullif(count_if(swapped = {baseline_index}), 0)"
    losses = ", ".join(
        f"'{name}', ({correct[-1]} - {correct[index]}) / {total}"
        for index, name in enumerate(columns)
    )
    summary_df = predict(variants_df, model, EVEN_ODDS).selectExpr(
        f"{correct[-1]} / {total} as baseline_accuracy", f"map({losses}) as losses"
    )
    per_feature_df = summary_df.select(
        "baseline_accuracy", explode("losses").alias("feature", "importance")
    )
    return per_feature_df.select("feature", "baseline_accuracy", "importance")
