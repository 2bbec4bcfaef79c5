"""Score learners with a model and apply a decision threshold."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from learnspark.features.engineered import COUNTRY, LABEL, ROW_ID, drop_incomplete_rows
from learnspark.operators.ranking import top_n_per_group

TIE_BREAK_DECIMALS = 9


def with_probability(
    learners_df: DataFrame, model: Transformer, output_col: str = "probability"
) -> DataFrame:
    """Add the purchase probability, discarding all other model outputs.

    The model can be any transformer that takes raw learner rows and adds `probability`, either as a
    scalar or as an MLlib vector of class probabilities.
    """
    return _with_model_output(learners_df, model, output_col, prefer_margin=False)


def with_raw_score(
    learners_df: DataFrame, model: Transformer, output_col: str
) -> DataFrame:
    """Add the model's `margin` if available, otherwise its probability."""
    return _with_model_output(learners_df, model, output_col, prefer_margin=True)


def predict(
    learners_df: DataFrame,
    model: Transformer,
    threshold: float,
    output_cols: tuple[str, str] = (
        "predicted_purchase_probability",
        "predicted_purchase",
    ),
) -> DataFrame:
    """Add the probability and class (1 at or above the threshold). Both are null if a model input is missing."""
    probability_col, prediction_col = output_cols
    scored_df = with_probability(learners_df, model, probability_col)
    return scored_df.withColumn(
        prediction_col, (col(probability_col) >= threshold).cast("int")
    )


def find_near_threshold_learners(
    learners_df: DataFrame, model: Transformer, threshold: float, top_n: int = 20
) -> DataFrame:
    """Return each country's top-scoring non-buyers below the threshold, as they are the easiest to convert."""
    scored_df = with_probability(
        drop_incomplete_rows(learners_df).filter(col(LABEL) == 0), model
    )
    order_by = [F.round("probability", TIE_BREAK_DECIMALS).desc(), ROW_ID]
    ranked_df = top_n_per_group(
        scored_df.filter(col("probability") < threshold), [COUNTRY], order_by, top_n
    )
    return ranked_df.select(COUNTRY, "rank_no", ROW_ID, "probability")


def _with_model_output(
    learners_df: DataFrame, model: Transformer, output_col: str, prefer_margin: bool
) -> DataFrame:
    # Copy the input columns into a struct to preserve them if the model adds or overwrites columns.
    scored_df = model.transform(
        learners_df.withColumn("_learner", struct("*")).drop("margin", "probability")
    )
    score_col = (
        "margin" if prefer_margin and "margin" in scored_df.columns else "probability"
    )
    score = (
        vector_to_array(score_col)[1]
        if isinstance(scored_df.schema[score_col].dataType, VectorUDT)
        else col(score_col)
    )
    return (
        scored_df.select("_learner.*", score.alias("_output"))
        .withColumn(output_col, col("_output"))
        .drop("_output")
    )
