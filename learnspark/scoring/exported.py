"""ONNX model inference, run in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from learnspark.config import DEFAULTS, Settings
from learnspark.features.engineered import DERIVED_FEATURES, with_derived_features
from learnspark.functions.columns import quoted
from learnspark.functions.numbers import number_sql
from learnspark.profiling.summaries import infer_column_roles
from learnspark.scoring.predict import predict
from learnspark.sources import storage

# Tensors cannot hold nulls, and the empty string may be a valid category.
MISSING_TEXT_PLACEHOLDER = "\N{REPLACEMENT CHARACTER}"


class OnnxModel(Transformer):
    """Adds `probability` using an ONNX model whose input names match columns or derived features.

    Numeric inputs are cast to 32-bit floats and all others to strings. Rows missing a numeric input get null.
    The ONNX format limits files to 2 GB, which bounds the size of the model sent to tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__()
        storage.require_path(spark, path, "exported model")
        self.content = storage.read_bytes(spark, path)
        self.inputs = [
            tensor.name
            for tensor in _create_inference_session(self.content).get_inputs()
        ]
        self.settings = settings

    def _transform(self, df: DataFrame) -> DataFrame:
        if set(self.inputs) & set(DERIVED_FEATURES):
            df = with_derived_features(df, self.settings)
        missing_cols = sorted(set(self.inputs) - set(df.columns))
        if missing_cols:
            raise ValueError(
                f"The exported model needs columns that the table lacks: {missing_cols}"
            )
        model_bytes, (numeric_cols, text_cols) = self.content, infer_column_roles(
            df.select(*map(quoted, self.inputs))
        )

        @arrow_udf("double")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            session = _create_inference_session(model_bytes)
            for batch in batches:
                feeds = {
                    name: np.asarray(batch.field(name)).reshape(-1, 1)
                    for name in (*numeric_cols, *text_cols)
                }
                is_missing = np.zeros(len(batch), bool)
                for name in numeric_cols:
                    is_missing |= np.isnan(feeds[name][:, 0])
                yield pa.array(
                    extract_positive_probabilities(session.run(None, feeds)),
                    pa.float64(),
                    mask=is_missing,
                )

        fields = [
            f"float({number_sql(name)}) as {quoted(name)}" for name in numeric_cols
        ]
        fields += [
            f"coalesce(string({quoted(name)}), '{MISSING_TEXT_PLACEHOLDER}') as {quoted(name)}"
            for name in text_cols
        ]
        return df.withColumn(
            "probability", predict_batches(expr(f"struct({', '.join(fields)})"))
        )


def extract_positive_probabilities(outputs: Sequence[Any]) -> np.ndarray:
    """Return class 1 probabilities from the first output that is a probability matrix or a list of class maps."""
    for output in outputs:
        match output:
            case np.ndarray(shape=(_, num_classes)) if num_classes > 1:
                return output[:, 1].astype(np.float64)
            case [dict() as first_row, *_] if positive_labels := [
                label for label in first_row if str(label) == "1"
            ]:
                return np.fromiter(
                    (row[positive_labels[0]] for row in output), np.float64
                )
    raise ValueError("The exported model has no output with the probability of class 1")


def _create_inference_session(model_bytes: bytes) -> Any:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


def score_with_onnx(
    learners_df: DataFrame, model_path: str, threshold: float
) -> DataFrame:
    """Predict each learner's probability and class with an ONNX model.

    `scored` is false for rows missing a numeric input.
    """
    model = OnnxModel(learners_df.sparkSession, model_path)
    scored_df = predict(
        learners_df, model, threshold, ("probability", "predicted_purchase")
    )
    return scored_df.selectExpr(
        "row_id",
        "probability is not null as scored",
        "probability",
        "predicted_purchase",
    )
