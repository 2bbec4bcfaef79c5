"""Represent learners as weighted points in a feature space.

Many learners give the same answers, so every clustering step works on deduplicated answer sets weighted
by row count. This gives exact results and reduces data skew from very common answers.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from learnspark.features.encoding import FeatureEncoder, Preprocessing
from learnspark.functions.numbers import number_sql
from learnspark.operators.bounded import SizeLimitError
from learnspark.operators.joins import skew_aware_join
from learnspark.operators.vectors import (
    Summands,
    distributed_sum_by_key,
    map_vectors,
    to_matrix,
)
from learnspark.profiling.summaries import infer_column_roles
from learnspark.session import materialize

ID_COLUMNS = ("row_id", "user_id")
EXPLAINED_VARIANCE_TARGET = 0.9
MAX_COVARIANCE_WIDTH = 5000
# Round so that values differing only by floating-point summation order compare equal.
COORDINATE_DECIMALS = 12
LOADING_DECIMALS = 9


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA: the data mean, the retained components as unit columns, and their explained variance ratios."""

    mean: np.ndarray
    axes: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LearnerFeatureSpace:
    """Source rows and their deduplicated `points`: `answers` (imputed), `point_id`, `weight` and `vector`."""

    rows: DataFrame
    encoder: FeatureEncoder
    points: DataFrame
    projection: PrincipalAxes | None = None

    def projected(
        self, variance_target: float = EXPLAINED_VARIANCE_TARGET
    ) -> LearnerFeatureSpace:
        """Project the points onto the fewest principal components that explain more than `variance_target`."""
        projection = fit_weighted_pca(
            self.points, len(self.encoder.feature_names), variance_target
        )
        mean, axes = projection.mean, projection.axes
        scores = map_vectors(
            lambda x: ((x - mean) @ axes).round(COORDINATE_DECIMALS),
            "vector",
            "array<double>",
        )
        return replace(
            self,
            points=materialize(self.points.withColumn("vector", scores)),
            projection=projection,
        )

    def for_rows(self, point_values: DataFrame, *columns: str) -> DataFrame:
        """Join the given columns of `point_values` back to the source rows."""
        keyed = self.rows.withColumn("answers", _answers(self.encoder))
        return skew_aware_join(
            keyed, point_values.select("answers", *columns), "answers"
        ).drop("answers")


def build_feature_space(
    df: DataFrame, exclude: Collection[str] = ID_COLUMNS
) -> LearnerFeatureSpace:
    """Build weighted points, imputing missing values, standardizing numeric columns and one-hot encoding the rest."""
    numeric, categorical = infer_column_roles(df, exclude)
    encoder = Preprocessing(
        {name: number_sql(name) for name in numeric}, categorical, fill=True
    ).fit(df)
    distinct = df.groupBy(_answers(encoder).alias("_answers")).agg(
        expr("double(count(*)) as _rows")
    )
    encoded = encoder.transform(distinct.select("*", "_answers.*"))
    points = encoded.selectExpr(
        "_answers as answers",
        "xxhash64(_answers) as point_id",
        "_rows as weight",
        "features as vector",
    )
    return LearnerFeatureSpace(df, encoder, materialize(points))


def fit_weighted_pca(
    points: DataFrame,
    num_features: int,
    variance_target: float = EXPLAINED_VARIANCE_TARGET,
) -> PrincipalAxes:
    """Fit a weighted PCA, which MLlib does not support. Each component's largest-magnitude loading is made positive."""
    if num_features > MAX_COVARIANCE_WIDTH:
        raise SizeLimitError(
            f"{num_features:,} encoded columns are too many for a covariance matrix; exclude free-text columns"
        )

    def compute_moments(batch: pa.RecordBatch) -> Summands:
        augmented = np.pad(
            to_matrix(batch["vector"]), ((0, 0), (1, 0)), constant_values=1
        )
        yield np.arange(num_features + 1), (
            augmented.T * np.asarray(batch["weight"])
        ) @ augmented

    _, sums = distributed_sum_by_key(points.select("vector", "weight"), compute_moments)
    if not len(sums):
        raise ValueError("There are no rows to find principal components of")
    mean = sums[0, 1:] / sums[0, 0]
    eigenvalues, axes = np.linalg.eigh(sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean))
    variance_ratios = eigenvalues[::-1].clip(0) / (eigenvalues.clip(0).sum() or 1.0)
    num_components = 1 + int(
        np.argmax(variance_ratios.cumsum().round(COORDINATE_DECIMALS) > variance_target)
    )
    axes = axes[:, ::-1][:, :num_components]
    max_loading_idx = np.abs(axes).round(LOADING_DECIMALS).argmax(axis=0)
    return PrincipalAxes(
        mean,
        axes * np.sign(axes[max_loading_idx, np.arange(num_components)]),
        variance_ratios[:num_components],
    )


def _answers(encoder: FeatureEncoder) -> Column:
    numeric_columns = (
        expr(replace(feature, mean=0.0, scale=1.0).sql).alias(feature.name)
        for feature in encoder.numeric
    )
    return struct(
        *numeric_columns,
        *(feature.filled.alias(feature.name) for feature in encoder.categorical),
    )
