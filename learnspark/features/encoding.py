"""Imputation, clipping, standardization and one-hot encoding, fitted on one DataFrame and applied to any other.

MLlib's built-in stages give different results: its imputer approximates the median, and its scaler uses the
sample standard deviation. Here, the fitted values are embedded as literals in plain SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, inline, lit, struct

from learnspark.config import DEFAULTS, Settings
from learnspark.features.categories import CategoricalFeature, learn_categories
from learnspark.features.engineered import COUNTRY, feature_formulas
from learnspark.features.sparse import SparseLayout
from learnspark.functions.numbers import stddev_sql, double_literal
from learnspark.operators.quantiles import exact_quantiles
from learnspark.session import run_concurrently
from learnspark.stages import Stage


@dataclass(frozen=True)
class NumericFeature:
    """A SQL expression over raw columns, with the parameters to impute, clip and standardize it, in that order."""

    name: str
    formula: str
    fill: float | None = None
    low: float | None = None
    high: float | None = None
    mean: float | None = 0.0
    scale: float = 1.0

    @property
    def sql(self) -> str:
        expr = f"({self.formula})"
        if self.fill is not None:
            expr = f"coalesce({expr}, {double_literal(self.fill)})"
        if self.low is not None:
            clipped = f"least(greatest({expr}, {double_literal(self.low)}), {double_literal(self.high)})"
            expr = (
                clipped
                if self.fill is not None
                else f"if({expr} is null, null, {clipped})"
            )
        if (self.mean, self.scale) != (0.0, 1.0):
            expr = f"(({expr} - {double_literal(self.mean)}) / {double_literal(self.scale)})"
        return expr


@dataclass(eq=False)
class FeatureEncoder(Stage):
    """Fitted preprocessing stage. `transform` adds `features`: numeric values followed by one-hot indicators.

    Unseen categories encode as all zeros. `features` is null if any numeric value is still missing after
    preprocessing. Models read the same values through `sparse`, which omits the zero indicators.
    """

    numeric: Sequence[NumericFeature]
    categorical: Sequence[CategoricalFeature] = ()

    @property
    def feature_names(self) -> list[str]:
        numeric_names = [f"num__{feature.name}" for feature in self.numeric]
        return numeric_names + [
            f"cat__{column.name}_{value}"
            for column in self.categorical
            for value in column.categories
        ]

    @cached_property
    def layout(self) -> SparseLayout:
        return SparseLayout(
            len(self.numeric), tuple(feature.count() for feature in self.categorical)
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add or replace one column per feature with its preprocessed value, before one-hot encoding."""
        numeric_cols = {feature.name: F.expr(feature.sql) for feature in self.numeric}
        return df.withColumns(
            numeric_cols
            | {feature.name: feature.filled for feature in self.categorical}
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add `slots`, an array with one category index per categorical column (null for unseen categories)."""
        slot_cols = [f"_slot{index}" for index in range(len(self.categorical))]
        for feature, slot_col in zip(self.categorical, slot_cols, strict=True):
            df = feature.with_slot(df, slot_col)
        return df.withColumn(
            "slots", F.expr(f"cast(array({', '.join(slot_cols)}) as array<int>)")
        ).drop(*slot_cols)

    def sparse(self, df: DataFrame) -> DataFrame:
        """Add `features` in the sparse format described by `layout`."""
        slot_exprs = [
            f"array(double(coalesce(slots[{index}], {size})))"
            for index, size in enumerate(self.layout.sizes)
        ]
        return self._with_features(df, slot_exprs)

    def _transform(self, df: DataFrame) -> DataFrame:
        categorical_exprs = []
        for index, feature in enumerate(self.categorical):
            slot = f"slots[{index}]"
            num_categories = len(feature.categories)
            one_hot = f"concat(array_repeat(0d, {slot}), array(1d), array_repeat(0d, {num_categories - 1} - {slot}))"
            categorical_exprs.append(
                f"coalesce({one_hot}, array_repeat(0d, {num_categories}))"
            )
        return self._with_features(df, categorical_exprs)

    def _with_features(
        self, df: DataFrame, categorical_exprs: Sequence[str]
    ) -> DataFrame:
        """Add `features`: the numeric values followed by `categorical_exprs`, which are SQL arrays built from `slots`."""
        numeric_sql = f"cast(array({', '.join(feature.sql for feature in self.numeric)}) as array<double>)"
        is_complete = " and ".join(
            [
                "true",
                *(
                    f"_numbers[{index}] is not null"
                    for index in range(len(self.numeric))
                ),
            ]
        )
        vector_sql = f"if({is_complete}, concat({', '.join(['_numbers', *categorical_exprs])}), null)"
        encoded_df = (
            self.with_slots(df)
            .withColumn("_numbers", F.expr(numeric_sql))
            .withColumn("features", F.expr(vector_sql))
        )
        return encoded_df.drop("slots", "_numbers")

    def entries(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the feature matrix in long format, omitting one-hot indicators that are 0."""
        entry_structs = [
            struct(lit(index), lit(f"num__{feature.name}"), F.expr(feature.sql))
            for index, feature in enumerate(self.numeric)
        ]
        offset = len(entry_structs)
        for position, feature in enumerate(self.categorical):
            name = concat(lit(f"cat__{feature.name}_"), feature.filled)
            entry_structs.append(
                struct(F.expr(f"{offset} + slots[{position}]"), name, lit(1.0))
            )
            offset += feature.count()
        entry = inline(array(*entry_structs)).alias(
            "feature_index", "feature", "feature_value"
        )
        return (
            self.with_slots(df)
            .select(key_col, entry)
            .filter("feature_index is not null")
        )


@dataclass(eq=False)
class Preprocessing(Estimator):
    """Estimator that fits the configured preprocessing steps and returns a `FeatureEncoder`.

    Attributes:
        numeric: Mapping from numeric feature name to SQL expression.
        categorical: Names of the categorical columns.
        fill: Impute missing values with the exact median, or the mode (smallest on ties) for categorical columns.
        clip_factor: Clip values to this many interquartile ranges beyond the exact quartiles.
        encode: Standardize by mean and population standard deviation, and fit the category vocabularies.
    """

    numeric: Mapping[str, str]
    categorical: Sequence[str] = ()
    fill: bool = False
    clip_factor: float | None = None
    encode: bool = True

    def __post_init__(self) -> None:
        super().__init__()

    def _fit(self, df: DataFrame) -> FeatureEncoder:
        categorical_tasks = (
            partial(learn_categories, df, name, self.fill, self.encode)
            for name in self.categorical
        )
        numeric, *categorical = run_concurrently(
            df.sparkSession, [partial(self._fit_numbers, df), *categorical_tasks]
        )
        return FeatureEncoder(numeric, categorical)

    def _fit_numbers(self, df: DataFrame) -> list[NumericFeature]:
        features = [
            NumericFeature(name, formula) for name, formula in self.numeric.items()
        ]
        if self.fill:
            features = _fit_imputation(
                df, features, without_values=0.0 if self.encode else None
            )
        if self.clip_factor is not None:
            features = _fit_clip_bounds(df, features, self.clip_factor)
        return _fit_scaling(df, features) if self.encode and features else features


def _fit_imputation(
    df: DataFrame, features: list[NumericFeature], without_values: float | None
) -> list[NumericFeature]:
    medians = exact_quantiles(
        df, {feature.name: feature.sql for feature in features}, [0.5]
    ).values()
    return [
        replace(feature, fill=without_values if median is None else median)
        for feature, (median,) in zip(features, medians, strict=True)
    ]


def _fit_clip_bounds(
    df: DataFrame, features: list[NumericFeature], iqr_factor: float
) -> list[NumericFeature]:
    quartiles = exact_quantiles(
        df, {feature.name: feature.sql for feature in features}, [0.25, 0.75]
    ).values()
    return [
        (
            feature
            if q1 is None
            else replace(
                feature,
                low=q1 - iqr_factor * (q3 - q1),
                high=q3 + iqr_factor * (q3 - q1),
            )
        )
        for feature, (q1, q3) in zip(features, quartiles, strict=True)
    ]


def _fit_scaling(df: DataFrame, features: list[NumericFeature]) -> list[NumericFeature]:
    values_df = df.selectExpr(
        *(f"{feature.sql} as v{index}" for index, feature in enumerate(features))
    )
    stats = values_df.selectExpr(
        *(f"array(avg({c}), {stddev_sql(c)}, min({c}))" for c in values_df.columns)
    ).first()
    # Center a constant column on its minimum, because its computed mean may be off by a rounding error.
    return [
        (
            replace(feature, mean=mean, scale=stddev)
            if stddev
            else replace(feature, mean=min_value)
        )
        for feature, (mean, stddev, min_value) in zip(features, stats, strict=True)
    ]


def plain_preprocessing(settings: Settings = DEFAULTS) -> Preprocessing:
    """Build an estimator for complete rows that standardizes the nine numeric features and one-hot encodes country."""
    return Preprocessing(feature_formulas(settings), [COUNTRY])


def robust_preprocessing(settings: Settings = DEFAULTS) -> Preprocessing:
    """Build an estimator that imputes missing values and clips outliers before standardizing and one-hot encoding."""
    return Preprocessing(
        feature_formulas(settings),
        [COUNTRY],
        fill=True,
        clip_factor=settings.outlier_factor,
    )
