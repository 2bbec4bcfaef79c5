"""Vocabulary fitting and category indexing for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from learnspark.functions.columns import quoted
from learnspark.operators.bounded import SizeLimitError
from learnspark.operators.joins import skew_aware_join
from learnspark.operators.ranking import add_range_buckets, add_running_totals
from learnspark.session import materialize

MAX_INLINE_CATEGORIES = 10_000


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical column with its imputation value and its vocabulary, sorted by code point.

    `vocabulary` is a list or, above `MAX_INLINE_CATEGORIES`, a DataFrame with `_text` and `_slot` columns. A DataFrame
    vocabulary supports long-format and sparse encoding, but not dense vectors or listing feature names.
    """

    name: str
    fill: str | None = None
    vocabulary: Sequence[str] | DataFrame = ()

    @property
    def filled(self) -> Column:
        return coalesce(col(quoted(self.name)).cast("string"), lit(self.fill))

    @property
    def categories(self) -> Sequence[str]:
        if isinstance(self.vocabulary, DataFrame):
            raise SizeLimitError(
                f"{self.name} has too many categories for one model feature each"
            )
        return self.vocabulary

    def count(self) -> int:
        """Return the number of categories."""
        return (
            self.vocabulary.count()
            if isinstance(self.vocabulary, DataFrame)
            else len(self.vocabulary)
        )

    def with_slot(self, df: DataFrame, name: str) -> DataFrame:
        """Add column `name` with each row's zero-based category index, or null for unseen categories."""
        result_df = df.withColumn("_text", self.filled)
        if isinstance(self.vocabulary, DataFrame):
            result_df = skew_aware_join(result_df, self.vocabulary, "_text", "left")
            index_sql = "_slot"
        elif self.vocabulary:
            indexer = StringIndexerModel.from_labels(
                list(self.vocabulary), "_text", "_slot", handleInvalid="keep"
            )
            result_df = indexer.transform(result_df)
            index_sql = f"nullif(_slot, {len(self.vocabulary)})"
        else:
            index_sql = "null"
        return result_df.withColumn(name, expr(f"int({index_sql})")).drop(
            "_text", "_slot"
        )


def learn_categories(
    df: DataFrame, name: str, fill: bool, encode: bool
) -> CategoricalFeature:
    """Fit a column's mode (smallest value on ties) if `fill` is set, and its vocabulary if `encode` is set."""
    counts_df = (
        df.selectExpr(f"string({quoted(name)}) as _text")
        .dropna()
        .groupBy("_text")
        .count()
    )
    sorted_counts_df = counts_df.orderBy(desc("count"), "_text")
    top_values = [
        value
        for value, _ in sorted_counts_df.take(
            MAX_INLINE_CATEGORIES + 1 if encode else 1
        )
    ]
    fill_value = top_values[0] if fill and top_values else None
    if len(top_values) <= MAX_INLINE_CATEGORIES:
        return CategoricalFeature(
            name, fill_value, sorted(top_values) if encode else ()
        )
    indexed_df = add_running_totals(
        add_range_buckets(counts_df, (), ["_text"]), (), ["_text"], {"number": lit(1)}
    )
    return CategoricalFeature(
        name,
        fill_value,
        materialize(indexed_df.selectExpr("_text", "number - 1 as _slot")),
    )
