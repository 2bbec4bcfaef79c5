"""Encoded rows without their zeros, so that a row costs the same however many categories there are.

A sparse row is an array of the numbers, followed by one slot per text column: the position of the row's category
among that column's own, or the number of those categories if it is unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from learnspark.operators.vectors import map_vectors

# A task expands only so many values at a time.
DENSE_CELLS = 1 << 22
MISSING_INDEX = -1


class SparseLayout(NamedTuple):
    """How many `numbers` a sparse row begins with, and the number of categories of each text column."""

    numbers: int
    sizes: tuple[int, ...]

    @property
    def width(self) -> int:
        """The length of a row with one indicator per category."""
        return self.numbers + sum(self.sizes)

    @property
    def starts(self) -> np.ndarray:
        """For each place in a sparse row, its first place in a dense one."""
        return np.cumsum([0, *[1] * self.numbers, *self.sizes])[:-1]

    def locate(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each dense feature in a sparse row, and the slot that sets it; `NO_SLOT` for a number."""
        places = np.searchsorted(self.starts, features, side="right") - 1
        return places, np.where(
            places < self.numbers, MISSING_INDEX, features - self.starts[places]
        )

    def dense(self, rows: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """A matrix of sparse rows, with one indicator per category."""
        expanded = np.zeros((len(rows), self.width), dtype)
        expanded[:, : self.numbers] = rows[:, : self.numbers]
        slots = rows[:, self.numbers :].astype(np.int64)
        row, column = np.nonzero(slots < np.array(self.sizes))
        expanded[row, self.starts[self.numbers + column] + slots[row, column]] = 1
        return expanded

    def dense_parts(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        step = max(1, DENSE_CELLS // max(self.width, 1))
        return (
            self.dense(rows[start : start + step])
            for start in range(0, len(rows), step)
        )

    def mapped(
        self, function: Callable[[np.ndarray], np.ndarray], result_type: str
    ) -> Column:
        """A function of dense matrices, applied to the sparse `features`. Null features give null."""

        def in_parts(rows: np.ndarray) -> np.ndarray:
            return np.concatenate([function(part) for part in self.dense_parts(rows)])

        return map_vectors(in_parts, "features", result_type)

    def power_sum_sql(self, power: int) -> str:
        """The sum over a row's dense values, each raised to a positive power, from its sparse `features`."""
        numbers = (f"pow(features[{place}], {power})" for place in range(self.numbers))
        indicators = (
            f"double(features[{place}] < {size})"
            for place, size in enumerate(self.sizes, self.numbers)
        )
        return " + ".join(["0d", *numbers, *indicators])

    def for_mllib(self, encoded: DataFrame) -> DataFrame:
        """Replace the sparse `features`, none of them null, by MLlib's own sparse vectors. No job runs."""
        parts = {
            f"_number{place}": col("features")[place] for place in range(self.numbers)
        }
        inputs = list(parts)
        rows = encoded.withColumns(parts)
        for place, size in enumerate(self.sizes, self.numbers):
            if size:
                # MLlib sets no indicator for the last slot, which is that of an unseen category.
                kind = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
                rows = rows.select(
                    "*", col("features")[place].alias(f"_slot{place}", metadata=kind)
                )
                rows = (
                    OneHotEncoder(inputCol=f"_slot{place}", outputCol=f"_hot{place}")
                    .fit(rows)
                    .transform(rows)
                )
                inputs.append(f"_hot{place}")
        assembled = VectorAssembler(inputCols=inputs, outputCol="_vector").transform(
            rows
        )
        # Without their attributes, MLlib's trees split indicators by a threshold, like any number.
        vector = col("_vector").alias(
            "features", metadata={"ml_attr": {"num_attrs": self.width}}
        )
        return assembled.select(vector, *encoded.drop("features").columns)
