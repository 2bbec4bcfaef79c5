"""Summarize any number of weighted points into a bounded number of cells (micro-clusters).

Every point contributes to its cell's weight, centroid and variance. The `segment_cells` setting controls the number
of cells, trading runtime against the accuracy of Ward clustering and silhouette scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from learnspark.config import DEFAULTS
from learnspark.operators.vectors import (
    Summands,
    sample_vectors,
    distributed_sum_by_key,
    map_vectors,
    to_matrix,
    nearest_centres,
)

PIVOT_DECIMALS = 9


class CellSummaries(NamedTuple):
    """Per-cell key, total weight, weighted centroid and mean squared distance to the centroid."""

    keys: np.ndarray
    weights: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray


def choose_pivots(
    points_df: DataFrame,
    max_pivots: int = DEFAULTS.segment_cells,
    seed: int = DEFAULTS.seed,
) -> np.ndarray:
    """Select up to `max_pivots` distinct points as cell pivots, using all points if they fit within the limit.

    Otherwise, sample half by weight and half by weighted squared distance from the first half,
    so that outliers get their own cells.
    """
    candidates = sample_vectors(points_df, "point_id", max_pivots + 1, seed, "weight")
    if len(candidates) > max_pivots:
        base_pivots = candidates[: max_pivots // 2]

        def compute_squared_distances(vectors: np.ndarray) -> np.ndarray:
            return np.square(
                vectors - base_pivots[nearest_centres(vectors, base_pivots)]
            ).sum(axis=1)

        distances_df = points_df.withColumn(
            "gap", map_vectors(compute_squared_distances, "vector", "double")
        )
        distant_pivots = sample_vectors(
            distances_df,
            "point_id",
            max_pivots - len(base_pivots),
            seed + 1,
            "weight * gap",
        )
        candidates = np.concatenate([base_pivots, distant_pivots])
    _, unique_indices = np.unique(
        candidates.round(PIVOT_DECIMALS) + 0.0, axis=0, return_index=True
    )
    return candidates[np.sort(unique_indices)]


def compute_cell_summands(batch: pa.RecordBatch) -> np.ndarray:
    """Return each point's contribution to its cell's sums: weight, weighted squared norm and weighted vector."""
    vectors = to_matrix(batch["vector"])
    weights = np.asarray(batch["weight"])
    return (
        np.column_stack(
            [np.ones(len(vectors)), np.square(vectors).sum(axis=1), vectors]
        )
        * weights[:, None]
    )


def cells_from_sums(keys: np.ndarray, sums: np.ndarray) -> CellSummaries:
    """Build cell summaries from the per-cell sums of `compute_cell_summands`."""
    centres = sums[:, 2:] / sums[:, :1]
    return CellSummaries(
        keys,
        sums[:, 0],
        centres,
        (sums[:, 1] / sums[:, 0] - np.square(centres).sum(axis=1)).clip(0),
    )


def summarize_cells(points_df: DataFrame, pivots: np.ndarray) -> CellSummaries:
    """Aggregate points by nearest pivot and return the non-empty cells, keyed by pivot index."""

    def assign_to_cells(batch: pa.RecordBatch) -> Summands:
        yield nearest_centres(
            to_matrix(batch["vector"]), pivots
        ), compute_cell_summands(batch)

    return cells_from_sums(
        *distributed_sum_by_key(points_df.select("vector", "weight"), assign_to_cells)
    )
