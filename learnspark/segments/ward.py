"""Ward (1963) hierarchical clustering of cell summaries. Exact when every distinct point has its own cell."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column

from learnspark.operators.vectors import map_vectors, nearest_centres
from learnspark.segments.cells import CellSummaries


def ward_cluster(pivots: np.ndarray, cells: CellSummaries, k: int) -> Column:
    """Return the zero-based Ward cluster label of the cell containing `vector`."""
    cell_labels = np.zeros(len(pivots), np.int32)
    cell_labels[cells.keys] = ward_labels(cells.centres, cells.weights, k)
    return map_vectors(
        lambda vectors: cell_labels[nearest_centres(vectors, pivots)], "vector", "int"
    )


def ward_labels(centres: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Apply the lowest-cost merges until `k` clusters remain, and return each centre's cluster label."""
    labels = np.arange(len(centres))
    for _, target, source in sorted(_compute_ward_merges(centres, weights))[
        : max(len(centres) - k, 0)
    ]:
        labels[labels == labels[source]] = labels[target]
    return np.unique(labels, return_inverse=True)[1]


def _compute_ward_merges(
    centres: np.ndarray, weights: np.ndarray
) -> list[tuple[float, int, int]]:
    """Return all merges as (sum-of-squares increase, target, source), using the nearest-neighbour chain algorithm."""
    centres, weights = centres.copy(), weights.copy()
    is_merged = np.zeros(len(centres), bool)
    chain = []
    merges = []
    while len(merges) < len(centres) - 1:
        if not chain:
            chain.append(int(is_merged.argmin()))
        current = chain[-1]
        offsets = centres - centres[current]
        costs = np.einsum("ij,ij->i", offsets, offsets) * (
            weights * weights[current] / (weights + weights[current])
        )
        costs[is_merged] = costs[current] = np.inf
        nearest = int(costs.argmin())
        if len(chain) < 2 or costs[chain[-2]] > costs[nearest]:
            chain.append(nearest)
            continue
        target, chain = chain[-2], chain[:-2]
        merges.append((costs[target], target, current))
        centres[target] = np.average(
            centres[[target, current]], axis=0, weights=weights[[target, current]]
        )
        weights[target] += weights[current]
        is_merged[current] = True
    return merges
