"""Select the number of k-means clusters by silhouette score."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from learnspark.config import DEFAULTS
from learnspark.segments.cells import CellSummaries
from learnspark.segments.kmeans import fit_kmeans, nearest_cluster, squared_gap
from learnspark.segments.silhouette import approx_silhouettes

CLUSTER_COUNTS = range(2, 9)


@dataclass(frozen=True)
class ClusteringTrial:
    """Metrics and centroids of the best k-means clustering found for one value of k."""

    k: int
    learners: int
    inertia: float
    silhouette: float
    centres: np.ndarray


def evaluate_cluster_counts(
    points: DataFrame,
    pivots: np.ndarray,
    cells: CellSummaries,
    k_values: Iterable[int] = CLUSTER_COUNTS,
    seed: int = DEFAULTS.seed,
) -> list[ClusteringTrial]:
    """Fit k-means for each k that does not exceed the cell count, and evaluate all clusterings together."""
    valid_k_values = [k for k in k_values if k <= len(cells.keys)]
    if not valid_k_values:
        return []
    centres_by_k = fit_kmeans(points, cells, valid_k_values, seed=seed)
    label_columns = {
        f"cluster_of_{k}": nearest_cluster(centres)
        for k, centres in centres_by_k.items()
    }
    scored = approx_silhouettes(
        points.withColumns(label_columns), pivots, list(label_columns)
    )
    scored = scored.withColumn("gaps", array(*map(squared_gap, centres_by_k.values())))
    metric_exprs = (
        f"struct(bigint(sum(weight)), sum(weight * gaps[{i}]), sum(weight * silhouettes[{i}]) / sum(weight))"
        for i in range(len(centres_by_k))
    )
    metrics_row = scored.selectExpr(*metric_exprs).first()
    return [
        ClusteringTrial(k, *metrics, centres_by_k[k])
        for k, metrics in zip(centres_by_k, metrics_row, strict=True)
    ]


def select_best_trial(trials: list[ClusteringTrial]) -> ClusteringTrial:
    """Return the trial with the highest silhouette score, breaking ties by smallest k."""
    if not trials:
        raise ValueError("Segments need at least two different sets of answers")
    return max(trials, key=lambda trial: (trial.silhouette, -trial.k))
