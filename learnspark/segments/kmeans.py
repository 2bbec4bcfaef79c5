"""Multi-start k-means for multiple values of k, using a small number of shared scans.

A separate MLlib fit for each start and k would take thousands of scans. Instead, each run gets good initial
centroids from the cell summaries. All runs then share the same scans of the full dataset until each converges,
and are ranked by their inertia on the full dataset.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from learnspark.config import DEFAULTS
from learnspark.operators.vectors import (
    Summands,
    update_centroids,
    distributed_sum_by_key,
    map_vectors,
    to_matrix,
    nearest_centres,
    squared_distances,
)
from learnspark.segments.cells import CellSummaries
from learnspark.session import get_task_count

NUM_STARTS = 20
MAX_ITERATIONS = 300
CONVERGENCE_TOLERANCE = 1e-4

# (number of clusters, start index)
Run = tuple[int, int]


def fit_kmeans(
    points_df: DataFrame,
    cells: CellSummaries,
    k_values: Iterable[int],
    num_starts: int = NUM_STARTS,
    seed: int = DEFAULTS.seed,
) -> dict[int, np.ndarray]:
    """Return the best centroids for each k, or one per point if k exceeds the number of distinct points."""
    runs = [(k, start) for k in k_values for start in range(num_starts)]
    centres = _fit_initial_centroids(points_df.sparkSession, cells, runs, seed)
    active_runs = list(runs)
    for _ in range(MAX_ITERATIONS):
        if not active_runs:
            break
        updated = dict(
            zip(
                active_runs,
                update_centroids(points_df, [centres[run] for run in active_runs]),
                strict=True,
            )
        )
        active_runs = [
            run
            for run in active_runs
            if np.abs(updated[run] - centres[run]).max() > CONVERGENCE_TOLERANCE
        ]
        centres |= updated
    # Cast to float32 to discard rounding noise that depends on summation order.
    inertias = (
        _compute_inertias(points_df, [centres[run] for run in runs])
        .astype(np.float32)
        .reshape(-1, num_starts)
    )
    return {
        k: centres[k, k_inertias.argmin()]
        for (k, _), k_inertias in zip(runs[::num_starts], inertias, strict=True)
    }


def nearest_cluster(centres: np.ndarray) -> Column:
    """Return the index of the centroid nearest to `vector`."""
    return map_vectors(partial(nearest_centres, centres=centres), "vector", "int")


def squared_gap(centres: np.ndarray) -> Column:
    """Return the squared distance from `vector` to its nearest centroid."""
    return map_vectors(
        partial(_min_squared_distances, centres=centres), "vector", "double"
    )


def _min_squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(vectors - centres[nearest_centres(vectors, centres)]).sum(axis=1)


def _compute_inertias(
    points_df: DataFrame, centre_sets: list[np.ndarray]
) -> np.ndarray:
    def compute_batch_inertias(batch: pa.RecordBatch) -> Summands:
        vectors = to_matrix(batch["vector"])
        weights = np.asarray(batch["weight"])
        yield np.arange(len(centre_sets)), np.array(
            [
                [weights @ _min_squared_distances(vectors, centres)]
                for centres in centre_sets
            ]
        )

    return distributed_sum_by_key(
        points_df.select("vector", "weight"), compute_batch_inertias
    )[1].ravel()


def _fit_initial_centroids(
    spark: SparkSession, cells: CellSummaries, runs: list[Run], seed: int
) -> dict[Run, np.ndarray]:
    vectors, weights = cells.centres, cells.weights

    def fit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, start in (
            runs[run_id] for batch in batches for run_id in batch["id"].to_pylist()
        ):
            initial_centres = _init_kmeans_plus_plus(
                vectors,
                weights,
                min(k, len(vectors)),
                np.random.default_rng([seed, k, start]),
            )
            centres = _run_lloyd(vectors, weights, initial_centres).tolist()
            yield pa.record_batch({"k": [k], "start": [start], "centres": [centres]})

    run_ids_df = spark.range(
        len(runs), numPartitions=min(get_task_count(spark), len(runs))
    )
    results = run_ids_df.mapInArrow(
        fit_runs, "k bigint, start bigint, centres array<array<double>>"
    ).collect()
    return {(k, start): np.array(centres) for k, start, centres in results}


def _init_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates by weighted squared distance and keeps the one that minimizes inertia.
    """
    centre_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
    sq_dists = np.square(vectors - vectors[centre_indices[0]]).sum(axis=1)
    while len(centre_indices) < k and sq_dists.any():
        candidates = rng.choice(
            len(vectors),
            2 + int(math.log(k)),
            p=weights * sq_dists / (weights @ sq_dists),
        )
        candidate_sq_dists = np.minimum(
            sq_dists[:, None], squared_distances(vectors, vectors[candidates])
        )
        best_index = (weights @ candidate_sq_dists).argmin()
        centre_indices.append(candidates[best_index])
        sq_dists = candidate_sq_dists[:, best_index]
    return vectors[centre_indices]


def _run_lloyd(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until cluster assignments stop changing, up to `MAX_ITERATIONS`."""
    labels = None
    for _ in range(MAX_ITERATIONS):
        previous_labels = labels
        labels = nearest_centres(vectors, centres)
        if np.array_equal(previous_labels, labels):
            break
        member_weights = (labels == np.arange(len(centres))[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centres = np.divide(
            member_weights @ vectors,
            cluster_weights,
            out=centres.copy(),
            where=cluster_weights > 0,
        )
    return centres
