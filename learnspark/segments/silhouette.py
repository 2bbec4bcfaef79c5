"""Euclidean silhouette scores, computed without comparing all pairs of learners.

MLlib's evaluator uses squared distances, so it can rank clusterings differently. A learner's silhouette is
(b - a) / max(a, b), where a is the mean distance to the rest of its cluster and b is the smallest mean distance
to another cluster. The score is 0 for a singleton cluster, and null if there is no other cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, expr

from learnspark.functions.columns import quoted
from learnspark.operators.joins import skew_aware_join
from learnspark.operators.vectors import (
    Summands,
    distributed_sum_by_key,
    to_list_column,
    to_matrix,
    nearest_centres,
    iter_row_slices,
    squared_distances,
)
from learnspark.segments.cells import compute_cell_summands, cells_from_sums
from learnspark.segments.space import LearnerFeatureSpace

ROUNDING_TOLERANCE = 1e-11
_POINT_COLUMNS = ("answers", "weight", "cluster")


def approx_silhouettes(
    points: DataFrame, pivots: np.ndarray, label_columns: Sequence[str]
) -> DataFrame:
    """Add a `silhouettes` array with each point's score for each column of integer cluster labels.

    Distances to individual cluster members are approximated by the root mean square distance to the
    points in each of the cluster's cells. This is exact for cells with one distinct point, and very
    close for small cells.
    """
    num_pivots = len(pivots)
    num_clusterings = len(label_columns)

    def iter_cell_summands(batch: pa.RecordBatch) -> Summands:
        cell_ids = nearest_centres(to_matrix(batch["vector"]), pivots)
        summands = compute_cell_summands(batch)
        for i, name in enumerate(label_columns):
            yield (
                np.asarray(batch[name], np.int64) * num_pivots + cell_ids
            ) * num_clusterings + i, summands

    keys, sums = distributed_sum_by_key(
        points.select("vector", "weight", *label_columns), iter_cell_summands
    )
    if not len(keys):
        return points.withColumn("silhouettes", expr("array(double(null))"))
    summaries = [
        cells_from_sums(keys[mask] // (num_pivots * num_clusterings), sums[mask])
        for mask in keys % num_clusterings == np.c_[:num_clusterings]
    ]

    @arrow_udf("array<double>")
    def silhouettes_udf(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        features = to_matrix(vectors)
        label_matrix = to_matrix(labels)
        scores = np.empty(label_matrix.shape)
        for i, cells in enumerate(summaries):
            cluster_ids = np.unique(cells.keys)
            weights = (cells.keys[:, None] == cluster_ids) * cells.weights[:, None]
            for chunk in iter_row_slices(len(features), len(weights)):
                sq_distances = (
                    squared_distances(features[chunk], cells.centres) + cells.spreads
                )
                distance_sums = (
                    np.sqrt(sq_distances * (sq_distances > ROUNDING_TOLERANCE))
                    @ weights
                )
                scores[chunk, i] = _compute_silhouettes(
                    distance_sums,
                    weights.sum(axis=0),
                    np.searchsorted(cluster_ids, label_matrix[chunk, i]),
                )
        return to_list_column(scores)

    scores = silhouettes_udf("vector", array(*label_columns))
    return points.withColumn("silhouettes", scores).withColumn(
        "silhouettes", expr("transform(silhouettes, score -> nanvl(score, null))")
    )


def exact_silhouettes(space: LearnerFeatureSpace, cluster_expr: str) -> DataFrame:
    """Return each point's `cluster` (from the SQL expression `cluster_expr`), `weight` and exact `silhouette`.

    With one-hot encoding, distance depends only on the numeric values and the number of matching answers.
    Rows are therefore counted per subset of answers, and inclusion-exclusion gives the number of rows in
    each cluster that match a point on exactly 0, 1, 2, ... answers. Cost scales with
    points x clusters x distinct numeric values, so the last two should have low cardinality.
    """
    num_categorical = len(space.encoder.categorical)

    def build_distance_sum_sql(num_matches: int) -> str:
        subset_sizes = range(num_matches, num_categorical + 1)
        row_count_expr = " + ".join(
            f"{(-1) ** (size - num_matches) * comb(size, num_matches)} * sharing{size}"
            for size in subset_sizes
        )
        return f"({row_count_expr}) * sqrt(gap + {2 * (num_categorical - num_matches)})"

    sq_distance_expr = "aggregate(zip_with(numbers, theirs, (x, y) -> (x - y) * (x - y)), 0d, (sum, term) -> sum + term)"
    distance_sum_expr = " + ".join(
        map(build_distance_sum_sql, range(num_categorical + 1))
    )
    cluster_distances = (
        _count_matching_answers(space, cluster_expr)
        .withColumn("gap", expr(sq_distance_expr))
        .groupBy(*_POINT_COLUMNS, "other")
        .agg(expr(f"sum({distance_sum_expr}) as total"), expr("sum(sharing0) as size"))
    )
    mean_distances = cluster_distances.groupBy(*_POINT_COLUMNS).agg(
        expr("max(if(other <=> cluster, try_divide(total, size - 1), null)) as a"),
        expr("min(if(other <=> cluster, null, total / size)) as b"),
    )
    score_expr = "if(b is null, null, coalesce(try_divide(b - a, greatest(a, b)), 0d))"
    return mean_distances.selectExpr("cluster", "weight", f"{score_expr} as silhouette")


def mean_silhouette_by_cluster(scored: DataFrame) -> DataFrame:
    """Return the size and weighted mean `silhouette` of each `cluster`, along with the overall weighted mean."""
    totals = scored.groupBy("cluster").agg(
        expr("sum(weight) as size"), expr("sum(weight * silhouette) as total")
    )
    global_window = Window.partitionBy()
    return totals.select(
        "cluster",
        expr("bigint(size) as segment_size"),
        expr("total / size as silhouette"),
        (F.sum("total").over(global_window) / F.sum("size").over(global_window)).alias(
            "overall_silhouette"
        ),
    )


def _count_matching_answers(space: LearnerFeatureSpace, cluster_expr: str) -> DataFrame:
    """Count matching rows per point, compared cluster (`other`) and compared numeric values (`theirs`).
    `sharingN` is the number of rows matching the point on a subset of N answers, summed over all such subsets.
    """
    categorical_columns = [
        quoted(feature.name) for feature in space.encoder.categorical
    ]
    numeric_expr = f"cast(array({', '.join(feature.sql for feature in space.encoder.numeric)}) as array<double>)"
    pattern_fields = [
        "subset",
        *(
            f"if(getbit(subset, {bit}) = 1, {column}, null)"
            for bit, column in enumerate(categorical_columns)
        ),
    ]
    subsets = space.points.selectExpr(
        "*",
        "answers.*",
        f"explode(sequence(0, {2 ** len(categorical_columns) - 1})) as subset",
    )
    patterns = subsets.selectExpr(
        "answers",
        "weight",
        f"{cluster_expr} as cluster",
        f"{numeric_expr} as numbers",
        f"struct({', '.join(pattern_fields)}) as pattern",
    )
    members = patterns.selectExpr(
        "pattern", "cluster as other", "numbers as theirs", "weight"
    )
    counts = members.groupBy("pattern", "other", "theirs").agg(
        F.sum("weight").alias("rows")
    )
    match_count_exprs = (
        f"sum(if(bit_count(pattern.subset) = {n}, rows, 0)) as sharing{n}"
        for n in range(len(categorical_columns) + 1)
    )
    return (
        skew_aware_join(patterns, counts, "pattern")
        .groupBy(*_POINT_COLUMNS, "numbers", "other", "theirs")
        .agg(*map(expr, match_count_exprs))
    )


def _compute_silhouettes(
    distance_sums: np.ndarray, cluster_sizes: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute silhouettes from each point's total distance to each cluster, or NaN if there is only one cluster."""
    if len(cluster_sizes) == 1:
        return np.full(len(labels), np.nan)
    is_member = labels[:, None] == np.arange(len(cluster_sizes))
    intra_dist = distance_sums[is_member] / np.maximum(cluster_sizes[labels] - 1, 1)
    inter_dist = np.where(is_member, np.inf, distance_sums / cluster_sizes).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(labels)),
        where=(max_dist > 0) & (cluster_sizes[labels] > 1),
    )
