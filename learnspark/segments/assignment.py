"""Compute segment centroids and assign learners to the nearest one."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from learnspark.operators.bounded import collect_bounded
from learnspark.operators.vectors import map_vectors

MAX_SEGMENTS = 5000
TIE_BREAK_DECIMALS = 9


def compute_segment_centroids(
    points: DataFrame, segment_expr: str
) -> dict[str, np.ndarray]:
    """Return each segment's weighted centroid, keyed by the value of the SQL expression `segment_expr`."""
    coordinates_df = points.selectExpr(
        f"{segment_expr} as segment", "weight", "posexplode(vector) as (axis, value)"
    )
    means_df = coordinates_df.groupBy("segment", "axis").agg(
        expr("sum(weight * value) / sum(weight) as mean")
    )
    centres_df = means_df.groupBy("segment").agg(
        expr("sort_array(collect_list(struct(axis, mean))).mean")
    )
    return {
        name: np.array(centre)
        for name, centre in collect_bounded(centres_df, "segments", MAX_SEGMENTS)
    }


def assign(points: DataFrame, centres: Mapping[str, np.ndarray]) -> DataFrame:
    """Add the nearest centroid's name as `segment`, and its `distance`. Ties go to the first name in sort order."""
    names = sorted(centres)
    centre_vectors = [centres[name] for name in names]

    def find_nearest_centre(vectors: np.ndarray) -> np.ndarray:
        distances = np.column_stack(
            [np.linalg.norm(vectors - centre, axis=1) for centre in centre_vectors]
        )
        nearest_indices = distances.round(TIE_BREAK_DECIMALS).argmin(axis=1)
        return np.column_stack(
            [nearest_indices, distances[np.arange(len(vectors)), nearest_indices]]
        )

    assigned_df = points.withColumn(
        "found", map_vectors(find_nearest_centre, "vector", "array<double>")
    )
    segment = get(lit(names).cast("array<string>"), expr("int(found[0])"))
    return assigned_df.withColumns(
        {"segment": segment, "distance": expr("found[1]")}
    ).drop("found")
