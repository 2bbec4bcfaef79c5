"""Helpers for processing array columns as NumPy matrices on executors and summing them across partitions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    expr,
    lit,
    log,
    log2,
    try_divide,
)

from learnspark.functions.numbers import seeded_uniform
from learnspark.operators.bounded import SizeLimitError

MAX_SUM_ELEMENTS = 30_000_000
# Elements per working matrix, sized to fit in the CPU cache.
WORKING_MATRIX_ELEMENTS = 1 << 19

Summands = Iterable[tuple[np.ndarray, np.ndarray]]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors (arrays or `to_packed_column` output) to rows of a float64 matrix, skipping nulls."""
    num_rows = len(vectors) - vectors.null_count
    if pa.types.is_list(vectors.type):
        values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    else:
        values = np.frombuffer(b"".join(np.asarray(vectors.drop_null())))
    return values.reshape(num_rows, len(values) // max(num_rows, 1))


def to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed_column(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark copies in bulk rather than element by element."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, buffer]
    ).cast(pa.binary())


def iter_row_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices sized so that a chunk with `num_cols` columns fits in one working matrix."""
    chunk_size = max(1, WORKING_MATRIX_ELEMENTS // max(num_cols, 1))
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vector_col: Column | str, return_type: str
) -> Column:
    """Apply `func`, which maps a matrix to one scalar or vector per row, as an Arrow UDF. Nulls are preserved."""

    @arrow_udf(return_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch))
        result = func(to_matrix(batch))
        column = to_list_column(result) if result.ndim == 2 else pa.array(result)
        null_mask = np.asarray(batch.is_null())
        return (
            column.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))
            if null_mask.any()
            else column
        )

    return map_batch(vector_col)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances from points to centres with one matrix product, subject to rounding error."""
    distances = points @ (-2 * centres.T)
    distances += np.square(centres).sum(axis=1)
    distances += np.square(points).sum(axis=1)[:, None]
    return np.maximum(distances, 0, out=distances)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    scaled_centres = -2 * centres.T
    squared_norms = np.square(centres).sum(axis=1)
    nearest = np.empty(len(points), np.int32)
    for row_slice in iter_row_slices(len(points), len(centres)):
        nearest[row_slice] = (
            points[row_slice] @ scaled_centres + squared_norms
        ).argmin(axis=1)
    return nearest


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the element-wise sum of the rows for each key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return unique_keys, np.add.reduceat(rows[order], group_starts, axis=0)


def distributed_sum_by_key(
    df: DataFrame, summands_fn: Callable[[pa.RecordBatch], Summands]
) -> tuple[np.ndarray, np.ndarray]:
    """Run `sum_by_key` across a DataFrame on the integer keys and rows that `summands_fn` yields for each batch.

    Keys must be indices into a model, such as centres or tree nodes, so the result is small enough to collect.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            keys, rows = zip(
                *acc, *(sum_by_key(*pair) for pair in summands_fn(batch)), strict=True
            )
            acc = [sum_by_key(np.concatenate(keys), np.concatenate(rows))]
        for keys, rows in acc:
            yield pa.record_batch(
                {
                    "key": keys.astype(np.int64),
                    "sums": to_list_column(rows.astype(np.float64)),
                }
            )

    partial_sums = df.mapInArrow(
        sum_partition, "key bigint, sums array<double>"
    ).selectExpr("key", "posexplode(sums)")
    totals = (
        partial_sums.groupBy("key", "pos")
        .agg(F.sum("col").alias("total"))
        .limit(MAX_SUM_ELEMENTS + 1)
        .toArrow()
    )
    if len(totals) > MAX_SUM_ELEMENTS:
        raise SizeLimitError(f"Expected at most {MAX_SUM_ELEMENTS:,} sums")
    totals = totals.sort_by([("key", "ascending"), ("pos", "ascending")])
    keys = np.unique(np.asarray(totals["key"]))
    return keys, np.array(totals["total"]).reshape(
        len(keys), len(totals) // max(len(keys), 1)
    )


def sample_vectors(
    df: DataFrame, key: str, sample_size: int, seed: int, weight_expr: str = "1"
) -> np.ndarray:
    """Return a weighted sample of up to `sample_size` `vector` values, drawn by key without replacement.

    Selects the rows with the lowest priority, an exponential variate divided by the weight (Efraimidis and Spirakis, 2006).
    An initial scan finds the priority cutoff; otherwise every task would send its own lowest `sample_size` rows.
    """
    priority = coalesce(
        try_divide(-log(seeded_uniform(seed, key)), expr(weight_expr)),
        lit(sys.float_info.max),
    )
    log2_bucket = ceil(log2(priority))
    bucket_counts = sorted(df.groupBy(log2_bucket).count().collect())
    cutoff_index = np.searchsorted(
        np.cumsum([count for _, count in bucket_counts]), sample_size
    )
    candidates = (
        df.filter(log2_bucket <= bucket_counts[cutoff_index][0])
        if cutoff_index < len(bucket_counts)
        else df
    )
    return to_matrix(
        candidates.orderBy(priority, key)
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )


def update_centroids(
    points: DataFrame, centre_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """Run one k-means iteration over weighted `points` for several sets of centres in a single scan.

    Each centre is updated to the weighted mean of its assigned points; centres of empty clusters are unchanged.
    """
    offsets = np.cumsum([0, *map(len, centre_sets)])

    def assign_weighted_points(batch: pa.RecordBatch) -> Summands:
        vectors = to_matrix(batch["vector"])
        weights = np.asarray(batch["weight"])
        weighted_rows = np.column_stack([weights, vectors * weights[:, None]])
        for offset, centres in zip(offsets[:-1], centre_sets, strict=True):
            yield offset + nearest_centres(vectors, centres), weighted_rows

    nonempty_clusters, sums = distributed_sum_by_key(
        points.select("vector", "weight"), assign_weighted_points
    )
    updated_centres = np.concatenate(centre_sets)
    updated_centres[nonempty_clusters] = sums[:, 1:] / sums[:, :1]
    return np.split(updated_centres, offsets[1:-1])


def vector_digest(vector_col: str) -> Column:
    """Hash each vector to a 128-bit join key, which is much smaller than the vector itself."""
    return expr(
        f"named_struct('high', xxhash64(1, {vector_col}), 'low', xxhash64(2, {vector_col}))"
    )
