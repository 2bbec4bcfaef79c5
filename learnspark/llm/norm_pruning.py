"""Top-k inner product search of a block of similar-norm vectors for a block of queries (Teflioudi et al., 2015).

A query's threshold is a score that at least k candidates are known to reach. Dividing it by the query's norm and the
block's largest norm gives the minimum cosine similarity of any result in the block. Norm pruning drops vectors whose
norm is too small to reach the threshold; coordinate pruning drops those whose direction violates the cosine bound on
the query's largest coordinates. Each query uses the cheaper strategy, and the remaining candidates are verified by
computing their inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FOCUS_COORDINATES = 3
# Gathering one vector by index costs about as much as multiplying this many in a dense product.
GATHER_COST = 8
TILE_ROWS, PAIRS_PER_LOT = 256, 8192
# Bounds are relaxed by this much so that rounding errors never prune a valid result.
FLOAT_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


class VectorBatch(NamedTuple):
    """The `id`, `vector` and `norm` columns of a batch as NumPy arrays."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> VectorBatch:
        """Build a batch from an Arrow table, zero-padding vectors shorter than `dim`."""
        flat_values = pc.list_flatten(table["vector"]).to_numpy()
        values = np.zeros((table.num_rows, dim), flat_values.dtype)
        values[
            np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        ] = flat_values
        return cls(table["id"].to_numpy(), values, table["norm"].to_numpy())

    def take(self, indices: np.ndarray | slice) -> VectorBatch:
        return VectorBatch(*(column[indices] for column in self))

    def directions(self) -> np.ndarray:
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


def _approximate_scores(
    queries: VectorBatch, items: VectorBatch, k: int, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return all floating-point inner products, and a threshold just below each query's `k`-th best score."""
    scores = (
        queries.values.astype(float, copy=False)
        @ items.values.astype(float, copy=False).T
    )
    if items.values.dtype.kind == "i":
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max, out=scores)
    if exclude_self:
        scores[queries.ids[:, None] == items.ids] = -np.inf
    if len(items.ids) < k:
        return scores, np.full(len(scores), -np.inf)
    return (
        scores,
        np.partition(scores, -k, axis=1)[:, -k]
        - FLOAT_TOLERANCE * queries.norms * items.norms.max(),
    )


def compute_score_thresholds(
    queries: VectorBatch, items: VectorBatch, k: int, exclude_self: bool
) -> np.ndarray:
    """Return a lower bound on each query's `k`-th best score among `items`."""
    tiles = (
        queries.take(slice(start, start + TILE_ROWS))
        for start in range(0, len(queries.ids), TILE_ROWS)
    )
    return np.concatenate(
        [_approximate_scores(tile, items, k, exclude_self)[1] for tile in tiles]
    )


def generate_candidates(
    queries: VectorBatch, thresholds: np.ndarray, items: VectorBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of query indices with their unpruned item indices. `items` must be sorted by descending norm."""
    can_prune = (thresholds > 0) & (queries.norms > 0) & (items.norms[0] > 0)
    min_norms = np.divide(
        thresholds, queries.norms, out=np.zeros_like(thresholds), where=can_prune
    ) * (1 - FLOAT_TOLERANCE)
    candidate_counts = np.searchsorted(-items.norms, -min_norms, side="right")
    use_norm_pruning = candidate_counts > 0

    query_rows = np.flatnonzero(can_prune & use_norm_pruning)
    if len(query_rows):
        query_directions = queries.take(query_rows).directions()
        item_directions = items.directions()
        focus_coords = np.argsort(-np.abs(query_directions), axis=1)[
            :, :FOCUS_COORDINATES
        ]
        angles = np.arccos(
            np.take_along_axis(query_directions, focus_coords, axis=1).clip(-1, 1)
        )
        max_angle = np.arccos((min_norms[query_rows] / items.norms[0]).clip(max=1))[
            :, None
        ] + np.sqrt(FLOAT_TOLERANCE)
        low = np.cos((angles + max_angle).clip(max=np.pi)) - FLOAT_TOLERANCE
        high = np.cos((angles - max_angle).clip(min=0)) + FLOAT_TOLERANCE
        for coordinate in np.unique(focus_coords[:, 0]):
            query_group = np.flatnonzero(focus_coords[:, 0] == coordinate)
            order = np.argsort(item_directions[:, coordinate])
            starts, ends = np.searchsorted(
                item_directions[order, coordinate],
                [low[query_group, 0], high[query_group, 0]],
            )
            is_cheaper = (
                GATHER_COST * (ends - starts)
                < candidate_counts[query_rows[query_group]]
            )
            use_norm_pruning[query_rows[query_group[is_cheaper]]] = False
            for i, range_start, range_end in zip(
                query_group[is_cheaper],
                starts[is_cheaper],
                ends[is_cheaper],
                strict=True,
            ):
                item_coords = item_directions[
                    np.ix_(order[range_start:range_end], focus_coords[i])
                ]
                yield query_rows[[i]], order[range_start:range_end][
                    ((low[i] <= item_coords) & (item_coords <= high[i])).all(axis=1)
                ]

    query_rows = np.flatnonzero(use_norm_pruning)[
        np.argsort(candidate_counts[use_norm_pruning])
    ]
    for start in range(0, len(query_rows), TILE_ROWS):
        tile = query_rows[start : start + TILE_ROWS]
        yield tile, np.arange(candidate_counts[tile[-1]])


def _exact_products(queries: VectorBatch, items: VectorBatch) -> np.ndarray:
    """Compute row-wise inner products. Integer products are exact and saturate at the bigint limits."""
    if items.values.dtype.kind == "i" and np.any(
        queries.norms * items.norms > _INT64_INFO.max / 2
    ):
        return (
            (queries.values.astype(object) * items.values)
            .sum(axis=1)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(int)
        )
    return (queries.values * items.values).sum(axis=1)


def search_block(
    queries: VectorBatch,
    thresholds: np.ndarray,
    items: VectorBatch,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Return `query_id`, `id` and `score` for each query's top `k` items that reach its threshold.

    Ties are broken by ascending id.
    """
    items = items.take(np.argsort(-items.norms))
    results = [(queries.ids[:0], items.ids[:0], np.empty(0, items.values.dtype))]
    for query_rows, item_rows in generate_candidates(queries, thresholds, items):
        query_batch, candidates = queries.take(query_rows), items.take(item_rows)
        approx_scores, local_thresholds = _approximate_scores(
            query_batch, candidates, k, exclude_self
        )
        min_scores = np.maximum(
            local_thresholds,
            thresholds[query_rows]
            - FLOAT_TOLERANCE * query_batch.norms * items.norms[0],
        )
        query_idx, item_idx = np.nonzero(
            (approx_scores >= min_scores[:, None]) & (approx_scores > -np.inf)
        )
        chunks = np.array_split(
            np.arange(len(query_idx)), len(query_idx) // PAIRS_PER_LOT + 1
        )
        scores = np.concatenate(
            [
                _exact_products(
                    query_batch.take(query_idx[chunk]), candidates.take(item_idx[chunk])
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort((~candidates.ids[item_idx], scores, -query_idx))[::-1]
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            (
                query_batch.ids[query_idx[top_k]],
                candidates.ids[item_idx[top_k]],
                scores[top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "id", "score"],
    )
