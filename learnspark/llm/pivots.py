"""Find edges between 64-bit fingerprints within a Hamming radius, using a pivot distance table.

By the triangle inequality, two fingerprints within the radius differ by at most the radius in their distance to
any pivot. Each task uses this bound in two ways. It partitions groups at a pivot's median distance, replicating the
fingerprints just above the split to both sides. It then prunes the few candidate pairs in each leaf by their
maximum difference over all pivots. The remaining candidates are verified.

The Spark partitioning uses the same bound. When the bits are split into radius + 1 segments, a close pair has
identical pivot distances in at least one. Each fingerprint is therefore assigned to radius + 1 cells, regardless of
dataset size, and no edge is missed. A cell skewed by a cluster of near-duplicates is split again in the same way,
using the bits outside its segment.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    when,
    xxhash64,
)

from learnspark.operators.bounded import union_all
from learnspark.operators.joins import join_dimension
from learnspark.session import spread, materialize_and_free_shuffle, get_task_count

CELL_ROWS = 1 << 14
# At radius 2, this many splits leave at most 14 free bits, so a cell holds at most CELL_ROWS fingerprints.
MAX_SPLIT_DEPTH = 3
LEAF_ROWS = 24
# The rows of a Hadamard matrix: any two differ in half their bits, so distances to them are uncorrelated.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(64)],
    np.uint64,
)
# Each additional pivot shrinks the largest cell by roughly this factor.
_CELLS_PER_PIVOT = 3
_BYTE_LSB_MASK = 0x0101010101010101


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per pivot and one column per fingerprint."""
    return np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]).view(
        np.int8
    )


def _partition_into_leaves(
    distance_table: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition rows into small overlapping leaves so that every close pair shares a leaf.

    Return the row indices and their leaf ids, sorted by leaf id.
    """
    rows = np.arange(distance_table.shape[1])
    leaf_ids = np.zeros(distance_table.shape[1], np.int64)
    for pivot_distances in distance_table[::-1]:
        sizes = np.bincount(leaf_ids)
        distances = pivot_distances[rows]
        if sizes.max() <= LEAF_ROWS:
            break
        split_points = np.floor(np.bincount(leaf_ids, distances) / sizes - radius / 2)[
            leaf_ids
        ]
        low = distances <= split_points + radius
        high = distances > split_points
        remaining_pairs = (
            np.bincount(leaf_ids, low) ** 2 + np.bincount(leaf_ids, high) ** 2
        )
        should_split = ((sizes > LEAF_ROWS) & (remaining_pairs < 0.85 * sizes**2))[
            leaf_ids
        ]
        low = low | ~should_split
        high = high & should_split
        rows = np.append(rows[low], rows[high])
        leaf_ids = np.append(2 * leaf_ids[low], 2 * leaf_ids[high] + 1)
        leaf_ids = (np.cumsum(np.bincount(leaf_ids) > 0) - 1)[leaf_ids]
    order = np.argsort(leaf_ids, kind="stable")
    return rows[order], leaf_ids[order]


def _is_within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Check whether all eight distances packed into each pair of uint64 values differ by at most `radius`.

    A distance uses seven bits of its byte, so the eighth can record whether a subtraction went below zero.
    """
    sign_mask = np.uint64(0x80 * _BYTE_LSB_MASK)
    bias = np.uint64((0x80 + radius) * _BYTE_LSB_MASK)
    return (left + bias - right) & (right + bias - left) & sign_mask == sign_mask


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). `roots` maps each row to the smallest member of its set."""
    while np.any(roots[left] != roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return roots


def find_local_roots(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within this array."""
    distance_table = compute_pivot_distances(fingerprints)
    roots = np.arange(len(fingerprints))
    rows, leaf_ids = _partition_into_leaves(distance_table, radius)
    packed_distances = list(
        np.ascontiguousarray(distance_table.T).view(np.uint64).T.copy()
    )
    last_in_leaf = np.cumsum(np.bincount(leaf_ids))[leaf_ids] - 1
    positions = np.arange(len(rows))
    for offset in range(1, len(rows)):
        positions = positions[positions + offset <= last_in_leaf[positions]]
        if not len(positions):
            break
        left = rows[positions]
        right = rows[positions + offset]
        is_candidate = roots[left] != roots[right]
        for distances in packed_distances:
            left = left[is_candidate]
            right = right[is_candidate]
            is_candidate = _is_within_radius(distances[left], distances[right], radius)
        is_match = is_candidate & (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        )
        roots = _union_sets(roots, left[is_match], right[is_match])
    return roots


def assign_pivot_cells(
    fingerprints: DataFrame, radius: int, cell_rows: int
) -> DataFrame:
    """Assign each fingerprint to one `cell` per bit segment, keyed by its pivot distances within that segment.

    Enough pivots are used to keep cells small. A cell only needs to find the pairs that are equal in its segment,
    whose bitmask is `agreed`.
    """
    target_cell_count = max(
        fingerprints.count() / cell_rows, get_task_count(fingerprints.sparkSession)
    )
    pivots = PIVOTS[
        : 1 + math.ceil(math.log(target_cell_count, _CELLS_PER_PIVOT))
    ].view(np.int64)
    bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64)
    cell_exprs = []
    for segment_id, segment in enumerate(np.array_split(bits, radius + 1)):
        distances = (
            f"bit_count((fingerprint ^ {pivot}L) & {segment.sum()}L)"
            for pivot in pivots
        )
        cell_exprs.append(
            f"struct(xxhash64({segment_id}, {', '.join(distances)}) as cell, {segment.sum()}L as agreed)"
        )
    return fingerprints.selectExpr(
        "node", "fingerprint", f"inline(array({', '.join(cell_exprs)}))"
    )


def _refine_masks(radius: int) -> Column:
    """Extend the `agreed` mask with each of radius + 1 parts of the free bits. A close pair is equal in some part."""
    free_bits = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (bit & agreed) = 0)"
    part_bits = f"filter({free_bits}, (_, place) -> place % {radius + 1} = part)"
    return expr(
        f"transform(sequence(0, {radius}), part -> aggregate({part_bits}, agreed, (mask, bit) -> mask | bit))"
    )


def split_oversized_cells(
    fingerprints: DataFrame, radius: int, cell_rows: int
) -> DataFrame:
    """Assign fingerprints to cells and split the oversized ones.

    Return `node`, `fingerprint`, `cell`, and the cell's size in `blocks` of `cell_rows` rows. Splitting a cell
    replicates its rows radius + 1 times, while pairing its blocks replicates them once per block. The cheaper
    option is used.
    """
    cells = assign_pivot_cells(fingerprints, radius, cell_rows)
    final_cells = []
    for depth in range(MAX_SPLIT_DEPTH + 1):
        sizes = cells.groupBy("cell", "agreed").agg(
            ceil(count("*") / cell_rows).alias("blocks")
        )
        refined_masks = when(
            (col("blocks") > radius + 1) & (depth < MAX_SPLIT_DEPTH),
            _refine_masks(radius),
        )
        oversized = materialize_and_free_shuffle(
            sizes.filter("blocks > 1").select(
                "cell", "blocks", refined_masks.alias("finer")
            )
        )
        with_sizes = join_dimension(cells, oversized, "cell", "left")
        final_cells.append(
            with_sizes.filter("finer is null").select(
                "node", "fingerprint", "cell", "blocks"
            )
        )
        if oversized.filter("finer is not null").isEmpty():
            break
        subcells = with_sizes.selectExpr(
            "node", "fingerprint", "explode(finer) as agreed"
        )
        cells = materialize_and_free_shuffle(subcells).withColumn(
            "cell", expr("xxhash64(agreed, fingerprint & agreed)")
        )
    return union_all(final_cells).fillna({"blocks": 1})


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as all `fingerprint` pairs within `radius`.

    The fingerprints must be distinct. A task emits at most one edge per fingerprint, however many pairs it finds.
    A cell still too large for one task is hashed into blocks, and each block pair is processed as a separate group.
    With radius 2 and the default cell size, a fingerprint is replicated at most 81 times, however dense its cluster.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    cells = split_oversized_cells(fingerprints, radius, cell_rows)
    block_pairs = cells.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) as own",
        "explode(sequence(0, blocks - 1)) as other",
    )
    group_key = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    groups = block_pairs.select("node", "fingerprint", group_key.alias("group"))

    def find_group_edges(rows: pa.Table) -> pa.Table:
        members = rows.sort_by("node")
        nodes = members["node"].to_numpy()
        roots = nodes[
            find_local_roots(members["fingerprint"].to_numpy().view(np.uint64), radius)
        ]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    return (
        spread(groups, "group")
        .groupBy("group")
        .applyInArrow(find_group_edges, "node bigint, root bigint")
    )
