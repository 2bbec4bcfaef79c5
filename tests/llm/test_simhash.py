import re

import numpy as np
import pytest
import xxhash

from learnspark.llm.components import connected_components
from learnspark.llm.pivots import (
    split_oversized_cells,
    find_hamming_edges,
    find_local_roots,
    assign_pivot_cells,
)
from learnspark.llm.queries import simhash_groups
from learnspark.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from learnspark.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    brute_force_components,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows


def reference_simhash(doc_text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), doc_text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count):
    """Generate random fingerprints, chains of near-duplicates a few bit flips apart, and one dense cluster."""
    rng = np.random.default_rng(count)
    fingerprints = rng.integers(0, 2**64, count, np.uint64).tolist()
    for _ in range(count):
        flipped_bits = rng.choice(64, rng.integers(1, 5), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [
        fingerprints[0] ^ noise << 20
        for noise in rng.integers(0, 1 << 16, count).tolist()
    ]
    return rng.permutation(np.unique(np.array(fingerprints, np.uint64)))


def brute_force_roots(fingerprints, radius):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    roots = np.arange(len(fingerprints))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(fingerprints)).min(axis=1), roots
    ):
        roots = next_roots
    return roots


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 9])
def test_pivot_pruning_preserves_connected_components(radius):
    fingerprints = make_clustered_fingerprints(700)
    assert np.array_equal(
        find_local_roots(fingerprints, radius), brute_force_roots(fingerprints, radius)
    )


def test_cell_and_block_partitioning_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(500)
    df = create_local_df(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "node bigint, fingerprint bigint",
    )
    components = connected_components(
        find_hamming_edges(df, 2, cell_rows=60), "node", "root"
    )
    assert_rows(
        components,
        [
            pair
            for pair in enumerate(brute_force_roots(fingerprints, 2).tolist())
            if pair[0] != pair[1]
        ],
    )


@pytest.mark.parametrize("count", [10_000, 1_000_000])
def test_cell_size_is_bounded_with_replication_factor_three(spark, count):
    df = spark.range(count).selectExpr("id as node", "xxhash64(id) as fingerprint")
    total_rows, max_cell_rows = (
        assign_pivot_cells(df, 2, 2000)
        .groupBy("cell")
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    assert total_rows == 3 * count and max_cell_rows <= 2000


def test_split_cells_colocate_all_close_pairs_in_dense_cluster(spark):
    rng = np.random.default_rng(5)
    flip_masks = (
        np.packbits(rng.random((1500, 64)) < 0.03, axis=1).view(np.uint64).ravel()
    )
    fingerprints = np.unique(flip_masks ^ np.uint64(0xF00DFACE12345678))
    df = create_local_df(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "node bigint, fingerprint bigint",
    )
    cells = [set() for _ in fingerprints]
    for row in split_oversized_cells(df, 2, cell_rows=10).collect():
        cells[row.node].add(row.cell)
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    )
    assert len(close_pairs) > 10 * len(fingerprints) and all(
        cells[left] & cells[right] for left, right in close_pairs
    )


def test_replication_factor_is_bounded_for_dense_cluster(spark):
    # These fingerprints all match on two of three segments. Pairing blocks would replicate each one 600 times.
    cluster_df = spark.range(30_000).selectExpr(
        "id as node", "id * 2654435761 % 2097152 as fingerprint"
    )
    replica_counts = (
        split_oversized_cells(cluster_df, 2, cell_rows=100)
        .groupBy("node")
        .sum("blocks")
    )
    assert replica_counts.agg({"sum(blocks)": "max"}).first()[0] <= 81


def test_handles_edge_case_rows(spark):
    long_text = text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "One"),
        (5, "oNE\x0b"),
        (6, "É a b"),
        (7, "é a b"),
    ]
    rows += [
        (8, long_text),
        (9, long_text + " more"),
        (-3, "x y z w"),
        (-3, "x y z w"),
        (None, "One"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA),
        "fingerprint",
        "component_id",
        "row",
        "rank_no",
    )
    components = [1, 1, 1, 4, 4, 6, 7, 8, 8, -3, -3, None, None]
    signed_fingerprints = (
        np.array([reference_simhash(doc_text) for _, doc_text in rows], np.uint64)
        .view(np.int64)
        .tolist()
    )
    assert_rows(
        find_near_duplicate_groups(docs),
        list(
            zip([row[0] for row in rows], signed_fingerprints, components, strict=True)
        ),
    )
    assert_rows(
        drop_near_duplicates(docs),
        [(*rows[n], *["mine"] * 4) for n in (0, 3, 5, 6, 7, 9, 11, 12)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_groups_match_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    components = brute_force_components(
        fingerprints,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2,
    )
    assert_rows(
        simhash_groups(spark, sample),
        [(n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints],
    )
