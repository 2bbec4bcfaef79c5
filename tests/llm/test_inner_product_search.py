import numpy as np
import pytest

from learnspark.llm.inner_product_search import top_inner_products
from learnspark.llm.norm_pruning import (
    VectorBatch,
    generate_candidates,
    compute_score_thresholds,
)
from learnspark.llm.queries import nearest_embeddings
from learnspark.llm.sql import NEAREST_EMBEDDINGS
from learnspark.operators.bounded import create_local_df
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_rows

INT64_MAX = 2**63 - 1


def make_clustered_vectors(count, norm_sigma):
    """Generate vectors with tightly clustered directions and log-normal norms with shape `norm_sigma`."""
    rng = np.random.default_rng(count)
    points = rng.standard_normal((20, 6))[
        rng.integers(20, size=count)
    ] + 0.03 * rng.standard_normal((count, 6))
    return (
        points
        / np.linalg.norm(points, axis=1, keepdims=True)
        * rng.lognormal(0, norm_sigma, (count, 1))
    )


def brute_force_search(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda item_id: (-scores[item_id], item_id),
        )[:k]
        rows += [
            (query_id, rank, item_id, scores[item_id])
            for rank, item_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("element", ["bigint", "double"])
def test_search_matches_brute_force(spark, element):
    vectors = make_clustered_vectors(1500, 0.15)
    if element == "bigint":
        vectors = np.floor(20 * vectors).astype(int)
        vectors[::3], vectors[7], vectors[14] = vectors[1], 0, -50
    items = create_local_df(
        spark, enumerate(vectors.tolist()), f"id bigint, vector array<{element}>"
    )
    actual = top_inner_products(items.filter("id % 7 = 0"), items, 5, block_rows=150)
    assert_rows(actual, brute_force_search(vectors, range(0, 1500, 7), 5))


@pytest.mark.parametrize("spread", [0.0, 1.5], ids=["coordinates", "lengths"])
def test_pruning_skips_most_pairs_without_false_negatives(spread):
    vectors = make_clustered_vectors(2000, spread)
    items = VectorBatch(np.arange(2000), vectors, np.linalg.norm(vectors, axis=1))
    queries = items.take(slice(100))
    items = items.take(np.argsort(-items.norms))
    thresholds = compute_score_thresholds(queries, items, 5, False)
    is_candidate = np.zeros((100, 2000), bool)
    for query_rows, item_rows in generate_candidates(queries, thresholds, items):
        is_candidate[np.ix_(query_rows, item_rows)] = True
    assert (
        is_candidate[queries.values @ items.values.T >= thresholds[:, None]].all()
        and is_candidate.mean() < 0.15
    )


def test_handles_edge_case_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (50, None),
        (100, [nan, 1]),
        (1, [inf, 1]),
        (2, [None, 1]),
        (None, [9, 9]),
    ]
    rows += [(3, [-0.001]), (4, []), (-50, [1e30, 1e30, 1]), (5, [0, 2])]
    embeddings = create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    with_conflicting_columns(embeddings, "id", "score").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = [(0, 1, -50, INT64_MAX), (0, 2, 4, 0), (0, 3, 5, 0), (0, 4, 3, -256)]
    expected += [
        (-50, 1, 0, INT64_MAX),
        (-50, 2, 5, INT64_MAX),
        (-50, 3, 4, 0),
        (-50, 4, 3, -INT64_MAX),
    ]
    assert_rows(nearest_embeddings(spark, str(tmp_path)), expected)


def test_handles_empty_inputs_and_single_vector(spark):
    df = with_conflicting_columns(
        create_local_df(spark, [(1, [2.0])], "id bigint, vector array<double>"),
        "norm",
        "bucket",
    )
    for queries, items in ((df, df.limit(0)), (df.limit(0), df), (df, df)):
        assert top_inner_products(queries, items, 3).count() == 0
    assert_rows(top_inner_products(df, df, 3, skip_own=False), [(1, 1, 1, 4.0)])


def test_sample_embeddings_match_sql(spark, large_sample):
    actual = nearest_embeddings(spark, large_sample)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(actual, run_corpus_sql(large_sample, NEAREST_EMBEDDINGS))
