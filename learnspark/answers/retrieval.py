"""Nearest-neighbour passage retrieval, ranked by squared distance between question and passage embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from learnspark.operators.neighbours import PROBED_CELLS, nearest, nearest_by_probing

DEFAULT_TOP_K = 4
_HIT_COLUMNS = (
    "query_id as question_id",
    "rank_no",
    "item_id as passage_id",
    "squared_distance",
)


def retrieve_passages(
    questions_df: DataFrame,
    passages_df: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each question's exact top-k passages within its collection, including the passage columns in `carry`."""
    queries_df, items_df = prepare_search_inputs(
        questions_df, passages_df, "collection_id", carry
    )
    return nearest(queries_df, items_df, top_k).selectExpr(*_HIT_COLUMNS, *carry)


def retrieve_passages_approx(
    questions_df: DataFrame,
    passages_df: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    num_probes: int = PROBED_CELLS,
) -> DataFrame:
    """Return each question's approximate top-k passages across all collections.

    Distances are exact, but a few true neighbours may be missed.
    """
    return nearest_by_probing(
        *prepare_search_inputs(questions_df, passages_df, "0"), top_k, num_probes
    ).selectExpr(*_HIT_COLUMNS)


def prepare_search_inputs(
    questions_df: DataFrame,
    passages_df: DataFrame,
    scope_sql: str,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated questions as search queries and passages as items, dropping null scopes and embeddings."""
    search_cols = (f"{scope_sql} as scope", "embedding as vector")
    queries_df = (
        questions_df.selectExpr("question_id as query_id", *search_cols)
        .dropna()
        .distinct()
    )
    return queries_df, passages_df.selectExpr(
        "passage_id as item_id", *search_cols, *carry
    ).dropna(subset=["scope", "vector"])
