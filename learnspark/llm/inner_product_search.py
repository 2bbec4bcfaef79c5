"""Exact top-k maximum inner product search over vectors bucketed by norm.

The largest-norm vectors give each query a score threshold. A query is then routed only to buckets whose norms can
reach that threshold, where query blocks are scored against item blocks with further pruning (`norm_pruning`). Pruning
helps when norms vary or neighbours are close. Otherwise the result is still exact, at the cost of dense block products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, floor, lit, log, size
from pyspark.sql.types import IntegralType, StructType

from learnspark.llm.norm_pruning import (
    FLOAT_TOLERANCE,
    TILE_ROWS,
    VectorBatch,
    compute_score_thresholds,
    search_block,
)
from learnspark.operators.blocks import BlockJoinSide, apply_to_block_pairs
from learnspark.operators.ranking import top_n_per_group
from learnspark.session import materialize_and_free_shuffle, get_task_count

BLOCK_ROWS = 8192
# Fraction of the items used to compute score thresholds, capped at one block.
THRESHOLD_SAMPLE_FRACTION = 0.05
# Norms within a bucket differ by at most this factor, so the range of doubles spans fewer than 16,000 buckets.
BUCKET_RATIO = 1.1


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Add a `norm` column and return the distinct rows with a non-null id and a finite norm."""
    typed = vectors.selectExpr(
        "bigint(id) as id", f"cast(vector as array<{element_type}>) as vector"
    ).distinct()
    with_norm = typed.selectExpr(
        "*", "sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x)) as norm"
    )
    return with_norm.filter("id is not null and norm < double('inf')")


def _assign_queries_to_buckets(
    queries: DataFrame,
    top_by_norm: VectorBatch,
    buckets: pa.Table,
    k: int,
    skip_own: bool,
) -> DataFrame:
    """Add each query's score threshold (`floor`) and replicate the query to every `bucket` that can reach it."""
    bucket_ids = buckets["bucket"].to_numpy()
    max_norms = buckets["norm"].to_numpy()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_vectors = VectorBatch.of(batch, top_by_norm.values.shape[1])
            thresholds = compute_score_thresholds(
                query_vectors, top_by_norm, k, skip_own
            )
            with_threshold = batch.append_column("floor", pa.array(thresholds))
            for bucket_id, max_norm in zip(bucket_ids, max_norms, strict=True):
                bucket_queries = with_threshold.filter(
                    query_vectors.norms * max_norm * (1 + FLOAT_TOLERANCE) >= thresholds
                )
                yield bucket_queries.append_column(
                    "bucket", pa.array(np.full(bucket_queries.num_rows, bucket_id))
                )

    return queries.mapInArrow(
        route, f"{queries.schema.toDDL()}, floor double, bucket bigint"
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` highest-scoring items per query, as `query_id`, `rank` (1-based), `id` and `score`.

    Both inputs have `id` and `vector` columns. Ties go to the smaller id, and `skip_own` excludes items with the
    query's id. Integer vectors produce exact bigint scores that saturate instead of overflowing; others give doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated and other columns are ignored. The result is empty if either input is empty.
    """
    integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    element_type = "bigint" if integral else "double"
    # Among identical vectors, only the smallest ids can reach the top k, regardless of the number of duplicates.
    candidates = top_n_per_group(
        _filter_valid_vectors(items, element_type), ["vector"], ["id"], k + 1
    ).drop("rank_no")
    bucket = coalesce(floor(log(BUCKET_RATIO, "norm")), lit(np.iinfo(np.int64).min))
    bucketed = materialize_and_free_shuffle(candidates.withColumn("bucket", bucket))
    valid_queries = materialize_and_free_shuffle(
        _filter_valid_vectors(queries, element_type)
    )

    dim = (
        bucketed.select("vector")
        .union(valid_queries.select("vector"))
        .agg(F.max(size("vector")))
        .first()[0]
        or 1
    )
    buckets = (
        bucketed.groupBy("bucket")
        .agg(F.max("norm").alias("norm"), count("*").alias("rows"))
        .toArrow()
    )
    num_items = sum(buckets["rows"].to_pylist())
    sample_size = min(block_rows, k + math.ceil(THRESHOLD_SAMPLE_FRACTION * num_items))
    top_by_norm = VectorBatch.of(
        bucketed.orderBy(desc("norm"), "id").limit(sample_size).toArrow(), dim
    )
    routed_queries = materialize_and_free_shuffle(
        _assign_queries_to_buckets(valid_queries, top_by_norm, buckets, k, skip_own)
    )

    def search(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        thresholds = query_block["floor"].to_numpy()
        return search_block(
            VectorBatch.of(query_block, dim),
            thresholds,
            VectorBatch.of(item_block, dim),
            k,
            skip_own,
        )

    schema = StructType.fromDDL(f"query_id bigint, id bigint, score {element_type}")
    item_block_rows = min(
        block_rows, max(TILE_ROWS, num_items // get_task_count(items.sparkSession))
    )
    sides = BlockJoinSide(routed_queries, "id", block_rows), BlockJoinSide(
        bucketed, "id", item_block_rows
    )
    block_results = apply_to_block_pairs(*sides, ["bucket"], search, schema)
    top_k = top_n_per_group(block_results, ["query_id"], [desc("score"), "id"], k)
    return top_k.select("query_id", col("rank_no").alias("rank"), "id", "score")
