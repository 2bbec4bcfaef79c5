"""Length bucketing: batch sequences of similar length together to minimize padding.

Dynamic programming over the length histogram finds the bucket boundaries with the least padding. Within each
bucket, sequences are shuffled with a fixed seed and assigned to batches up to the token budget.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from learnspark.llm.frames import salted_join
from learnspark.operators.ranking import add_shuffled_positions
from learnspark.session import spread, materialize_and_free_shuffle

COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class PackingPolicy:
    """Limits on tokens per sequence (`max_length`), bucket count (`buckets`) and tokens per batch (`batch_tokens`)."""

    max_length: int = 4096
    buckets: int = 16
    batch_tokens: int = 1 << 16
    seed: int = 42

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 0 < self.max_length <= self.batch_tokens:
            raise ValueError(
                "There must be a bucket, and a batch must hold at least one sequence of max_length"
            )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return the bucket lengths that minimize padding, given `counts[i]` sequences of each ascending `lengths[i]`."""
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.append(0, np.cumsum(counts))
    # min_cost[b, j] is the minimum padded token count for the j shortest lengths in b buckets.
    # splits[b, j] is the index at which the last of those buckets starts.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    splits = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], splits[1:, end] = costs.min(axis=1), costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = splits[bucket, end]
    return boundaries[::-1]


def _split_into_sequences(doc_counts: DataFrame, max_length: int) -> DataFrame:
    """Return one row per document copy and chunk, spreading heavily duplicated rows across tasks to avoid skew."""
    copy_ranges = doc_counts.withColumn(
        "first", expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_TASK}L))")
    )
    copy_no = expr(
        f"explode(sequence(first, least(first + {COPIES_PER_TASK}, copies) - 1))"
    )
    copies = spread(copy_ranges, "document", "first").withColumn("copy_no", copy_no)
    starts = expr(
        f"explode(sequence(0L, greatest(document.length - 1, 0), {max_length}L))"
    )
    chunks = copies.select("document", "copy_no", starts.alias("token_start"))
    return chunks.withColumn(
        "n_tokens", expr(f"int(least(document.length - token_start, {max_length}))")
    )


def _assign_batch_slots(documents: DataFrame, policy: PackingPolicy) -> DataFrame:
    """Assign a bucket, batch and slot to every chunk of each `document`, a struct with its `length` in tokens."""
    doc_counts = documents.groupBy("document").agg(count("*").alias("copies"))
    sequences = materialize_and_free_shuffle(
        _split_into_sequences(doc_counts, policy.max_length)
    )
    # An empty document takes a row of padding. The histogram has at most max_length rows.
    required_length = greatest("n_tokens", lit(1))
    histogram = (
        sequences.groupBy(required_length.alias("room"))
        .count()
        .toArrow()
        .sort_by("room")
    )
    boundaries = optimal_boundaries(
        histogram["room"].to_numpy(), histogram["count"].to_numpy(), policy.buckets
    )
    bucket_length = coalesce(
        *(when(required_length <= boundary, boundary) for boundary in boundaries),
        lit(policy.max_length),
    )
    sequence_key = struct("document", "copy_no", "token_start")
    bucketed = sequences.withColumns(
        {"bucket_length": bucket_length, "sequence": sequence_key}
    )
    batch_size = f"({policy.batch_tokens} div bucket_length)"
    return add_shuffled_positions(
        bucketed, "sequence", policy.seed, ["bucket_length"]
    ).selectExpr(
        *("document", "copy_no", "token_start", "n_tokens", "bucket_length"),
        f"(position - 1) div {batch_size} as batch_no",
        f"int((position - 1) % {batch_size}) as slot",
        "bucket_length - n_tokens as padding",
    )


def plan_batches(
    docs: DataFrame, token_count: Column, policy: PackingPolicy = PackingPolicy()
) -> DataFrame:
    """Plan batch assignments from each row's `doc_id` and `token_count`.

    Returns one row per sequence: `doc_id`, `copy_no`, `token_start`, `n_tokens`, the batch key (`bucket_length` and
    `batch_no`), the `slot` within the batch, and `padding`. Only the last batch of a bucket can have free slots.

    Long documents are split into several sequences, never truncated. A document with a null or zero token count
    becomes a row of padding in the shortest bucket. Duplicate rows are all packed and distinguished by `copy_no`.
    Null ids are treated like any other id. Other columns are ignored, and empty input produces empty output.
    """
    document = struct(
        "doc_id", coalesce(token_count, lit(0)).cast("bigint").alias("length")
    )
    assignments = _assign_batch_slots(docs.select(document.alias("document")), policy)
    return assignments.select("document.doc_id", "*").drop("document")


def pack_batches(
    docs: DataFrame,
    token_ids: Column,
    pad_id: int,
    policy: PackingPolicy = PackingPolicy(),
) -> DataFrame:
    """Return one row per batch: `bucket_length`, `batch_no`, and per-slot `doc_ids`, `lengths` and padded `input_ids`.

    Follows the same rules as `plan_batches`. `token_ids` is evaluated twice, so materialize it first if it is costly.
    """
    tokenized = docs.select("doc_id", coalesce(token_ids, array()).alias("ids"))
    document = expr(
        "struct(doc_id, bigint(size(ids)) as length, xxhash64(ids) as digest) as document"
    )
    step = policy.max_length
    starts = f"sequence(0, greatest(size(ids) - 1, 0), {step})"
    chunk_expr = f"inline(transform({starts}, at -> struct(bigint(at) as token_start, slice(ids, at + 1, {step}) as ids)))"
    chunk_key = ["document", "token_start"]
    chunks = tokenized.select(document, expr(chunk_expr)).dropDuplicates(chunk_key)
    assigned_chunks = salted_join(
        _assign_batch_slots(tokenized.select(document), policy),
        chunks,
        chunk_key,
        "copy_no",
    )
    padded_ids = concat("ids", array_repeat(lit(pad_id), col("padding"))).alias("ids")
    rows = sort_array(
        collect_list(struct("slot", "document.doc_id", "n_tokens", padded_ids))
    )
    batches = assigned_chunks.groupBy("bucket_length", "batch_no").agg(
        rows.alias("rows")
    )
    return batches.selectExpr(
        "bucket_length",
        "batch_no",
        "rows.doc_id as doc_ids",
        "rows.n_tokens as lengths",
        "rows.ids as input_ids",
    )
