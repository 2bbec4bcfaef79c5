"""Temperature mixing: build a training stream that upsamples small sources.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional). The exponent is
found by bisection. Each source then fills its token budget with blocks of documents, reshuffled deterministically
every epoch, so no document repeats until all documents from its source have been used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit, pmod, struct

from learnspark.functions.numbers import seeded_hash, seeded_uniform
from learnspark.llm.frames import null_safe_key, unpack_row, salted_join, pack_row
from learnspark.operators.ranking import BUCKET_COLUMN, add_running_totals
from learnspark.session import materialize_and_free_shuffle

BISECTION_STEPS = 50
DEFAULT_FLATTENING = 0.75
BLOCKS_PER_BUCKET = 10_000


@dataclass(frozen=True)
class MixingPolicy:
    """Configuration for the mixed training stream.

    `entropy_bits` is the target entropy of the weights; by default it lies three quarters of the way from the entropy
    of proportional weights to that of uniform weights. No source is read more than `max_epochs` times, even if the
    target is then missed. `token_budget` defaults to the corpus size and is capped at `max_epochs` times that size.
    """

    entropy_bits: float | None = None
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 1 << 17
    seed: int = 42

    def budget(self, corpus_tokens: float) -> float:
        return min(
            corpus_tokens if self.token_budget is None else self.token_budget,
            self.max_epochs * corpus_tokens,
        )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies `predicate`, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def solve_exponent(
    sizes: np.ndarray, sources: np.ndarray, policy: MixingPolicy
) -> float:
    """Find the mixing exponent for a corpus in which `sources[i]` sources have `sizes[i]` tokens each.

    A larger exponent lowers both the entropy and the number of epochs over the smallest source.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sources @ sizes**exponent)

    def compute_entropy(exponent: float) -> float:
        return -sources @ (
            compute_weights(exponent) * np.log2(compute_weights(exponent))
        )

    target_entropy = policy.entropy_bits
    if target_entropy is None:
        target_entropy = compute_entropy(1.0) + DEFAULT_FLATTENING * (
            compute_entropy(0.0) - compute_entropy(1.0)
        )
    budget = policy.budget(sources @ sizes)
    entropy_exponent = _bisect(
        lambda exponent: compute_entropy(exponent) < target_entropy
    )
    epoch_limit_exponent = _bisect(
        lambda exponent: np.max(budget * compute_weights(exponent) / sizes)
        <= policy.max_epochs
    )
    return max(entropy_exponent, epoch_limit_exponent)


def source_weights(
    token_counts: DataFrame, policy: MixingPolicy = MixingPolicy()
) -> DataFrame:
    """Return `source`, `source_tokens`, `exponent`, `weight` and `source_budget` per source with `n_tokens` above 0.

    Only the distinct source sizes are collected to the driver; a corpus of T tokens has at most sqrt(2T) of them.
    """
    totals = (
        token_counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"))
        .filter("source_tokens > 0")
    )
    totals = materialize_and_free_shuffle(totals)
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, sources = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = solve_exponent(sizes, sources, policy) if len(sizes) else 1.0
    weight = F.pow("source_tokens", exponent) / float(sources @ sizes**exponent)
    budget = F.round(weight * float(policy.budget(sources @ sizes))).cast("bigint")
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "source_budget": budget}
    )


def _assign_blocks(
    token_counts: DataFrame, weights: DataFrame, policy: MixingPolicy
) -> DataFrame:
    """Hash each source's documents into blocks of about `block_tokens`, and add their token offset as `in_block`."""
    keyed_docs = token_counts.filter("n_tokens > 0").withColumn(
        "key", null_safe_key("source")
    )
    keyed_weights = weights.withColumn("key", null_safe_key("source")).drop("source")
    doc_hash = seeded_hash(policy.seed, "doc_id")
    num_blocks = ceil(col("source_tokens") / policy.block_tokens)
    block_docs = salted_join(keyed_docs, keyed_weights, ["key"], "doc_id").withColumn(
        "block_no", pmod(doc_hash, num_blocks)
    )
    block_window = (
        Window.partitionBy("key", "block_no")
        .orderBy(doc_hash, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return block_docs.withColumn(
        "in_block", F.sum("n_tokens").over(block_window) - col("n_tokens")
    )


def _permute_blocks(block_docs: DataFrame, policy: MixingPolicy) -> DataFrame:
    """Shuffle the blocks for each `epoch` and return their starting `block_offset` in the source's stream."""
    blocks = block_docs.groupBy(
        "key", "block_no", "source_tokens", "source_budget"
    ).agg(F.sum("n_tokens").alias("size"))
    block_epochs = blocks.withColumn(
        "epoch", expr("explode(sequence(0, int(source_budget div source_tokens)))")
    )
    # Buckets follow stream order, so the running total of a large source is distributed across many tasks.
    sort_key = seeded_uniform(policy.seed, "key", "epoch", "block_no")
    num_buckets = ceil(col("source_tokens") / (policy.block_tokens * BLOCKS_PER_BUCKET))
    bucketed = block_epochs.withColumn(
        BUCKET_COLUMN, col("epoch") * num_buckets + floor(sort_key * num_buckets)
    )
    running_totals = add_running_totals(
        bucketed, ["key"], [sort_key, "block_no"], {"spent": col("size")}
    )
    return running_totals.selectExpr(
        "key", "block_no", "epoch", "spent - size as block_offset"
    )


def plan_mixture(
    docs: DataFrame, token_count: Column, policy: MixingPolicy = MixingPolicy()
) -> DataFrame:
    """Return one row for each time a document is sampled, given its `doc_id`, `source` and `token_count`.

    The columns are `doc_id`, `source`, `n_tokens`, `epoch` (zero-based), `block_no`, `source_offset` (the number of
    preceding tokens from the same source), `position`, and the source's `exponent`, `weight` and `source_budget`.
    Sorting by `position`, which ranges from 0 to 1, interleaves the sources so that every segment of the stream has
    the target weights. Documents are never split, so a source can exceed its budget by less than one document.

    A null source is treated like any other source. Documents with a null or zero token count are never sampled. Rows
    with the same id and source, including nulls, are counted and sampled as one document. Other columns are ignored,
    and empty input produces empty output.
    """
    row_tokens = docs.select("doc_id", "source", token_count.alias("n_tokens"))
    token_counts = materialize_and_free_shuffle(
        row_tokens.groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    block_docs = materialize_and_free_shuffle(
        _assign_blocks(token_counts, source_weights(token_counts, policy), policy)
    )
    samples = block_docs.join(_permute_blocks(block_docs, policy), ["key", "block_no"])
    with_offsets = samples.withColumn(
        "source_offset", col("block_offset") + col("in_block")
    )
    return with_offsets.filter("source_offset < source_budget").selectExpr(
        *("doc_id", "source", "n_tokens", "epoch", "block_no", "source_offset"),
        "source_offset / source_budget as position",
        *("exponent", "weight", "source_budget"),
    )


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    policy: MixingPolicy = MixingPolicy(),
    keep_order: bool = True,
) -> DataFrame:
    """Resample the rows of `docs` according to `plan_mixture`. `keep_order` adds or replaces `epoch` and `position`."""
    join_key = struct("doc_id", "source").alias("key")
    samples = plan_mixture(docs, token_count, policy).select(
        join_key, "epoch", "position"
    )
    mixed = docs.select(join_key, pack_row()).join(samples, "key")
    return unpack_row(
        mixed,
        {"epoch": col("epoch"), "position": col("position")} if keep_order else None,
    )
