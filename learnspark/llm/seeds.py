"""Extract seeds (hashed word n-grams) and join each one to its first occurrence in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline

from learnspark.llm.frames import group_bounds, salted_join, bloom_prefilter
from learnspark.llm.words import TokenizedTexts, make_range_hasher, iter_text_slices
from learnspark.session import spread, materialize_and_free_shuffle, get_task_count

# Approximate size of a chunk of texts. A bucket receives as many seeds as one chunk produces.
SEED_BATCH_BYTES = 1 << 23
# A seed is a hot key (`crowded`) if its count in a chunk exceeds this and would fill half a packet.
# Hot seeds are never collected in a single task.
MIN_HOT_SEED_COUNT = 32
_BUCKETS_PER_TASK = 4
_NUM_COUNTERS = 1 << 17
_OCCURRENCES_PER_ROW = 512
_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<i8"), ("doc_id", "<i8"), ("crowded", "?"), ("position", "<i4")]
)
# Each occurrence has a `doc_id`, a `position` and a `number` that indexes the per-seed arrays in the same row.
_MATCHED_SCHEMA = (
    "crowded boolean, doc_id array<bigint>, position array<int>, number array<smallint>, "
    "seed array<bigint>, source_doc_id array<bigint>, source_position array<int>, count array<int>"
)
_PER_SEED_COLUMNS = ("seed", "source_doc_id", "source_position", "count")


class SeedJoinResult(NamedTuple):
    """Occurrences of the seeds that appear in multiple documents.

    `shared` holds every occurrence, with the seed's `count`. `matches` holds those outside the seed's first document,
    with that document's `source_doc_id` and the seed's first `source_position` in it.
    """

    shared: DataFrame
    matches: DataFrame


def compute_ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every n-gram of `length` words."""
    starts = np.arange(len(word_hashes) - length + 1)
    return make_range_hasher(word_hashes)(starts, starts + length).view(np.int64)


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each window.

    Identical spans of text select the same minimizers regardless of their offset.
    """
    num_windows = max(len(hashes) - window + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    offsets = np.zeros(num_windows, np.min_scalar_type(window))
    for offset in range(1, window):
        shifted = hashes[offset : offset + num_windows]
        np.maximum(
            offsets, (shifted < min_hashes) * offsets.dtype.type(offset), out=offsets
        )
        np.minimum(min_hashes, shifted, out=min_hashes)
    return np.arange(num_windows) + offsets


def _extract_seed_occurrences(
    texts: pa.RecordBatch, seed_words: int, window: int
) -> np.ndarray:
    """Extract the minimizer of every `window` consecutive n-grams of `seed_words` words in each text."""
    tokens = TokenizedTexts(texts["text"])
    hashes = compute_ngram_hashes(tokens.hashes, seed_words)
    text_indices = tokens.owners()
    minimizers = find_minimizers(hashes, window)
    minimizers = minimizers[
        text_indices[: len(minimizers)]
        == text_indices[len(text_indices) - len(minimizers) :]
    ]
    positions = minimizers[group_bounds(minimizers)[:-1]]
    occurrences = np.zeros(len(positions), _OCCURRENCE_DTYPE)
    text_indices = text_indices[positions]
    occurrences["seed"], occurrences["position"] = (
        hashes[positions],
        positions - tokens.bounds[text_indices],
    )
    occurrences["doc_id"] = np.asarray(texts["doc_id"])[text_indices]
    return occurrences


def _pack_by_bucket(occurrences: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Serialize a chunk's occurrences into one binary packet per bucket.

    One occurrence of each hot seed goes to its hash bucket to flag the seed as hot there. The rest are spread across
    all buckets to avoid skew.
    """
    counter_ids = (occurrences["seed"] >> 32) & (_NUM_COUNTERS - 1)
    occurrences["crowded"] = (
        np.bincount(counter_ids)
        > max(MIN_HOT_SEED_COUNT, len(occurrences) // (2 * buckets))
    )[counter_ids]
    bucket_ids = (occurrences["seed"] % buckets).astype(np.min_scalar_type(buckets))
    hot_indices = np.flatnonzero(occurrences["crowded"])
    repeat_indices = np.delete(
        hot_indices, np.unique(occurrences["seed"][hot_indices], return_index=True)[1]
    )
    bucket_ids[repeat_indices] = repeat_indices % buckets
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    occurrences = occurrences.take(order)
    bounds = group_bounds(bucket_ids)
    buffers = [
        None,
        pa.py_buffer((bounds * occurrences.itemsize).astype(np.int32)),
        pa.py_buffer(occurrences.view(np.uint8)),
    ]
    packets = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.record_batch(
        {"bucket": bucket_ids[bounds[:-1]].astype(np.int64), "packet": packets}
    )


def _partition_seeds(
    seed_words: int, window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], SEED_BATCH_BYTES)
    ):
        occurrences = [
            _extract_seed_occurrences(chunk[rows], seed_words, window)
            for rows in iter_text_slices(chunk["text"])
        ]
        yield _pack_by_bucket(np.concatenate(occurrences), buckets)


def _match_bucket(packets: pa.Table) -> pa.Table:
    """Match each shared seed in a bucket to its first occurrence, and pack the results into array columns.

    Occurrences of hot seeds are returned in separate rows, flagged as `crowded`.
    """
    occurrences = np.frombuffer(
        b"".join(np.asarray(packets["packet"])), _OCCURRENCE_DTYPE
    )
    order = np.argsort(occurrences["seed"])
    counts = np.diff(group_bounds(occurrences["seed"][order]))
    occurrences = occurrences.take(
        order[np.repeat(counts > 1, counts) | occurrences["crowded"][order]]
    )
    bounds = group_bounds(occurrences["seed"])
    counts = np.diff(bounds).astype(np.int32)

    def reduce_by_seed(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, bounds[:-1]), counts)

    source_ids = reduce_by_seed(np.minimum, occurrences["doc_id"])
    is_hot = reduce_by_seed(np.logical_or, occurrences["crowded"])
    is_later_doc = occurrences["doc_id"] > source_ids
    source_positions = reduce_by_seed(
        np.minimum,
        np.where(is_later_doc, np.iinfo(np.int32).max, occurrences["position"]),
    )
    seed_columns = dict(
        zip(
            _PER_SEED_COLUMNS,
            (
                occurrences["seed"],
                source_ids,
                source_positions,
                np.repeat(counts, counts),
            ),
            strict=True,
        )
    )

    def pack_occurrences(indices: np.ndarray, hot: bool) -> pa.Table:
        row_numbers = np.arange(len(indices)) // _OCCURRENCES_PER_ROW
        offsets = group_bounds(row_numbers)
        run_bounds = group_bounds(row_numbers, occurrences["seed"][indices])
        run_offsets = np.searchsorted(run_bounds, offsets)
        first_indices = indices[run_bounds[:-1]]
        seed_indices = (
            np.repeat(np.arange(len(first_indices)), np.diff(run_bounds))
            - run_offsets[row_numbers]
        )
        return pa.table(
            {"crowded": np.full(len(offsets) - 1, hot)}
            | {
                name: pa.ListArray.from_arrays(offsets, occurrences[name][indices])
                for name in ("doc_id", "position")
            }
            | {
                "number": pa.ListArray.from_arrays(
                    offsets, seed_indices.astype(np.int16)
                )
            }
            | {
                name: pa.ListArray.from_arrays(run_offsets, values[first_indices])
                for name, values in seed_columns.items()
            }
        )

    is_shared = reduce_by_seed(np.logical_or, is_later_doc) & ~is_hot
    return pa.concat_tables(
        [
            pack_occurrences(np.flatnonzero(is_shared), False),
            pack_occurrences(np.flatnonzero(is_hot), True),
        ]
    )


def join_seeds(seeds: DataFrame) -> SeedJoinResult:
    """Join each seed to its first occurrence. A seed in n documents yields n - 1 matches rather than all pairs."""
    seeds = materialize_and_free_shuffle(seeds)
    seed_stats = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("count"),
    )
    counts = materialize_and_free_shuffle(
        seed_stats.filter("source_doc_id < last_doc_id").drop("last_doc_id")
    )
    shared = materialize_and_free_shuffle(
        salted_join(seeds, counts, ["seed"], "doc_id", counts=counts)
    )
    source_positions = (
        shared.filter("doc_id = source_doc_id")
        .groupBy("seed")
        .agg(F.min("position").alias("source_position"))
    )
    later_occurrences = shared.filter("doc_id > source_doc_id")
    return SeedJoinResult(
        shared,
        salted_join(
            later_occurrences, source_positions, ["seed"], "doc_id", counts=counts
        ),
    )


def join_minimizers(
    texts: DataFrame, seed_words: int, window: int, text_bytes: int
) -> SeedJoinResult:
    """Compute the `join_seeds` result for the minimizer seeds of `texts`, whose total size is about `text_bytes`.

    Most seeds occur once, and one row per seed would cost more than extracting them. They are therefore shuffled in
    binary packets and matched within buckets of bounded size. Only hot seeds, which would overflow a bucket, are
    joined as rows.
    """
    buckets = max(
        text_bytes // SEED_BATCH_BYTES,
        _BUCKETS_PER_TASK * get_task_count(texts.sparkSession),
    )
    partition_fn = partial(_partition_seeds, seed_words, window, buckets)
    packets = texts.select("doc_id", "text").mapInArrow(
        partition_fn, "bucket bigint, packet binary"
    )
    matched = materialize_and_free_shuffle(
        spread(packets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_match_bucket, _MATCHED_SCHEMA)
    )

    def unpack_occurrences(hot: bool) -> DataFrame:
        occurrence = inline(arrays_zip("doc_id", "position", "number"))
        rows = matched.filter(col("crowded") == hot).select(
            *_PER_SEED_COLUMNS, occurrence
        )
        return rows.selectExpr(
            "doc_id",
            "position",
            *(f"{name}[number] as {name}" for name in _PER_SEED_COLUMNS),
        )

    hot_result = join_seeds(
        unpack_occurrences(True).select("doc_id", "position", "seed")
    )
    regular_seeds = unpack_occurrences(False)
    shared = hot_result.shared.unionByName(regular_seeds.drop("source_position"))
    return SeedJoinResult(
        shared,
        hot_result.matches.unionByName(regular_seeds.filter("doc_id > source_doc_id")),
    )


def lookup_seed_occurrences(shared: DataFrame, query_seeds: DataFrame) -> DataFrame:
    """Join the `shared` occurrences of a `SeedJoinResult` to `query_seeds`, which must have one row per seed."""
    query_seeds = materialize_and_free_shuffle(query_seeds)
    counts = shared.select("seed", "count").distinct()
    return salted_join(
        bloom_prefilter(shared, query_seeds, "seed"),
        query_seeds,
        ["seed"],
        "doc_id",
        counts=counts,
    )
