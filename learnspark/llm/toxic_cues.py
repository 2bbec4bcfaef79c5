"""Derive token labels from document labels, for corpora without toxic span annotations.

A cue is a word or stem that occurs in toxic documents far more often than expected by chance. Each distinct word
form of a cue in a document is one occurrence. Toxic occurrences are deduplicated by context, so duplicates of a
toxic document add no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    log,
    octet_length,
    try_divide,
)

from learnspark.llm.words import (
    TokenizedTexts,
    alphanumerics,
    mix_hash64,
    iter_text_slices,
)

STEM_BYTES = 5
# Thresholds for a cue: the fraction of its occurrences that are toxic, and its log-likelihood ratio vs. the base rate.
MIN_PURITY, MIN_EVIDENCE = 0.8, 10.0
SPANS_TYPE = "array<struct<start: int, end: int>>"


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens. Arrow maps code points one to one, preserving their offsets."""
    return TokenizedTexts(pc.utf8_lower(texts), alphanumerics)


def hash_stems(tokens: TokenizedTexts) -> np.ndarray:
    return mix_hash64(
        tokens.hash_bytes(
            tokens.starts, np.minimum(tokens.starts + STEM_BYTES, tokens.ends)
        )
    )


def tags_to_spans(tokens: TokenizedTexts, tags: np.ndarray) -> pa.Array:
    """Merge consecutive tagged tokens in each text into spans of zero-based, end-exclusive code point offsets."""
    text_indices = tokens.owners()
    continues_span = np.zeros(len(tags) + 1, bool)
    continues_span[1:-1] = (
        tags[:-1] & tags[1:] & (text_indices[:-1] == text_indices[1:])
    )
    first = np.flatnonzero(tags & ~continues_span[:-1])
    last = np.flatnonzero(tags & ~continues_span[1:])
    byte_offsets = [
        tokens.text_bounds[text_indices[first]],
        tokens.starts[first],
        tokens.ends[last],
    ]
    text_starts, starts, ends = np.searchsorted(
        tokens.character_starts(), byte_offsets
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first, tokens.bounds).astype(np.int32), spans
    )


def spans_to_tags(tokens: TokenizedTexts, spans: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that overlap any of their text's `spans`."""
    char_starts = tokens.character_starts()
    text_starts = np.searchsorted(char_starts, tokens.text_bounds)
    text_indices = pc.list_parent_indices(spans).to_numpy()
    flat_spans = pc.list_flatten(spans)

    def to_byte_offsets(field: str) -> np.ndarray:
        offsets = (
            text_starts[text_indices]
            + pc.struct_field(flat_spans, field).fill_null(0).to_numpy()
        )
        return char_starts[
            np.clip(offsets, text_starts[text_indices], text_starts[text_indices + 1])
        ]

    starts = to_byte_offsets("start")
    ends = to_byte_offsets("end")
    coverage_deltas = np.zeros(len(tokens.starts) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        np.searchsorted(tokens.ends, starts[starts < ends], side="right"),
        1,
    )
    np.add.at(coverage_deltas, np.searchsorted(tokens.starts, ends[starts < ends]), -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _collect_cue_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate cue's contexts in toxic documents and occurrence count in clean ones, per slice of texts."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            tokens = tokenize_texts(batch["text"][rows])
            text_indices = tokens.owners()
            word_hashes = tokens.hashes
            has_previous = tokens.follows()
            prev_hashes = np.roll(word_hashes, 1) * has_previous
            next_hashes = np.roll(word_hashes * has_previous, -1)
            is_clean = batch["label"][rows].to_numpy()[text_indices] == 0
            contexts = pa.array(
                (mix_hash64(prev_hashes) + next_hashes).view(np.int64), mask=is_clean
            )
            for cues in (word_hashes, hash_stems(tokens)):
                occurrences = pa.table(
                    {
                        "cue": cues.view(np.int64),
                        "word": word_hashes,
                        "text_no": text_indices,
                        "context": contexts,
                    }
                )
                per_text = occurrences.group_by(
                    ["cue", "word", "text_no"], use_threads=False
                ).aggregate([("context", "min")])
                counts = per_text.group_by(
                    ["cue", "context_min"], use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.rename_columns(
                    {"context_min": "context", "count_all": "texts"}
                ).to_batches()


def find_cues(sample: DataFrame) -> np.ndarray:
    """Return the hashes of the cues found in a bounded sample with `text` and `label` (0 or 1) columns."""
    size = octet_length("text")
    base_rate = sample.agg(try_divide(F.sum(size * col("label")), F.sum(size))).first()[
        0
    ]
    if not base_rate or base_rate == 1:
        return np.empty(0, np.uint64)
    cue_stats = sample.select("text", "label").mapInArrow(
        _collect_cue_stats, "cue bigint, context bigint, texts bigint"
    )
    counts = cue_stats.groupBy("cue").agg(
        count_distinct("context").alias("toxic"),
        expr("sum(if(context is null, texts, 0)) as clean"),
    )
    purity = col("toxic") / (col("toxic") + col("clean"))
    clean_term = coalesce(col("clean") * log((1 - purity) / (1 - base_rate)), lit(0.0))
    log_likelihood_ratio = col("toxic") * log(purity / base_rate) + clean_term
    cues = counts.filter(
        (purity >= max(MIN_PURITY, base_rate)) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    return cues.select("cue").toArrow()["cue"].to_numpy().view(np.uint64)


def find_cue_spans(text: Column, cues: np.ndarray) -> Column:
    """Return the spans of `text` whose words or stems match any of the `cues`."""

    @arrow_udf(SPANS_TYPE)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        chunks = (tokenize_texts(texts[rows]) for rows in iter_text_slices(texts))
        return pa.concat_arrays(
            [
                tags_to_spans(t, np.isin(t.hashes, cues) | np.isin(hash_stems(t), cues))
                for t in chunks
            ]
        )

    return find_spans_udf(text)
