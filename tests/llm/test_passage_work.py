"""Test that vectorized passage search scales and matches naive implementations. All test data is synthetic."""

import random
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from learnspark.llm import contexts, passages, seeds, substring_dedup
from learnspark.llm.words import TokenizedTexts
from tests.llm.support import collect_by_id, documents, generate_text
from tests.llm.test_passage_scale import (
    RULE,
    find_sources_by_search,
    find_sources_by_brute_force,
)


def contexts_in_runs(runs):
    """Return seed contexts and doc IDs for runs of word 1, given one (left word, length, right word) per document."""
    texts = (
        np.repeat([before, 1, after], [RULE.radius, length, RULE.radius])
        for before, length, after in runs
    )
    codes = [
        np.lib.stride_tricks.sliding_window_view(words.astype("<u2"), RULE.width)
        for words in texts
    ]
    return np.concatenate(codes), np.repeat(
        np.arange(len(codes)), list(map(len, codes))
    )


def reference_aligns(query, source, rule):
    def find_extensions(a, b):
        row = list(range(len(b) + 1))
        extensions = [(0, 0, 0)]
        for i, x in enumerate(a, 1):
            diagonal, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                diagonal, row[j] = row[j], min(
                    row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
                )
                if x == y != 0 and (i == 1 or (j > 1 and a[i - 2] == b[j - 2])):
                    extensions.append((i, j, row[j]))
        return np.array(extensions)

    left = find_extensions(query[rule.radius - 1 :: -1], source[rule.radius - 1 :: -1])
    query_len, source_len, edits = (
        left[:, None] + find_extensions(query[-rule.radius :], source[-rule.radius :])
    ).T
    edit_budget = (
        np.maximum(query_len, source_len) + rule.seed_words
    ) * rule.edit_rate.numerator
    return (
        (query_len + rule.seed_words >= rule.min_words)
        & (edits * rule.edit_rate.denominator <= edit_budget)
    ).any()


def test_search_time_is_subquadratic_in_contexts_per_seed():
    def time_search(count):
        codes, doc_ids = contexts_in_runs(
            (2 * n + 2, 36, 2 * n + 3) for n in range(count)
        )
        start_time = time.thread_time()
        assert find_sources_by_search(codes, doc_ids) == {}
        return time.thread_time() - start_time

    small_input_time, large_input_time = (
        min(time_search(count) for _ in range(3)) for count in (30, 480)
    )
    assert large_input_time < 3 * 16 * small_input_time


def test_finds_earliest_sources_across_all_tile_levels():
    unrelated_runs = [(2 * n + 10, 36, 2 * n + 11) for n in range(280)]
    similar_runs = [
        (2, 30, 3),
        (2, 24, 4),
        (5, 33, 7),
        (5, 20, 8),
        (9, 28, 4),
        (6, 35, 8),
    ]
    runs = list(unrelated_runs)
    similar_doc_ids = [0, 9, 60, 140, 270, 285]
    for doc_id, run in zip(similar_doc_ids, similar_runs, strict=True):
        runs.insert(doc_id, run)
    codes, doc_ids = contexts_in_runs(runs)
    rows = np.flatnonzero(np.isin(doc_ids, similar_doc_ids))
    expected = {
        rows[query]: rows[source]
        for query, source in find_sources_by_brute_force(
            codes[rows], doc_ids[rows]
        ).items()
    }
    assert find_sources_by_search(codes, doc_ids) == expected
    assert {doc_ids[source] for source in expected.values()} == {0, 9, 60, 140}


@pytest.mark.parametrize(
    "settings", [(50, 0.8, 4), (12, 0.6, 2), (30, 0.857, 4), (100, 0.75, 5)]
)
def test_bit_parallel_alignment_matches_dynamic_programming(settings):
    rule = contexts.ContextMatchCriteria(*settings)
    rng = random.Random(0)
    pairs = []

    def mutate(words):
        choices = (
            [[word], [], [rng.choice(words)], [word, rng.choice(words)]]
            for word in words
        )
        weights = [4.5 / rule.edit_rate - 3, 1, 1, 1]
        mutated = [
            word for choice in choices for word in rng.choices(choice, weights)[0]
        ]
        return (mutated[: rng.randrange(2 * rule.radius)] + [0] * rule.radius)[
            : rule.radius
        ]

    for vocab_size, _ in product((6, 60_000), range(30)):
        before, after = (
            rng.choices(range(1, vocab_size), k=2 * rule.radius) for _ in range(2)
        )
        pairs.append(
            [
                mutate(before)[::-1] + [1] * rule.seed_words + mutate(after)
                for _ in range(2)
            ]
        )
    expected = [reference_aligns(*pair, rule) for pair in pairs]
    assert (
        contexts._aligns(*np.array(pairs, "<u2").swapaxes(0, 1), rule).tolist()
        == expected
    )
    assert 5 < sum(expected) < 55


def test_batched_window_extraction_matches_per_text_extraction():
    settings = passages.PassageSettings()
    rng = random.Random(0)
    texts = [
        " ".join(generate_text(n, length, 5))
        for n, length in enumerate([90, 49, 50, 0, 120])
    ] + [None]
    candidate_positions = [rng.sample(range(130), 80) for _ in texts]
    batch = pa.record_batch(
        {
            "doc_id": range(6),
            "text_hash": range(6),
            "text": texts,
            "open": candidate_positions,
        }
    )
    actual = passages._extract_windows(settings, batch, TokenizedTexts(batch["text"]))
    for n, positions in enumerate(candidate_positions):
        word_hashes = TokenizedTexts(batch["text"][n : n + 1]).hashes
        windows, ngrams = seeds.compute_ngram_hashes(
            word_hashes, 50
        ), seeds.compute_ngram_hashes(word_hashes, 4)
        starts = [
            start
            for start in range(len(windows))
            if start + ngrams[start : start + 4].argmin() in positions
        ]
        assert (actual["position"][n].as_py(), actual["seed"][n].as_py()) == (
            starts,
            windows[starts].tolist(),
        )


def test_batched_passage_removal_preserves_whitespace_per_text():
    spans = [
        [(0, 2, 1), (0, 2, 0)],
        [(1, 3, 0), (0, 2, 0), (2, 4, 0)],
        [(2, 3, 0), (0, 1, 0)],
    ]
    matches = pa.array(
        [
            [dict(zip(("start", "end", "edits"), span, strict=True)) for span in row]
            for row in spans
        ]
    )
    cleaned = substring_dedup._remove_passages_arrow(
        pa.array(["a b", " \na b c d  é", "a\tb c\n"]), matches
    ).to_pylist()
    assert [(row["text"].decode(), row["removed_words"]) for row in cleaned] == [
        ("", 2),
        (" \né", 4),
        ("b ", 2),
    ]
    removed_spans = [
        [(p["start"], p["end"], p["edits"]) for p in row["passages"]] for row in cleaned
    ]
    assert removed_spans == [
        [(0, 2, 0)],
        [(0, 2, 0), (2, 4, 0)],
        [(0, 1, 0), (2, 3, 0)],
    ]


def test_falls_back_to_join_when_skewed_seeds_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(contexts, "CONTEXTS_PER_BLOCK", 2)
    monkeypatch.setattr(contexts, "MOST_BROADCAST_SEEDS", 0)
    passage = generate_text("hidden", 51)
    variants = [
        passage[:45],
        passage[6:],
        passage,
        [*passage[:25], "typo", *passage[26:]],
    ]
    texts = [
        [
            *generate_text(n + 10, 30),
            f"<{n}",
            *variant,
            f"{n}>",
            *generate_text(n + 500, 40),
        ]
        for n, variant in enumerate(variants)
    ]
    results = collect_by_id(
        substring_dedup.remove_repeated_passages(documents(spark, texts))
    )
    assert [[tuple(p) for p in results[n].passages] for n in range(4)] == [
        [],
        [],
        [],
        [(2, 31, 82, 31, 82, 1)],
    ]
