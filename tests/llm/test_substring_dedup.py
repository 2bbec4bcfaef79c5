import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from learnspark.llm import contexts
from learnspark.llm.alignment import align_chain, edit_distance, extend
from learnspark.llm.chaining import Anchor, best_chains, chain_scores
from learnspark.llm.queries import deduplicated_passages
from learnspark.llm.substring_dedup import remove_repeated_passages
from learnspark.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    text,
    with_conflicting_columns,
)
from tests.support import read_table_rows

ANCHORS = st.lists(
    st.builds(Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 8)),
    max_size=25,
)
SHORT_SEQUENCES = st.lists(st.integers(0, 2), max_size=9)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def find_repeated_positions(corpus, window_size=50):
    """Return each document's word positions covered by a window that also occurs in an earlier document."""
    first_doc_ids, repeated_positions = {}, {}
    for doc_id, words in sorted(corpus.items()):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        starts = [
            start
            for start, window in enumerate(windows)
            if first_doc_ids.setdefault(window, doc_id) < doc_id
        ]
        repeated_positions[doc_id] = {
            start + offset for start in starts for offset in range(window_size)
        }
    return repeated_positions


def assert_sound_and_complete(results, corpus):
    for doc_id, repeated_positions in find_repeated_positions(corpus).items():
        row, words = results[doc_id], corpus[doc_id]
        removed_positions = {
            position
            for passage in row.passages
            for position in range(passage.start, passage.end)
        }
        assert repeated_positions <= removed_positions and row.removed_words == len(
            removed_positions
        )
        assert row.text.split() == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        for p in row.passages:
            passage_words = words[p.start : p.end]
            source_words = corpus[p.source_doc_id][p.source_start : p.source_end]
            assert (
                p.source_doc_id < doc_id
                and len(passage_words) >= 50
                and p.edits <= 0.2 * max(len(passage_words), len(source_words))
            )
            assert (
                passage_words == source_words
                or levenshtein(passage_words, source_words) <= p.edits
            )


@given(ANCHORS)
def test_fenwick_tree_chaining_matches_quadratic_recurrence(anchors):
    anchors, expected = sorted(anchors), []
    for a in anchors:
        gains = [
            score - 0.25 * (a.start - b.end + a.source_start - b.source_end)
            for b, score in zip(anchors, expected, strict=False)
            if b.end <= a.start and b.source_end <= a.source_start
        ]
        expected.append(a.length + max([0, *gains]))
    assert chain_scores(anchors, 0.25)[0] == pytest.approx(expected)
    assert (
        sorted(anchor for chain in best_chains(anchors, 0.25) for anchor in chain)
        == anchors
    )


@given(SHORT_SEQUENCES, SHORT_SEQUENCES)
def test_wavefront_edit_distance_matches_levenshtein(a, b):
    distance = levenshtein(a, b)
    assert edit_distance(a, b, 4) == (distance if distance <= 4 else None)
    a_length, b_length, edits = extend(a, b, 0.5)
    assert levenshtein(a[:a_length], b[:b_length]) == edits


def test_removes_exact_fuzzy_and_shadowed_duplicates(spark):
    passage = generate_text("passage", 300)
    shadowed = generate_text("hidden", 51)
    second_passage = generate_text("second", 90)
    edited = [
        *passage[:40],
        "swapped",
        *passage[41:90],
        *passage[93:130],
        "put",
        "in",
        *passage[130:],
    ]
    edited[170::35] = ["typo"] * len(edited[170::35])
    # Every seed of the shadowed passage first occurs in a fragment below the minimum match length.
    fragments = [shadowed[:45], shadowed[6:]]
    bodies = [
        *fragments,
        passage + second_passage,
        passage,
        edited,
        shadowed,
        shadowed,
        passage[:49],
    ]
    bodies += [second_passage + generate_text(0, 70) + passage, []]
    corpus = {
        n: [
            *generate_text(n + 10, 30),
            f"<{n}",
            *body,
            f"{n}>",
            *generate_text(n + 20, 40),
        ]
        for n, body in enumerate(bodies)
    }
    results = collect_by_id(remove_repeated_passages(documents(spark, corpus.values())))
    assert_sound_and_complete(results, corpus)
    assert [results[n].removed_words for n in corpus] == [
        0,
        0,
        0,
        300,
        len(edited),
        0,
        51,
        0,
        390,
        0,
    ]
    assert [(p.source_doc_id, p.edits) for p in results[4].passages] == [(2, 10)]


def test_detects_short_passages_with_up_to_20_percent_edits(spark):
    # The passages and their corrupted copies are synthetic.
    rng = random.Random(5)
    corpus = {}
    duplicate_ids = {}
    for length, edit_percent, evenly_spaced, _ in product(
        (50, 60, 80, 100), (5, 10, 15, 20), (False, True), range(25)
    ):
        n, num_edits = len(corpus), length * edit_percent // 100
        passage = generate_text(f"passage {n}", length)
        spaced_positions = [2 + i * length // num_edits for i in range(num_edits)]
        edit_positions = (
            spaced_positions
            if evenly_spaced
            else rng.sample(range(2, length - 2), num_edits)
        )
        edited = [
            f"typo{n}" if position in edit_positions else word
            for position, word in enumerate(passage)
        ]
        for doc_id, body in ((n, passage), (n + 1, edited)):
            corpus[doc_id] = [
                *generate_text(f"before {doc_id}", 20),
                *body,
                *generate_text(f"after {doc_id}", 20),
            ]
        duplicate_ids.setdefault((edit_percent, evenly_spaced), []).append(n + 1)
    results = collect_by_id(remove_repeated_passages(documents(spark, corpus.values())))
    assert_sound_and_complete(results, corpus)
    recall = {
        scenario: sum(results[n].removed_words >= 50 for n in ids) / len(ids)
        for scenario, ids in duplicate_ids.items()
    }
    assert min(recall.values()) >= 0.98, str(recall)
    assert not any(results[n].removed_words for n in range(0, len(corpus), 2))


@pytest.mark.parametrize("divided", [False, True])
def test_detects_edited_passage_when_seeds_first_occur_elsewhere(
    spark, monkeypatch, divided
):
    if divided:
        monkeypatch.setattr(contexts, "CONTEXTS_PER_BLOCK", 8)
        monkeypatch.setattr(contexts, "LEAST_WORDS_PER_WAVE", 100_000)
    # The passages and their corrupted copies are synthetic.
    shadowed = generate_text("hidden", 51)
    quoted = generate_text("quoted", 60)
    bodies = [
        shadowed[:45],
        shadowed[6:],
        *[quoted[start : start + 24] for start in (0, 18, 36)] * 40,
    ]
    bodies += [
        shadowed,
        [*shadowed[:25], "typo", *shadowed[26:]],
        quoted,
        *bodies[2:20],
        [*quoted[:30], "typo", *quoted[32:]],
    ]
    corpus = {
        n: [
            *generate_text(n + 10, 30),
            f"<{n}",
            *body,
            f"{n}>",
            *generate_text(n + 500, 40),
        ]
        for n, body in enumerate(bodies)
    }
    results = collect_by_id(remove_repeated_passages(documents(spark, corpus.values())))
    assert_sound_and_complete(results, corpus)
    assert [tuple(p) for p in results[123].passages] == [(122, 31, 82, 31, 82, 1)]
    assert [tuple(p) for p in results[143].passages] == [(124, 31, 90, 31, 91, 2)]
    assert [n for n in corpus if results[n].removed_words] == [123, 143]


def test_context_alignment_calls_are_batched_across_seeds(monkeypatch):
    # Synthetic contexts: each seed has one original and either one or nine copies with one word changed.
    criteria = contexts.ContextMatchCriteria(50, 0.8, 4)
    rng = np.random.default_rng(0)
    rows = []
    expected = {}
    for seed in range(200):
        original = rng.integers(1, 60_000, criteria.width).astype("<u2")
        first_doc_id = len(rows)
        for n in range(first_doc_id, first_doc_id + (2, 10)[seed % 2]):
            codes = original.copy()
            codes[n - first_doc_id] += 1
            occurrence = {"doc_id": n, "position": 0, "last_asker": n, "key": n}
            rows.append(
                {"seed": seed, "cell": 0, "context": codes.tobytes(), **occurrence}
            )
        expected |= dict.fromkeys(range(first_doc_id + 1, len(rows)), first_doc_id)
    calls, original_aligns = [], contexts._aligns
    monkeypatch.setattr(
        contexts, "_aligns", lambda *args: calls.append(1) or original_aligns(*args)
    )
    matches = pa.Table.from_batches(
        contexts._search_batches(criteria, iter([pa.RecordBatch.from_pylist(rows)]))
    )
    assert {row["key"]: row["source_doc_id"] for row in matches.to_pylist()} == expected
    assert len(calls) <= 10


def test_alignment_ignores_spurious_anchor():
    words = [*range(55), *range(100, 118), *range(60, 64)]
    source = [*range(55), *range(200, 218), *range(60, 64)]
    assert align_chain(
        words, source, [Anchor(0, 0, 55), Anchor(73, 73, 4)], 50, 0.8, 128
    ) == [(0, 55, 0, 55, 0)]


def test_removes_all_duplicates_with_overlapping_and_frequent_passages(spark):
    rng = random.Random(3)
    pool = generate_text("pool", 600, 30)
    frequent_passage = generate_text("hot", 55)
    corpus = {}
    for doc_id in range(120):
        segments = [
            pool[start : start + rng.randrange(20, 90)]
            for start in rng.sample(range(550), 3)
        ]
        segments += [
            frequent_passage * (doc_id % 3 == 0),
            ["la"] * rng.choice([0, 0, 70]),
            generate_text(doc_id, 25),
        ]
        corpus[doc_id] = sum(rng.sample(segments, len(segments)), [])
    assert_sound_and_complete(
        collect_by_id(remove_repeated_passages(documents(spark, corpus.values()))),
        corpus,
    )


def test_handles_edge_case_rows(spark):
    body = text(1, 60)
    other_text = text(2, 60)
    long_text = text(3, 120_000)
    rows = [
        (1, body),
        (1, body),
        (2, f"é  {body}\n\nend"),
        (2, other_text),
        (None, body),
    ]
    rows += [(3, None), (4, ""), (5, long_text), (6, long_text)]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA),
        "passages",
        "row",
        "key",
        "found",
        "a.b",
    )
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_words"]
    rows[2], rows[8] = (2, "é  end"), (6, "")
    assert sorted(
        map(tuple, result.select("doc_id", "text", "key").collect()), key=repr
    ) == sorted(((*row, "mine") for row in rows), key=repr)


def test_removes_duplicates_of_highly_repetitive_text(spark):
    texts = ["la " * 5000] * 2 + [(text(1, 13) + "\n") * 400] * 2
    results = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [results[n].text for n in range(4)] == [texts[0], "", texts[2], ""]
    assert len(results[1].passages) <= 100


def test_removes_thousands_of_passages_copied_from_one_long_source(spark):
    paragraphs = [text(seed, 100, 10**6) for seed in range(6000)]
    results = collect_by_id(
        remove_repeated_passages(
            documents(spark, ["\n".join(paragraphs), "\n".join(paragraphs[::-1])])
        )
    )
    assert (results[0].removed_words, results[1].text, len(results[1].passages)) == (
        0,
        "",
        6000,
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_deduplicates_sample_corpus(spark, small_sample):
    corpus = {
        row["doc_id"]: row["text"].split()
        for row in read_table_rows(small_sample, "documents")
    }
    results = collect_by_id(deduplicated_passages(spark, small_sample))
    assert_sound_and_complete(results, corpus)
    assert 0 < sum(row.removed_words > 0 for row in results.values()) < len(corpus) / 2
