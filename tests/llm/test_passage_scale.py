"""Test that passage search optimizations reduce work without losing matches. All texts and contexts are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from learnspark.llm import contexts, frames, seeds
from learnspark.llm.words import TokenizedTexts
from tests.llm.support import documents, text

RULE = contexts.ContextMatchCriteria(50, 0.8, 4)


def find_sources_by_search(codes, doc_ids):
    rows = [
        {
            "seed": 0,
            "cell": 0,
            "context": context.tobytes(),
            "doc_id": doc,
            "position": n,
            "last_asker": doc,
            "key": n,
        }
        for n, (context, doc) in enumerate(zip(codes, doc_ids.tolist(), strict=True))
    ]
    batches = contexts._search_batches(RULE, iter([pa.RecordBatch.from_pylist(rows)]))
    return {
        row["key"]: row["source_position"]
        for batch in batches
        for row in batch.to_pylist()
    }


def find_sources_by_brute_force(codes, doc_ids):
    pairs = np.argwhere(doc_ids[:, None] > doc_ids)
    return dict(pairs[contexts._aligns(*codes[pairs.T], RULE)][::-1].tolist())


def test_repeated_word_runs_require_few_alignments(monkeypatch):
    rng = np.random.default_rng(0)
    codes = []
    doc_ids = []
    for doc_id, length in enumerate([40, 30, 60, 40, 70, 55]):
        words = np.r_[
            rng.integers(2, 60_000, RULE.radius),
            [1] * length,
            rng.integers(2, 60_000, RULE.radius),
        ]
        codes += list(
            np.lib.stride_tricks.sliding_window_view(words.astype("<u2"), RULE.width)
        )
        doc_ids += [doc_id] * (len(codes) - len(doc_ids))
    codes = np.array(codes)
    doc_ids = np.array(doc_ids)
    expected = find_sources_by_brute_force(codes, doc_ids)
    pair_counts = []
    aligns = contexts._aligns
    monkeypatch.setattr(
        contexts,
        "_aligns",
        lambda batch, *args: pair_counts.append(len(batch)) or aligns(batch, *args),
    )
    assert find_sources_by_search(codes, doc_ids) == expected and len(expected) > 100
    assert sum(pair_counts) <= 3 * len(expected)


@pytest.mark.parametrize("vocabulary", [5, 60_000])
def test_search_matches_brute_force_near_edit_distance_threshold(vocabulary):
    rng = np.random.default_rng(vocabulary)
    before, after = rng.integers(1, vocabulary, (2, 2 * RULE.radius)).tolist()

    def mutate(words):
        choices = (
            [[word], [], [other], [word, other]]
            for word, other in zip(words, rng.permutation(words))
        )
        mutated = [
            word
            for choice in choices
            for word in choice[rng.choice(4, p=[0.82, 0.06, 0.06, 0.06])]
        ]
        return (mutated[: rng.integers(2 * RULE.radius)] + [0] * RULE.radius)[
            : RULE.radius
        ]

    codes = np.array(
        [mutate(before)[::-1] + [1, 2, 3, 4] + mutate(after) for _ in range(120)], "<u2"
    )
    doc_ids = np.arange(len(codes)) // 2
    expected = find_sources_by_brute_force(codes, doc_ids)
    assert (
        find_sources_by_search(codes, doc_ids) == expected and 10 < len(expected) < 115
    )


def test_minimizer_join_matches_seeds_to_first_occurrence(spark):
    texts = [
        "la " * 8,
        text(1, 3000),
        None,
        "",
        "too short",
        text(2, 90),
        "lo " * 900,
        text(1, 3000),
        "la " * 900,
    ]
    texts += [f"{text(n, 20)} {text(2, 90)}" for n in range(10, 600)]
    seed_index = defaultdict(list)
    for doc_id, doc_text in enumerate(texts):
        hashes = seeds.compute_ngram_hashes(
            TokenizedTexts(pa.array([doc_text], pa.string())).hashes, 4
        ).tolist()
        minimizer_positions = {
            min(range(start, start + 4), key=hashes.__getitem__)
            for start in range(len(hashes) - 3)
        }
        for position in sorted(minimizer_positions):
            seed_index[hashes[position]].append((doc_id, position))
    shared_seeds = {
        seed: hits for seed, hits in seed_index.items() if hits[0][0] < hits[-1][0]
    }
    expected = sorted(
        (*hit, *hits[0], seed, len(hits))
        for seed, hits in shared_seeds.items()
        for hit in hits
    )
    joined = seeds.join_minimizers(documents(spark, texts), 4, 4, text_bytes=0)
    columns = [
        "doc_id",
        "position",
        "source_doc_id",
        "source_position",
        "seed",
        "count",
    ]
    assert sorted(joined.matches.select(columns).collect()) == [
        row for row in expected if row[0] > row[2]
    ]
    assert sorted(joined.shared.select(columns[:3] + columns[4:]).collect()) == [
        row[:3] + row[4:] for row in expected
    ]


def test_skewed_seed_is_distributed_evenly_across_buckets():
    docs = pa.record_batch({"doc_id": [1, 2], "text": ["la " * 5000] * 2})
    sizes = [
        len(packet)
        for batch in seeds._partition_seeds(4, 4, 16, iter([docs]))
        for packet in batch["packet"].to_pylist()
    ]
    assert len(sizes) == 16 and max(sizes) < 1.1 * min(sizes)


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(5000).selectExpr("nullif(id, 1) as id")
    keys = spark.range(0, 5000, 50)
    passed, rejected = (
        [row.id for row in frames.bloom_prefilter(df, keys, "id", how).collect()]
        for how in ("semi", "anti")
    )
    assert set(range(0, 5000, 50)) <= set(passed) and len(passed) <= 105
    assert len(passed + rejected) == len(set(passed + rejected)) == 5000
