import itertools
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from learnspark.llm.crf import forward_backward
from learnspark.llm.queries import toxicity_scores
from learnspark.llm.toxic_cues import SPANS_TYPE
from learnspark.llm.toxicity import (
    ToxicityTagger,
    drop_toxic,
    fit_from_labels,
    fit_from_spans,
    score_toxicity,
)
from learnspark.llm.training import SampleLimits
from learnspark.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    text,
    with_conflicting_columns,
)
from tests.support import frame, roc_auc

# Synthetic nonsense words used as placeholders for insults in these tests.
INSULTS = ["grobnik", "flurx", "zänkel"]


def generate_toxic_text(seed):
    words = generate_text(seed, 50, 300)
    words[seed % 50] = random.Random(seed).choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    # One toxic text is heavily duplicated; its rare but benign word must not be learned as toxic.
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else text(n, 50, 300) for n in range(600)
    ] + ["the rare zebra of grobnik"] * 40
    labels = [(n, int(n % 5 == 0 or n >= 600)) for n in range(len(texts))] + [
        (None, 1),
        (1, None),
        (5000, 1),
    ]
    labels_df = create_local_df(spark, labels, "doc_id bigint, toxic int")
    return fit_from_labels(
        documents(spark, texts), labels_df, SampleLimits(shard_bytes=70_000)
    )


@given(
    st.lists(st.tuples(st.floats(-9, 9), st.booleans()), min_size=1, max_size=8),
    st.floats(-5, 5),
)
def test_marginals_match_brute_force_enumeration(tokens, coupling):
    emissions, has_previous = map(np.array, zip(*tokens, strict=True))
    has_previous[0] = False
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=len(tokens))))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ emissions + coupling * pairs.sum(axis=1))
    marginals = forward_backward(emissions, has_previous, coupling)
    assert marginals.single == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.pair == pytest.approx(weights @ pairs / weights.sum())


def test_marginals_are_finite_for_long_chains_with_extreme_emissions():
    emissions = np.repeat([500.0, -500.0, 0.0], 100_000)
    assert np.isfinite(
        forward_backward(emissions, np.arange(len(emissions)) > 0, 12.0).single
    ).all()


def test_scores_unseen_texts_and_locates_toxic_spans(spark, tagger):
    texts = [
        "İ é «Zänkel», w1 the FLURX!",
        text(900, 50, 300),
        "the rare zebra",
        generate_toxic_text(901),
    ]
    rows = collect_by_id(score_toxicity(documents(spark, texts), tagger))
    assert [rows[n].score >= 0.3 for n in range(4)] == [True, False, False, True]
    assert [texts[0][span.start : span.end] for span in rows[0].spans] == [
        "Zänkel",
        "FLURX",
    ]


def test_fit_from_spans_learns_context_dependent_toxicity(spark):
    texts = [
        f"{['mud brain', 'mud', 'brain'][n % 3]} {text(n, 20, 50)}" for n in range(300)
    ]
    span_labels = [(n, [{"start": 0, "end": 9}] * (n % 3 == 0)) for n in range(300)]
    tagger = fit_from_spans(
        documents(spark, texts),
        create_local_df(spark, span_labels, f"doc_id bigint, spans {SPANS_TYPE}"),
    )
    rows = collect_by_id(
        score_toxicity(
            documents(spark, ["w1 mud brain w2", "w1 mud w2 brain w3"]), tagger
        )
    )
    assert tagger.coupling > 1 and [
        list(map(tuple, rows[n].spans)) for n in (0, 1)
    ] == [[(3, 12)], []]
    assert rows[0].score > 0.7 > 0.3 > rows[1].score


def test_handles_edge_case_rows(spark, tagger, output):
    long_text = text(1, 200_000, 300) + " flurx"
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, long_text),
        (None, "flurx"),
        (5, "w1"),
        (5, "w1"),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), "score", "verdict"
    )
    tagger.save(spark, output)
    scored = collect_by_id(score_toxicity(docs, ToxicityTagger.load(spark, output)))
    assert (
        scored[1].score == scored[2].score == scored[3].score < 0.1
        and scored[1].spans == []
    )
    assert list(map(tuple, scored[4].spans)) == [(len(long_text) - 5, len(long_text))]
    filtered_df = drop_toxic(docs.filter("doc_id is distinct from 4"), tagger)
    assert (
        sorted(frame(filtered_df).doc_id) == [1, 2, 3, 5, 5]
        and filtered_df.columns == docs.columns
    )
    assert score_toxicity(documents(spark, []), tagger).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0), (2, 0)]], ids=["none", "one_class"]
)
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, ["a b", None, ""])
    assert (
        drop_toxic(
            docs,
            fit_from_labels(
                docs, create_local_df(spark, labels, "doc_id bigint, toxic int")
            ),
        ).count()
        == 3
    )


def test_held_out_accuracy(spark, large_sample):
    labels = spark.read.parquet(f"{large_sample}/labels.parquet")
    scored = frame(toxicity_scores(spark, large_sample).join(labels, "doc_id"))
    assert list(scored.held_out) == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert (
        roc_auc(held_out.score, held_out.toxic) > 0.95
        and (held_out.predicted == held_out.toxic).mean() > 0.97
    )
