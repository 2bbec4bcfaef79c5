import random
import re

import pytest
from pyspark.sql.functions import col

from learnspark.llm import spot_matching
from learnspark.llm.spot_matching import find_similar_groups
from learnspark.llm.spot_signatures import (
    SpotSettings,
    fingerprint_documents,
    pruned_jaccard,
    spot_signatures,
)
from learnspark.operators.bounded import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    physical_plan,
    generate_text,
    brute_force_components,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def reference_signatures(doc_text, settings=SpotSettings()):
    words = re.findall(r"[^\W_]+", doc_text.lower())
    signatures = set()
    for position, word in enumerate(words):
        if word in settings.anchors:
            content_words = [
                token for token in words[position:] if token not in settings.anchors
            ]
            signatures.add(
                (
                    word,
                    *content_words[settings.distance - 1 :: settings.distance][
                        : settings.chain_length
                    ],
                )
            )
    return signatures


def jaccard(left, right):
    return len(left & right) / len(left | right)


def compute_similarities(spark, pairs, threshold=0.0, settings=SpotSettings()):
    signature_cols = [spot_signatures(col(name), settings).alias(name) for name in "ab"]
    signatures_df = create_local_df(spark, pairs, "a string, b string").select(
        signature_cols
    )
    return [
        row[0]
        for row in signatures_df.select(
            pruned_jaccard(col("a"), col("b"), threshold)
        ).collect()
    ]


@pytest.mark.parametrize(
    "settings",
    [SpotSettings(), SpotSettings(("the", "of"), chain_length=2, distance=2)],
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, settings):
    pairs = [
        (text(n, 80, 6), text(n, 8 * n, 6).upper() + ", THE " + text(-n, 30, 6))
        for n in range(12)
    ]
    expected = [
        jaccard(*(reference_signatures(doc_text, settings) for doc_text in pair))
        for pair in pairs
    ]
    assert compute_similarities(spark, pairs, settings=settings) == pytest.approx(
        expected
    )


def test_texts_without_anchors_or_words(spark):
    pairs = [
        (None, ""),
        ("?!", "?!"),
        ("?!", "..."),
        ("p q r s", "p q r t"),
        ("p q r", ""),
    ]
    pairs += [("Home | Sport | Weather | the end", "the end")]
    assert compute_similarities(spark, pairs) == pytest.approx([1, 1, 0, 1 / 7, 0, 1])


def test_length_filter_only_prunes_pairs_below_threshold(spark):
    pairs = [(text(1, 300), text(1, 100)), (text(1, 300), text(1, 290))]
    exact = compute_similarities(spark, pairs)
    assert 0 < exact[0] < 0.8 and compute_similarities(spark, pairs, 0.8) == [
        0,
        exact[1],
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = [generate_text(n, rng.randrange(40, 300)) for n in range(12)]
    for n in range(200):
        words = list(rng.choice(texts[:1] if n % 3 == 0 else texts))
        for _ in range(rng.randrange(6)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(4)] = generate_text(
                rng.random(), rng.randrange(6)
            )
        texts.append(words)
    rng.shuffle(texts)
    signatures = [reference_signatures(" ".join(words)) for words in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda left, right: jaccard(signatures[left], signatures[right]) >= 0.8,
    )
    assert 12 < len(set(expected.values())) < 150
    assert_rows(
        find_similar_groups(documents(spark, texts)).drop("fingerprint"),
        list(expected.items()),
    )


def test_avoids_all_pairs_comparison_for_near_duplicates_and_templated_pages(
    spark, monkeypatch
):
    def make_page(shared_prefix, num_unique_phrases, page_id):
        return " ".join(
            [
                *(f"the {shared_prefix}{n} x y" for n in range(100)),
                *(f"of p{page_id} {n} y" for n in range(num_unique_phrases)),
            ]
        )

    pair_counts = []
    original_verify = spot_matching._verified

    def verify_spy(candidates, *args):
        pair_counts.append(candidates.select("node", "other").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(spot_matching, "_verified", verify_spy)
    texts = [make_page("copy", 2, n) for n in range(300)] + [
        make_page("template", 20, n) for n in range(300, 600)
    ]
    expected = [(n, 0 if n < 300 else n) for n in range(600)]
    assert_rows(
        find_similar_groups(documents(spark, texts)).drop("fingerprint"), expected
    )
    assert pair_counts == [299, 0]


def test_handles_edge_case_rows(spark):
    long_text = text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " the end"),
        (5, "the x"),
        (5, "the x"),
        (None, "the x"),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA),
        "signatures",
        "fingerprint",
        "node",
    )
    expected = [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5), (None, None)]
    assert_rows(find_similar_groups(docs).drop("fingerprint"), expected)
    assert not re.search(
        "Python|Pandas|Arrow", physical_plan(fingerprint_documents(docs.repartition(2)))
    )


def test_handles_empty_input(spark):
    assert find_similar_groups(documents(spark, [])).count() == 0
