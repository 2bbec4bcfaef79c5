import shutil
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from learnspark.llm.quality import (
    QualityClassifier,
    Subwords,
    fit_quality,
    score_quality,
)
from learnspark.llm.queries import quality_scores, toxicity_scores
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
from tests.support import assert_rows, frame, roc_auc

LABELS_SCHEMA = "doc_id bigint, quality int"


def example(seed):
    """Generate clean text for even seeds, and text corrupted by symbols or repeated words for odd seeds."""
    words = generate_text(seed, 60, 10**6)
    corrupted = (
        [word + "#$#" for word in words]
        if seed % 4 == 1
        else np.repeat(words[:10], 6).tolist()
    )
    return " ".join(corrupted if seed % 2 else words)


def fit(spark, docs):
    labels = create_local_df(spark, [(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)
    return fit_quality(docs, labels, bounds=SampleLimits(shard_bytes=50_000))


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark, documents(spark, map(example, range(200))))


def test_batch_mean_embeddings_match_training_bags():
    subwords = Subwords.of(
        pa.array(["é ab ab", None, "", "abcde\nab"]), 1 << 16, np.array([3, 4])
    )
    embeddings = np.random.default_rng(0).random((1 << 16, 3))
    expected = [
        weights @ embeddings[indices]
        for indices, weights in map(subwords.bag, range(4))
    ]
    assert subwords.means(embeddings) == pytest.approx(np.array(expected))
    # Including boundary markers, the words have 3, 4 and 7 code points.
    assert np.diff(subwords.word_bounds).tolist() == [1 + 1, 1 + 2 + 1, 1 + 5 + 4]


def test_subwords_generalize_to_unseen_words(spark, classifier):
    scores = frame(
        score_quality(documents(spark, map(example, range(1000, 1100))), classifier)
    )
    assert ((scores.score >= 0.5) == (scores.doc_id % 2 == 0)).all()


def test_fit_is_independent_of_partitioning(spark, classifier):
    refitted = fit(spark, documents(spark, map(example, range(200))).repartition(5))
    assert np.array_equal(refitted.vectors, classifier.vectors)


def test_handles_edge_case_rows(spark, classifier, output):
    clean_text = text(1, 50, 10**6)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text + " junk#$#" * 300_000),
        (None, clean_text),
        (4, clean_text),
        (4, clean_text),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), "score", "label"
    )
    classifier.save(spark, output)
    scored = score_quality(docs, QualityClassifier.load(spark, output))
    scores = {doc_id: row.score for doc_id, row in collect_by_id(scored).items()}
    assert (
        scored.count() == 6
        and scores[1] == scores[2] == 0
        and scores[3] < 0.5 < scores[4] == scores[None]
    )
    assert score_quality(documents(spark, []), classifier).count() == 0
    assert set(
        frame(
            score_quality(
                docs,
                fit_quality(docs, create_local_df(spark, [(1, None)], LABELS_SCHEMA)),
            )
        ).score
    ) == {0, 0.5}
    assert (
        collect_by_id(
            score_quality(
                docs, fit_quality(docs, create_local_df(spark, [(1, 0)], LABELS_SCHEMA))
            )
        )[4].score
        < 0.5
    )


def test_held_out_accuracy(spark, sample):
    scored = frame(
        quality_scores(spark, sample).join(
            spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
        )
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert (
        roc_auc(held_out.score, held_out.quality) > 0.98
        and (held_out.predicted == held_out.quality).mean() > 0.97
    )


@pytest.mark.parametrize(
    ("query", "modulus", "remainder"), [(quality_scores, 3, 1), (toxicity_scores, 4, 2)]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample, tmp_path, query, modulus, remainder
):
    labels = pd.read_parquet(f"{sample}/labels.parquet")
    held_out_mask = [
        zlib.crc32(str(n).encode()) % modulus == remainder for n in labels.doc_id
    ]
    labels.loc[held_out_mask, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{sample}/documents.parquet", tmp_path)
    expected = query(spark, sample).select("doc_id", "score").collect()
    assert_rows(query(spark, str(tmp_path)).select("doc_id", "score"), expected)
