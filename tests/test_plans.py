from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from learnspark.answers.answering import REFUSAL
from learnspark.answers.sql import BUILD_ANSWER_PROMPTS
from learnspark.config import Settings
from learnspark.plans import queries, sql
from learnspark.plans.reporting import publish_kpis
from learnspark.plans.retraining import retrain_if_drifted
from learnspark.plans.segmentation import segment_learners
from learnspark.sources import storage
from learnspark.sources.formats import read_csv, write_csv
from learnspark.sources.tables import SCHEMAS, read_table
from learnspark.transcripts.embedding import hashed_bag_of_words
from tests import plain_transcripts as plain
from tests.support import (
    assert_rows,
    frame,
    roc_auc,
    run_sql,
    read_table_rows,
)

FAST_SETTINGS = Settings(folds=2, forest_trees=20)


def test_transcript_answers_use_nearest_chunks_from_same_course(spark, sample):
    chunks = plain.token_chunks(
        [tuple(page.values()) for page in read_table_rows(sample, "transcript_pages")]
    )
    texts = {":".join(map(str, chunk[:3])): chunk[-1] for chunk in chunks}
    vectors = dict(zip(texts, hashed_bag_of_words(list(texts.values())), strict=True))
    course_docs = {
        (link["collection_id"], str(link["doc_id"]))
        for link in read_table_rows(sample, "course_transcripts")
    }
    courses = {
        row["question_id"]: row["collection_id"] or "none"
        for row in read_table_rows(sample, "course_questions")
    }
    questions = run_sql(sample, BUILD_ANSWER_PROMPTS).to_pandas()
    answers = questions.merge(
        frame(queries.answer_from_transcripts(spark, sample)), "outer", "question_id"
    )
    for row, query_vector in zip(
        answers.itertuples(),
        hashed_bag_of_words(list(answers.question_text)),
        strict=True,
    ):
        candidate_ids = [
            chunk_id
            for chunk_id in texts
            if (courses[row.question_id], chunk_id.partition(":")[0]) in course_docs
        ]
        distances = {
            chunk_id: np.square(vectors[chunk_id] - query_vector).sum()
            for chunk_id in candidate_ids
        }
        retrieved_ids = row.chunk_ids.split(",") if row.chunk_ids else []
        assert [distances[chunk_id] for chunk_id in retrieved_ids] == pytest.approx(
            sorted(distances.values())[:4], abs=1e-6
        )
        assert row.answer.startswith(
            texts[retrieved_ids[0]].strip() if retrieved_ids else REFUSAL
        )


def test_segmentation_writes_cluster_assignments_and_returns_profiles(
    spark, awkward, output
):
    answers_df = write_csv(
        read_table(spark, awkward, "onboarding_survey"), f"{output}/answers"
    )
    clusters = frame(segment_learners(spark, f"{output}/answers", output))
    report = storage.read_json(spark, f"{output}/segmentation_report.json")
    assert (
        report["input"]["numeric"] == ["user_paid"]
        and len(report["playbook"]) == report["search"]["best_k"]
    )
    assert list(clusters.persona.isna()) == list(clusters.method == "hierarchical")
    assert clusters.silhouette[0] == max(report["search"]["silhouette_by_k"].values())
    for method, column in (
        ("kmeans", "kmeans_cluster"),
        ("hierarchical", "hier_cluster"),
    ):
        assignments_df = read_csv(
            spark, f"{output}/segmentation_with_{method}", SCHEMAS["onboarding_survey"]
        )
        assert_rows(assignments_df.drop(column), answers_df.collect())
        profiles = clusters[clusters.method == method]
        paid = frame(assignments_df).groupby(column).user_paid
        assert list(profiles.cluster_id) == list(range(report["search"]["best_k"]))
        assert (list(profiles.cluster_size), list(profiles.paid_share)) == (
            list(paid.size()),
            pytest.approx(list(paid.mean())),
        )
