import pandas as pd
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from learnspark.llm.tables import SCHEMAS, read_corpus_table
from learnspark.operators.bounded import create_local_df
from tests.llm.support import text, with_conflicting_columns
from tests.support import frame


def run_stages(spark, docs, source_dir, output_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, source_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results.append(docs)
    return results


def test_each_stage_transforms_corpus(spark, sample, tmp_path):
    docs = read_corpus_table(spark, sample, "documents")
    results = run_stages(spark, docs, sample, tmp_path)
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    filtered, cleaned, deduplicated, mixed, packed = map(frame, results)
    labels = pd.read_parquet(f"{sample}/labels.parquet")
    retention_by_label = (
        labels.doc_id.isin(filtered.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] > 0.98 and retention_by_label[1] < 0.45
    assert (
        set(cleaned.doc_id) == set(filtered.doc_id)
        and cleaned.n_chars.sum() < filtered.n_chars.sum()
    )
    assert (cleaned.n_chars == cleaned.text.str.len()).all()
    assert cleaned.text.duplicated().any() and not deduplicated.text.duplicated().any()
    assert (
        set(mixed.doc_id) < set(deduplicated.doc_id) and mixed.doc_id.duplicated().any()
    )
    assert (
        mixed.groupby("source").n_chars.sum().std()
        < deduplicated.groupby("source").n_chars.sum().std()
    )
    assert sorted(packed[packed.token_start == 0].doc_id) == sorted(mixed.doc_id)


def test_all_stages_handle_edge_case_rows_and_extra_columns(
    spark, small_sample, tmp_path
):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, text(3, 80_000), "en", None, 1),
    ]
    rows += [(4, text(4, 90), None, "a", 1)] * 2 + [(None, text(5, 90), "en", "a", 1)]
    extra_columns = (
        "score",
        "fingerprint",
        "component_id",
        "epoch",
        "position",
        "n_lines",
        "key",
        "row",
    )
    docs = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["documents"]), *extra_columns
    )
    results = run_stages(spark, docs, small_sample, tmp_path)
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    assert [result.count() for result in results[:3]] == [6, 6, 4]
    assert {row.doc_id for row in results[-1].collect()} == {3, 4, None}


@pytest.mark.parametrize(
    "texts", [[], ["one short text"]], ids=["no_documents", "no_labels"]
)
def test_pipeline_handles_empty_tables(spark, tmp_path, texts):
    tables = {
        "documents": [(7, value, "en", "a", len(value)) for value in texts],
        "labels": [],
    }
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert [
        row.n_tokens for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [3] * len(texts)


def test_all_stages_handle_invalid_utf8(spark, small_sample, tmp_path):
    # The text is deliberately invalid UTF-8: it ends with a truncated multi-byte sequence.
    docs = create_local_df(spark, [(1, "", "en", "a", 1)], SCHEMAS["documents"])
    corrupted = docs.withColumn("text", expr("string(x'6120ff20e2')"))
    assert [
        result.count()
        for result in run_stages(spark, corrupted, small_sample, tmp_path)
    ] == [1] * 5
