import numpy as np
import pandas as pd
import pytest

from learnspark.llm import __main__ as command_line


@pytest.fixture
def run(spark, monkeypatch, output):
    def run_job(job, source):
        command_line.main([job, str(source), output])
        return pd.read_parquet(output)

    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    return run_job


def test_counts_tokens_in_binary_file(run, tmp_path):
    np.array([1, 2, 50256, 3, 50256], "<u2").tofile(tmp_path / "corpus.bin")
    assert sorted(run("count-tokens", tmp_path / "corpus.bin").n_tokens) == [1, 2]


def test_spot_signatures_cluster_exact_and_near_duplicates(run, small_sample):
    docs = run("spot-signatures", small_sample).merge(
        pd.read_parquet(f"{small_sample}/documents.parquet")
    )
    assert docs.groupby("text").component_id.nunique().max() == 1
    assert 0.8 * len(docs) < docs.component_id.nunique() < docs.text.nunique()
