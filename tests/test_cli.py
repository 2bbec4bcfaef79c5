from pathlib import Path

import pytest

from learnspark import cli
from learnspark.models.starter import save_starter_bundle
from tests.awkward import BASE_RECORD


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_failed_parity_check_writes_report_and_exits_nonzero(run, awkward, output):
    assert run("parity", awkward, output) == 1
    assert '"passed":false' in Path(output, "parity_report.json").read_text()


def test_prediction_passes_other_columns_through_unchanged(
    run, spark, tmp_path, output
):
    line = "007,1.50," + ",".join(map(str, BASE_RECORD.values()))
    (tmp_path / "in.csv").write_text(f"code,price,{','.join(BASE_RECORD)}\n{line}\n")
    assert (
        run(
            "predict",
            tmp_path / "in.csv",
            save_starter_bundle(spark, str(tmp_path / "model")),
            output,
        )
        == 0
    )
    (output_file,) = Path(output, "predictions").glob("*.csv")
    assert output_file.read_text().splitlines()[1].startswith(f"{line},0.55")


def test_stream_processes_available_data_and_stops(run, awkward, output):
    assert run("watch-answers", awkward, output) == 0
    assert '"requests_total":25' in Path(output, "answer_quality.json").read_text()


def test_extracted_files_can_be_indexed(run, spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "3.txt").write_text("# One\ftableau , too")
    assert run("extract", tmp_path / "files", tmp_path / "source") == 0
    assert run("index", tmp_path / "source", tmp_path / "index", "--clean") == 0
    chunks_df = spark.read.parquet(str(tmp_path / "index" / "chunks"))
    assert chunks_df.select("doc_id", "section", "text").collect() == [
        (3, "One", "# One Tableau, too")
    ]


def test_questions_are_answered_from_stored_index(run, spark, awkward, tmp_path):
    index_path = tmp_path / "index"
    with pytest.raises(FileNotFoundError, match="transcript index"):
        run("answer", awkward, tmp_path / "batch", "--index", index_path)
    assert run("index", awkward, index_path) == 0
    index_files = set(index_path.rglob("*"))
    assert run("answer", awkward, tmp_path / "batch", "--index", index_path) == 0
    assert (
        run("serve-answers", awkward, tmp_path / "stream", "--index", index_path) == 0
    )
    answers_df = spark.read.parquet(str(tmp_path / "batch" / "answers"))
    assert (
        set(index_path.rglob("*")) == index_files
        and not answers_df.filter("passages > 0").isEmpty()
    )
    assert (
        f'"requests_total":{answers_df.count()},'
        in (tmp_path / "stream" / "answer_quality.json").read_text()
    )
