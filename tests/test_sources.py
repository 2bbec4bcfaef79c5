from pathlib import Path

import pytest
import yaml

from learnspark.config import DEFAULTS, Settings, load_settings, save_settings
from learnspark.operators.bounded import create_local_df
from learnspark.session import new_scratch_dir, get_checkpoint_dir
from learnspark.sources.formats import read_csv, with_row_ids, write_csv
from learnspark.sources.upsert import PartitionedTable
from tests.support import assert_rows

SCHEMA = "id int, value string, part int"


def test_csv_round_trip_preserves_text(spark, output):
    texts = [
        "NA",
        " pad ",
        " ",
        '"',
        'a,"b"',
        "l1\nl2",
        "cr\r\nlf",
        "cr\r",
        "\\",
        '\\"',
        "#x",
        "é😀",
        "null",
        "true",
    ]
    rows = [(text, i, 0.1 * i) for i, text in enumerate(texts)]
    write_csv(
        create_local_df(
            spark, [*rows, ("", None, float("nan"))], "text string, n bigint, x double"
        ),
        output,
    )
    result_df = read_csv(spark, output)
    assert result_df.dtypes == [("text", "string"), ("n", "bigint"), ("x", "double")]
    assert_rows(result_df, [*rows, (None, None, None)])


def test_csv_infers_numeric_type_only_when_all_values_are_numeric(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "a,b,c,d,e,f\n1,1,3d,2024-01-01,NaN,\n-2,1e3,4f,2024-01-02,Inf,\n"
    )
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path / "in.csv")).dtypes]
    assert dtypes == ["bigint", "double", "string", "string", "string", "string"]


def test_csv_schema_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"extra,count,code\r\n1.5,3.0,007\r\n2,,12\r\n")
    df = read_csv(
        spark, str(tmp_path / "in.csv"), "code string, count bigint, absent int"
    )
    assert_rows(df, [(1.5, 3, "007"), (2.0, None, "12")])
    assert with_row_ids(df).select("row_id").distinct().count() == 2
    with pytest.raises(FileNotFoundError, match="CSV input"):
        read_csv(spark, str(tmp_path / "absent.csv"))


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "text\n" + ('"a, ""quoted"" field' + " " * 1000 + '"\n') * 10_000
    )
    df = read_csv(spark, str(tmp_path / "in.csv"), "text string").selectExpr(
        "spark_partition_id() as task"
    )
    assert df.count() == 10_000 and df.distinct().count() > 1


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_write_csv_overwrites_previous_output_but_not_unrelated_files(spark, output):
    write_csv(spark.range(5), output)
    assert write_csv(spark.range(2), output).count() == 2
    unrelated_file = Path(output, "notes.txt")
    unrelated_file.write_text("mine")
    for path in (output, str(unrelated_file)):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), path)
    assert unrelated_file.read_text() == "mine"


def test_settings_load_from_yaml_or_json(spark, tmp_path):
    (tmp_path / "config.yaml").write_text(
        "seed: 7\nfeatures:\n  epsilon: 1e-3\nunknown: {a: 1}\ncv:\n"
    )
    settings = load_settings(spark, str(tmp_path / "config.yaml"))
    assert settings == Settings(seed=7, epsilon=0.001) != DEFAULTS
    assert (
        load_settings(spark, save_settings(spark, settings, str(tmp_path))) == settings
    )


def test_example_config_lists_all_defaults():
    example = yaml.safe_load(
        Path(__file__).parents[1].joinpath("config.example.yaml").read_text()
    )
    assert example == Settings(data_path=example["data"]["path"]).to_mapping()


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "job")
    second = new_scratch_dir(spark, "job")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


@pytest.fixture
def table(spark, output):
    target = PartitionedTable(spark, output, SCHEMA, "part")
    target.upsert(
        create_local_df(
            spark, [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", 3)], SCHEMA
        ),
        ["id"],
    )
    return target


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = sorted(Path(table.path, "part=3").iterdir())
    updates_df = create_local_df(
        spark, [(2, "B", 1), (3, "moved", 4), (5, "new", 1)], SCHEMA
    )
    table.upsert(updates_df, ["id"], outdated=table.read().filter("id = 3"))
    assert_rows(
        table.read(),
        [(1, "a", 1), (2, "B", 1), (3, "moved", 4), (4, "d", 3), (5, "new", 1)],
    )
    assert sorted(Path(table.path, "part=3").iterdir()) == unaffected_files


def test_upsert_interrupted_during_partition_overwrite_loses_no_data(
    spark, table, monkeypatch
):
    def interrupt_overwrite(self, df):
        for file in Path(self.path, "part=1").iterdir():
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedTable, "_overwrite_partitions", interrupt_overwrite)
        table.upsert(create_local_df(spark, [(2, "B", 1)], SCHEMA), ["id"])
    table.upsert(create_local_df(spark, [(1, "later", 1)], SCHEMA), ["id"])
    table.recover()
    assert_rows(table.read(), [(1, "later", 1), (2, "B", 1), (3, "c", 2), (4, "d", 3)])


def test_only_multiline_csv_files_are_read_unsplit(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        "id,note\n" + "".join(f"{n},plain\n" for n in range(3000))
    )
    (tmp_path / "with break.csv").write_text('id,note\n-1,"two\nlines"\n')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8000)
    df = read_csv(session, str(tmp_path))
    assert_rows(df, [(-1, "two\nlines"), *((n, "plain") for n in range(3000))])
    assert (
        df.filter("id >= 0").selectExpr("spark_partition_id()").distinct().count() == 4
    )
