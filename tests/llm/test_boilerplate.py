import re

import pytest
from pyspark.sql.functions import col

from learnspark.llm import boilerplate
from learnspark.llm.boilerplate import drop_boilerplate_lines, extract_host
from learnspark.llm.queries import deduplicated_lines
from learnspark.llm.sql import DEDUPLICATED_LINES
from learnspark.operators.bounded import create_local_df
from tests.llm.support import (
    collect_by_id,
    run_corpus_sql,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows

PAGES_SCHEMA = "doc_id bigint, url string, text string"


@pytest.fixture(params=[boilerplate.LISTED_LINES, 0], ids=["by_list", "by_join"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(boilerplate, "LISTED_LINES", request.param)


def test_line_frequency_is_computed_per_host(spark, either_way):
    rows = [
        (
            n,
            f"https://WWW.a.example/{n}",
            f" menu\r\nown {n}\n\nmenu" + "\nhalf" * (n < 2),
        )
        for n in range(4)
    ]
    rows += [
        (n, f"http://b.example/{n}", f"own {n}" + "\nmenu\nmenu\nmenu" * (n < 6))
        for n in range(4, 10)
    ]
    rows += [(10, "http://tiny.example", "menu")]
    cleaned = collect_by_id(
        drop_boilerplate_lines(
            create_local_df(spark, rows, PAGES_SCHEMA), extract_host("url"), 0.5, 2
        )
    )
    assert [cleaned[n][2:] for n in (0, 3)] == [
        ("own 0\n\nhalf", 5, 2),
        ("own 3\n", 4, 2),
    ]
    assert [cleaned[n].text for n in range(4, 11)] == [row[2] for row in rows[4:]]


def test_cleans_hosts_excluded_from_broadcast(spark, monkeypatch):
    monkeypatch.setattr(boilerplate, "LISTED_HOSTS", 1)
    monkeypatch.setattr(boilerplate, "LISTED_LINES", 1)
    sites = (
        [("wordy", "ad\nmenu")] * 5 + [("large", "ad")] * 4 + [("small", "menu")] * 3
    )
    docs = create_local_df(
        spark,
        [(n, site, f"{lines}\nown {n}") for n, (site, lines) in enumerate(sites)],
        PAGES_SCHEMA,
    )
    cleaned = drop_boilerplate_lines(docs, col("url"), 0.5, 2)
    assert_rows(
        cleaned.select("doc_id", "text"), [(n, f"own {n}") for n in range(len(sites))]
    )


def test_handles_edge_case_rows(spark, either_way):
    lines = [f"line {n}" for n in range(50_000)]
    rows = [
        (1, None, "ad"),
        (1, None, "ad"),
        (None, "no address", "ad\nx"),
        (2, None, None),
        (3, None, ""),
    ]
    rows += [(4, None, "\nad\n".join(lines)), (1, "http://a.example", "ad")]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA),
        "host",
        "page",
        "row",
        "lost",
        "N_LINES",
    )
    cleaned = drop_boilerplate_lines(docs, extract_host("url"), 0.5, 2)
    outputs = [("", 1, 1), ("", 1, 1), ("x", 2, 1), (None, 0, 0), ("", 1, 0)]
    outputs += [("\n".join(lines), 99_999, 49_999), ("ad", 1, 0)]
    expected = [
        (*row[:2], text, *["mine"] * 4, *counts)
        for row, (text, *counts) in zip(rows, outputs, strict=True)
    ]
    assert_rows(cleaned, expected)
    assert drop_boilerplate_lines(docs.limit(0), col("host")).count() == 0


def test_sample_corpus_matches_sql_without_python_udfs(spark, large_sample, either_way):
    cleaned = deduplicated_lines(spark, large_sample)
    assert_rows(cleaned, run_corpus_sql(large_sample, DEDUPLICATED_LINES))
    assert not re.search("Python|Pandas|Arrow", physical_plan(cleaned))
    assert ("hashpartitioning" in physical_plan(cleaned)) == (
        boilerplate.LISTED_LINES == 0
    )
