from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from learnspark.operators.bounded import create_local_df
from learnspark.plans.reporting import load_warehouse
from learnspark.sources.tables import read_student_tables
from learnspark.warehouse import facts, queries, sql
from learnspark.warehouse.load import (
    ConstraintViolation,
    check_constraints,
    load_star_schema,
)
from learnspark.warehouse.schema import TABLES, Warehouse
from tests.awkward import EDGE_CASE_TABLES, LARGE_ID
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    query_name,
    run_sql,
    to_tuples,
    write_source,
)


def read_warehouse_tables(spark, location, database):
    """Read each table at the location into a set of rows, as a session with no prior catalog state would."""
    warehouse = Warehouse(spark, location, database)
    return {name: set(warehouse.table(name).collect()) for name in TABLES}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.dim_date, sql.DIM_DATE),
        (queries.course_engagement_by_month, sql.COURSE_ENGAGEMENT_BY_MONTH),
        (queries.plan_refunds_by_quarter, sql.PLAN_REFUNDS_BY_QUARTER),
        (queries.constraint_audit, sql.CONSTRAINT_AUDIT),
    ],
    ids=query_name,
)
def test_query_matches_sql(spark, source, query, statement):
    assert_matches_sql(query(spark, source), source, statement)


def test_watch_fact_loads_all_events_with_unique_surrogate_keys(spark, source):
    fact_df = queries.fact_watch_events(spark, source)
    expected_sql = f"SELECT student_id, course_id, watch_date_key, seconds, 1 FROM ({sql.LOADABLE_VIEWINGS})"
    assert_rows(
        fact_df.drop("watch_event_key", "student_key", "course_key"),
        to_tuples(run_sql(source, expected_sql)),
    )
    fact_pdf = frame(fact_df)
    assert fact_pdf.watch_event_key.is_unique and fact_pdf.watch_event_key.min() > 0
    assert fact_pdf.student_key.nunique() == fact_pdf.student_id.nunique()


def test_plan_and_course_dimensions_have_sequential_keys_and_null_attributes(
    spark, awkward
):
    for query, ids in (
        (queries.dim_plan, {1, 2, 3, LARGE_ID}),
        (queries.dim_course, {7, 8, 9, 10, LARGE_ID}),
    ):
        surrogate_keys, natural_keys, *attributes = map(
            set, zip(*query(spark, awkward).collect(), strict=True)
        )
        assert (surrogate_keys, natural_keys) == (
            set(range(1, len(ids) + 1)),
            ids,
        ) and set.union(*attributes) == {None}


def test_certificate_fact_keeps_reissues_and_drops_unknown_students(spark, awkward):
    fact_df = queries.fact_certificates(spark, awkward)
    expected = [(1, 1, 20210305, 1), (2, 1, None, 1), (LARGE_ID, 4, None, 1)]
    assert_rows(fact_df.drop("certificate_fact_key", "student_key"), expected)
    assert_rows(fact_df.select("certificate_fact_key"), [(1,), (2,), (3,)])


def test_interrupted_load_resumes_and_reload_is_idempotent(
    spark, awkward, output, monkeypatch
):
    def interrupt_load(*_):
        raise InterruptedError

    plans_df = create_local_df(
        spark,
        [(1, "Monthly", Decimal("9.90"))],
        "plan_id long, plan_name string, price_usd dec(4,2)",
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(facts, "load_certificates", interrupt_load)
        load_warehouse(spark, awkward, output, plans=plans_df)
    totals = {
        row[0]: row[1:]
        for row in load_warehouse(spark, awkward, output, "resumed").collect()
    }
    assert totals["fact_watch_events"] == (6, 3 * (2**31 - 1) + 60)
    assert (
        totals["fact_purchases"],
        totals["fact_certificates"],
        totals["dim_plan"],
    ) == ((6, 3), (3, 3), (4, None))

    before = read_warehouse_tables(spark, output, "before_reload")
    assert {row[2:] for row in before["dim_plan"]} == {
        ("Monthly", None, Decimal("9.90")),
        (None, None, None),
    }
    load_star_schema(
        Warehouse(spark, output, "reloading"), read_student_tables(spark, awkward)
    )
    assert read_warehouse_tables(spark, output, "after_reload") == before


def test_pending_files_from_aborted_load_are_never_committed(spark, awkward, output):
    task_dir = (
        f"{output}/fact_watch_events/_temporary/0/task_1_0001_m_000000/month_key=202012"
    )
    create_local_df(
        spark, [(1, 1, 1, 20201205, 5, 1)], TABLES["fact_watch_events"].columns
    ).write.parquet(task_dir)
    warehouse = Warehouse(spark, output)
    load_star_schema(
        warehouse, read_student_tables(spark, awkward), ["fact_watch_events"]
    )
    assert warehouse.table("fact_watch_events").count() == 6


def test_incremental_load_continues_key_sequences_and_upserts_purchases(
    spark, awkward, output, tmp_path
):
    load_star_schema(Warehouse(spark, output), read_student_tables(spark, awkward))
    before = read_warehouse_tables(spark, output, "before_growth")
    updated_tables = {name: list(rows) for name, rows in EDGE_CASE_TABLES.items()}
    updated_tables["student_info"].append((99, date(2021, 6, 1)))
    updated_tables["student_video_watched"].append(
        updated_tables["student_video_watched"][0]
    )
    updated_tables["student_purchases"][0] = (
        1,
        1,
        1,
        date(2021, 5, 2),
        date(2021, 5, 3),
    )
    load_warehouse(spark, write_source(tmp_path / "grown", **updated_tables), output)

    after = read_warehouse_tables(spark, output, "after_growth")
    assert all(
        before[name] <= after[name] for name in TABLES if name != "fact_purchases"
    )
    assert after["dim_student"] - before["dim_student"] == {
        (6, 99, 20210601, date(2021, 6, 1), 2)
    }
    assert len(after["dim_date"]) == (date(2021, 6, 1) - date(2020, 2, 29)).days + 1
    assert len(after["fact_watch_events"]) == len(before["fact_watch_events"]) + 2
    (original,) = before["fact_purchases"] - after["fact_purchases"]
    updated, inserted = sorted(after["fact_purchases"] - before["fact_purchases"])
    assert (updated.purchase_key, updated.refund_count, updated.month_key) == (
        original.purchase_key,
        1,
        202105,
    )
    assert (inserted.purchase_key, inserted.purchase_id) == (7, 7)


def test_single_late_refund_does_not_rewrite_partitions_until_compaction(
    spark, awkward, output, tmp_path
):
    def list_data_files():
        return set(Path(output, "fact_purchases").rglob("*.parquet"))

    warehouse = Warehouse(spark, output)
    load_star_schema(warehouse, read_student_tables(spark, awkward), ["fact_purchases"])
    initial_files = list_data_files()
    late_rows = [(1, 1, 1, date(2020, 12, 30), date(2021, 1, 2))]
    refund_df = read_student_tables(
        spark, write_source(tmp_path / "late", student_purchases=late_rows)
    ).purchases
    assert_rows(facts.merge_purchases(warehouse, refund_df), [(1, "updated")])
    assert (
        facts.merge_purchases(warehouse, refund_df).isEmpty()
        and list_data_files() == initial_files
    )
    merged_rows = warehouse.table("fact_purchases").collect()
    warehouse.compact("fact_purchases")
    assert_rows(spark.table(f"{warehouse.database}.fact_purchases"), merged_rows)
    assert sum(row.refund_count for row in merged_rows) == 4


def test_warehouse_rejects_database_registered_at_another_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "first one"), "taken")
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, str(tmp_path / "second"), "taken")


def test_check_constraints_reports_each_violation(spark, output):
    warehouse = Warehouse(spark, output)
    rows = [(1, 1, 20990101, None, 1), (1, None, None, None, 1)]
    warehouse.append(
        "dim_student", create_local_df(spark, rows, TABLES["dim_student"].columns)
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        check_constraints(warehouse)
    assert set(str(exc_info.value).split("; ")) == {
        "dim_student(student_id): 1 break not_null",
        "dim_student(student_key): 1 break unique",
        "dim_student(registration_date_key): 1 break foreign_key",
    }
