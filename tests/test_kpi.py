import pytest

from learnspark.kpi import metrics, queries, sql
from learnspark.sources.tables import catalog_student_tables, read_table
from tests.support import assert_matches_sql, assert_rows, frame, query_name, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.conversion_funnel, sql.CONVERSION_FUNNEL),
        (queries.funnel_by_goal, sql.FUNNEL_BY_GOAL),
        (queries.cohort_retention, sql.COHORT_RETENTION),
        (queries.time_to_purchase, sql.TIME_TO_PURCHASE),
        (queries.purchase_week_buckets, sql.PURCHASE_WEEK_BUCKETS),
        (queries.student_rollup, sql.STUDENT_ROLLUP),
        (queries.certificate_performance, sql.CERTIFICATE_PERFORMANCE),
    ],
    ids=query_name,
)
def test_query_matches_sql(spark, source, query, statement):
    assert_matches_sql(query(spark, source), source, statement)


def test_funnel_matches_hand_computed_values(spark, awkward):
    expected_stages = [
        ("registered_students", 1, 5, 1.0),
        ("engaged_students", 2, 4, 0.8),
        ("purchasers", 3, 4, 0.8),
        ("certified_students", 4, 2, 0.4),
    ]
    assert queries.conversion_funnel(spark, awkward).collect() == expected_stages


def test_purchases_before_registration_have_negative_lags(spark, awkward):
    assert_rows(queries.time_to_purchase(spark, awkward), [(3, -1.67, -12, 8)])
    assert_rows(
        queries.purchase_week_buckets(spark, awkward), [(-2, 1), (-1, 1), (1, 1)]
    )


def test_empty_input_returns_zero_counts_and_null_ratios(spark, empty):
    assert [row[2:] for row in queries.conversion_funnel(spark, empty).collect()] == [
        (0, None)
    ] * 4
    assert_rows(queries.time_to_purchase(spark, empty), [(0, None, None, None)])


def test_kpis_read_only_required_catalog_tables(spark, awkward):
    spark.sql("CREATE DATABASE operations")
    for name in ("student_info", "student_purchases"):
        read_table(spark, awkward, name).write.saveAsTable(f"operations.{name}")
    lags_df = metrics.time_to_purchase(catalog_student_tables(spark, "operations"))
    assert_matches_sql(lags_df, awkward, sql.TIME_TO_PURCHASE)


def test_approx_retention_is_within_tolerance_for_each_cohort_and_month(spark, source):
    join_keys = ["cohort_month", "month_number", "cohort_users"]
    exact = run_sql(source, sql.COHORT_RETENTION).to_pandas()
    joined = exact.merge(
        frame(queries.cohort_retention_approx(spark, source)), "outer", join_keys
    )
    assert (
        (joined.retained_users_x - joined.retained_users_y).abs()
        <= (0.05 * joined.retained_users_x).clip(2)
    ).all()
