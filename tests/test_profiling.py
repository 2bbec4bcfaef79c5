from collections import defaultdict

import pytest

from learnspark.operators.bounded import create_local_df
from learnspark.profiling import queries, sql, summaries
from tests.support import (
    assert_matches_sql,
    assert_near_rank,
    assert_rows,
    read_table_rows,
)


def test_empty_measures_have_summaries_but_no_histogram_bins(spark, empty):
    assert_matches_sql(
        queries.describe_measures(spark, empty), empty, sql.DESCRIBE_MEASURES
    )
    assert queries.measure_histograms(spark, empty).isEmpty()


def test_watch_time_has_exact_aggregates_and_approx_quartiles(spark, source):
    seconds_by_course = defaultdict(list)
    for row in read_table_rows(source, "student_video_watched"):
        if row["seconds_watched"] is not None:
            seconds_by_course[row["course_id"]].append(row["seconds_watched"])
    course_stats = queries.describe_watch_time_approx(spark, source).collect()
    assert len(course_stats) == len(seconds_by_course)
    for stats in course_stats:
        values = seconds_by_course[stats.course_id]
        assert stats[1:5] == pytest.approx(
            (len(values), sum(values) / len(values), min(values), max(values))
        )
        for estimate, level in zip(stats[5:], summaries.QUARTILES, strict=True):
            assert_near_rank(estimate, values, level)


def test_describe_roles_excludes_null_and_nan_from_counts(spark):
    rows = [(1, 0.0, "NA", None), (2, -0.0, "na", None), (3, float("nan"), None, None)]
    summary_df = summaries.describe_roles(
        create_local_df(spark, rows, "id int, x double, a string, b string"), ["id"]
    )
    assert_rows(
        summary_df,
        [
            ("x", "numeric", 2, 1),
            ("a", "categorical", 2, 2),
            ("b", "categorical", 0, 0),
        ],
    )
