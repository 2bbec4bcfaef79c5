"""Test physical plan properties that cannot be detected from query results on small tables."""

import re

import pytest

from learnspark.answers import queries as answers
from learnspark.explain import queries as explain
from learnspark.features import queries as features
from learnspark.kpi import queries as kpi
from learnspark.scoring import queries as scoring
from tests.support import query_name


@pytest.fixture
def plan_of(spark, small_sample, capsys):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }

    def get_physical_plan(query):
        query(spark, small_sample).explain()
        return capsys.readouterr().out

    for key, value in settings.items():
        spark.conf.set(key, value)
    yield get_physical_plan
    for key in settings:
        spark.conf.unset(key)


def test_funnel_prunes_video_scan_to_one_column_and_has_no_joins(plan_of):
    plan = plan_of(kpi.conversion_funnel)
    (scan,) = (line for line in plan.splitlines() if "student_video_watched" in line)
    assert "PushedFilters: [IsNotNull(student_id)]" in scan and scan.endswith(
        "struct<student_id:bigint>"
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_rollup_shuffles_each_table_once(plan_of):
    assert plan_of(kpi.student_rollup).count("Exchange hashpartitioning") == 4


@pytest.mark.parametrize(
    "query",
    [scoring.near_threshold_outreach, answers.retrieve_top_passages],
    ids=query_name,
)
def test_top_k_queries_apply_partial_limit_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query))


def test_shapley_permutations_are_aggregated_without_extra_shuffle(plan_of):
    plan = plan_of(explain.sampled_shapley_values)
    assert plan.count("Exchange") == 1 and plan.rindex("Generate") < plan.index(
        "Exchange"
    )
