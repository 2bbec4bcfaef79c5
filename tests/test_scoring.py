from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from learnspark.models.starter import build_starter_model
from learnspark.operators.bounded import create_local_df
from learnspark.scoring import queries, requests, sql
from learnspark.scoring.exported import extract_positive_probabilities
from learnspark.scoring.predict import predict
from learnspark.sources.tables import SCHEMAS, read_table
from tests.awkward import LARGE_ID, REQUEST_BODIES, BASE_RECORD, body
from tests.support import assert_rows


def make_requests_df(spark, *bodies):
    rows = [
        (request_id, datetime(2024, 12, 1), None, request_body)
        for request_id, request_body in enumerate(bodies)
    ]
    return create_local_df(spark, rows, SCHEMAS["scoring_requests"])


def test_idle_queue_reports_zeros(spark, empty):
    assert_rows(queries.queue_health(spark, empty), [(0, 0, 0, 0.0, 0.0, 0.0)])


def test_validation_reports_each_failed_rule(spark):
    # Synthetic request bodies with intentional validation errors.
    cases = {
        body(student_country="x" * 64, minutes_watched=-0.0): "",
        '{"courses_started": "many", ' + body()[1:]: "",
        body(
            student_country="x" * 65, courses_started="3d"
        ): "courses_started,student_country",
        body(
            student_country=["DE"], days_on_platform=1e30
        ): "days_on_platform,student_country",
        body(
            minutes_watched=float("inf"), practice_exams_passed=9
        ): "minutes_watched,passed_exceeds_started",
        body().replace("250.5", "1e999"): "minutes_watched",
        body().replace("student_country", "Student_Country"): "student_country",
        body().replace('"', "'"): "bad_body",
        body() + "}": "bad_body",
    }
    validated_df = requests.validate_requests(make_requests_df(spark, *cases)).orderBy(
        "request_id"
    )
    assert [row.records[0].errors for row in validated_df.collect()] == list(
        cases.values()
    )


def test_valid_records_preserve_request_values(spark):
    requests_df = make_requests_df(
        spark,
        body(student_country=" x", days_on_platform=LARGE_ID, courses_started="2.0"),
    )
    (record,) = (
        requests.extract_valid_records(requests_df).select(*BASE_RECORD).collect()
    )
    assert record.asDict() == BASE_RECORD | {
        "student_country": " x",
        "days_on_platform": LARGE_ID,
    }


def test_rejected_requests_are_quarantined_or_raise_in_strict_mode(
    spark, awkward, output
):
    requests_df = read_table(spark, awkward, "scoring_requests")
    requests.route_requests(requests_df, output)
    reasons = dict(
        spark.read.parquet(f"{output}/rejected_requests")
        .select("body", "reasons")
        .collect()
    )
    assert set(reasons) == set(REQUEST_BODIES[3:]) and reasons[REQUEST_BODIES[3]] == [
        (2, "courses_started")
    ]
    assert spark.read.parquet(f"{output}/accepted_records").count() == 5
    with pytest.raises(SparkRuntimeException, match="Rejected request"):
        requests.accepted_records(
            requests.validate_requests(requests_df, strict=True)
        ).collect()


@pytest.mark.parametrize(
    "tail",
    ['],"x":[1', '],"closed":1} junk', '],"bodies":[' + body(), "} junk", ',"x":1'],
)
def test_trailing_text_after_valid_record_is_rejected_as_bad_body(spark, tail):
    (validated_row,) = requests.validate_requests(
        make_requests_df(spark, body() + tail)
    ).collect()
    assert [(record.record_no, record.errors) for record in validated_row.records] == [
        (0, "bad_body")
    ]


def test_extracts_positive_class_probability_from_matrix_or_map():
    labels = np.array([1])
    assert extract_positive_probabilities([labels, np.array([[0.25, 0.75]])]) == [0.75]
    assert (
        extract_positive_probabilities([labels, [{0: 0.25, 1: 0.75}]])
        == extract_positive_probabilities([[{"0": 0.25, "1": 0.75}]])
        == [0.75]
    )
    with pytest.raises(ValueError, match="class 1"):
        extract_positive_probabilities([labels, np.array([[0.75]])])


def test_scoring_preserves_input_columns(spark, awkward):
    learners_df = read_table(spark, awkward, "purchase_training").selectExpr(
        "*", "'m' as margin", "'p' as probability"
    )
    scored_df = predict(learners_df, build_starter_model(), 0.6)
    assert scored_df.columns == [
        *learners_df.columns,
        "predicted_purchase_probability",
        "predicted_purchase",
    ]
    assert scored_df.select("margin", "probability").distinct().collect() == [
        ("m", "p")
    ]
