"""Schemas and readers for the operational tables, each a `NAME.parquet` file or directory in one source directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "student_info": "student_id bigint, date_registered date",
    "student_video_watched": "student_id bigint, course_id bigint, date_watched date, seconds_watched int",
    "student_purchases": (
        "purchase_id bigint, student_id bigint, plan_id bigint, date_purchased date, date_refunded date"
    ),
    "student_certificates": "certificate_id bigint, student_id bigint, date_issued date",
    "purchase_training": (
        "row_id bigint, student_country string, days_on_platform bigint, minutes_watched double, "
        "courses_started bigint, practice_exams_started bigint, practice_exams_passed bigint, "
        "minutes_spent_on_exams double, purchased int"
    ),
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, finished_at timestamp_ntz, body string",
    "holdout_scores": "example_id bigint, model string, backend string, score double, purchased int",
    "inference_runs": (
        "run bigint, scenario string, latency_ms_per_sample double, throughput_samples_per_sec double, "
        "accuracy double, memory_mb_measured double, cpu_percent_avg double, energy_uj_measured double"
    ),
    "onboarding_survey": (
        "row_id bigint, user_id bigint, user_paid int, onboarding_country string, "
        "onboarding_goals_label string, onboarding_learn_label string"
    ),
    "transcript_pages": "doc_id bigint, page_no int, text string",
    "course_passages": (
        "passage_id bigint, collection_id bigint, section string, lecture string, topic string, "
        "text string, embedding array<float>"
    ),
    "course_questions": (
        "question_id bigint, asked_at timestamp_ntz, collection_id bigint, question_lecture string, "
        "question_title string, question_body string, embedding array<float>, "
        "sources array<struct<section: string, lecture: string>>, reply string, latency_ms double"
    ),
    "course_transcripts": "doc_id bigint, collection_id bigint",
}
STUDENT_TABLE_NAMES = (
    "student_info",
    "student_video_watched",
    "student_purchases",
    "student_certificates",
)
MICRO_BATCH_BYTES = 64 * 2**30


def table_path(source: str, name: str) -> str:
    return f"{source}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps are UTC, stored without a time zone."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Stream a table's existing and newly added files in micro-batches of bounded size."""
    # The file source treats a plain path as a directory; a single-name glob also matches a standalone file.
    pattern = table_path(source, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        .parquet(pattern)
    )


class StudentTables:
    """The four source tables for the KPIs and the warehouse, each loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self.open_table = open_table

    @cached_property
    def students(self) -> DataFrame:
        return self.open_table("student_info")

    @cached_property
    def viewings(self) -> DataFrame:
        return self.open_table("student_video_watched")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.open_table("student_purchases")

    @cached_property
    def certificates(self) -> DataFrame:
        return self.open_table("student_certificates")


def read_student_tables(spark: SparkSession, source: str) -> StudentTables:
    return StudentTables(partial(read_table, spark, source))


def stream_student_tables(spark: SparkSession, source: str) -> StudentTables:
    return StudentTables(partial(stream_table, spark, source))


def catalog_student_tables(spark: SparkSession, database: str) -> StudentTables:
    """Load the student tables from a database in any catalog registered with the session, such as a JDBC catalog."""
    return StudentTables(lambda name: spark.table(f"{database}.{name}"))
