"""Queries that run each stream over the available source files and return its final stored result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnspark.answers.answering import ANSWER_DETAIL_COLUMNS
from learnspark.models.starter import save_starter_bundle
from learnspark.session import new_scratch_dir
from learnspark.sources.tables import read_table, stream_student_tables, stream_table
from learnspark.streaming import activity, indexing, monitors, services
from learnspark.streaming.totals import LAST_BATCH
from learnspark.transcripts.chunks import Chunking
from learnspark.transcripts.index import CHUNK_ID_TYPE, ChunkIndex, chunk_ids
from learnspark.transcripts.queries import build_index
from learnspark.transcripts.tokens import byte_pair_tokenizer


def conversion_funnel_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the conversion funnel from the four student streams."""
    output = new_scratch_dir(spark, "funnel")
    activity.track_funnel(
        stream_student_tables(spark, sf_dir), output
    ).awaitTermination()
    return activity.read_current_funnel(spark, output)


def cohort_retention_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cohort retention from the viewing stream."""
    output = new_scratch_dir(spark, "retention")
    activity.track_retention(
        *_read_viewings_and_students(spark, sf_dir), output
    ).awaitTermination()
    table = activity.retention_table(spark, output)
    return table.read().drop(table.partition)


def daily_watch_fact_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate watch time per student, course and day from the viewing stream."""
    output = new_scratch_dir(spark, "daily-watch")
    activity.track_daily_viewing(
        *_read_viewings_and_students(spark, sf_dir), output
    ).awaitTermination()
    table = activity.daily_viewing_table(spark, output)
    return table.read().drop(table.partition, LAST_BATCH)


def queue_health_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily dropped-request counts and approximate latency percentiles from the request stream."""
    output = new_scratch_dir(spark, "queue")
    monitors.monitor_queue(
        stream_table(spark, sf_dir, "scoring_requests"), output
    ).awaitTermination()
    return monitors.read_current_queue_health(spark, output)


def qa_monitoring_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative quality metrics from the stream of answered questions."""
    output = new_scratch_dir(spark, "answer-quality")
    monitors.monitor_answers(
        stream_table(spark, sf_dir, "course_questions"), output
    ).awaitTermination()
    return monitors.read_current_answer_quality(spark, output)


def refresh_transcript_index_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the chunk index from the page stream and return a per-document summary."""
    index = ChunkIndex(
        spark, new_scratch_dir(spark, "index"), Chunking(byte_pair_tokenizer(spark))
    )
    indexing.refresh_index(
        stream_table(spark, sf_dir, "transcript_pages"), index
    ).awaitTermination()
    return indexing.summarize_index(index)


def _read_viewings_and_students(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, source_dir, "student_video_watched"), read_table(
        spark, source_dir, "student_info"
    )
