from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from learnspark.operators.bounded import create_local_df
from learnspark.plans.backfill import rescore_log
from learnspark.plans.queries import answer_from_transcripts
from learnspark.sources.tables import (
    SCHEMAS,
    STUDENT_TABLE_NAMES,
    read_table,
    stream_student_tables,
    stream_table,
)
from learnspark.streaming import activity, indexing, monitors, queries, sql
from learnspark.transcripts.chunks import Chunking
from learnspark.transcripts.cleaning import WORD_FIXES
from learnspark.transcripts.index import ChunkIndex
from tests import plain_transcripts as plain
from tests.awkward import PAGES
from tests.support import (
    assert_matches_sql,
    assert_near_rank,
    assert_rows,
    frame,
    query_name,
    to_tuples,
)

NUM_BATCHES = 3


@pytest.fixture
def replay(tmp_path, output):
    """Replay tables as a stream in shuffled batches, stopping the query after each one.

    The second batch's checkpoint commit is deleted to simulate a crash just before the commit.
    """

    def run(source, table_names, start_query):
        input_dir = tmp_path / "inbox"
        for batch_id in range(NUM_BATCHES):
            for name in table_names:
                table = pq.read_table(f"{source}/{name}.parquet")
                row_indices = np.random.default_rng(0).permutation(table.num_rows)[
                    batch_id::NUM_BATCHES
                ]
                (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    table.take(row_indices),
                    input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
                )
            start_query(str(input_dir)).awaitTermination()
            if batch_id == 1:
                for commit in Path(output, "checkpoint", "commits").iterdir():
                    if commit.name.lstrip(".").startswith("1"):
                        commit.unlink()

    return run


def test_queue_health_has_exact_counts_and_approximate_percentiles(spark, source):
    requests = pd.read_parquet(f"{source}/scoring_requests.parquet").drop_duplicates(
        "request_id"
    )
    latencies = (requests.finished_at - requests.received_at) / pd.Timedelta(
        milliseconds=1
    )
    metrics_by_date = {
        row.request_date: row
        for row in queries.queue_health_stream(spark, source).collect()
    }
    for request_date, group in latencies.groupby(requests.received_at.dt.date):
        row = metrics_by_date.pop(request_date)
        assert row[1:5] == pytest.approx(
            (len(group), group.count(), group.isna().sum(), group.isna().mean())
        )
        assert_near_rank(row.latency_ms_p50, list(group.dropna()) or [0], 0.5)
        assert_near_rank(row.latency_ms_p95, list(group.dropna()) or [0], 0.95)
    assert not metrics_by_date


def test_streaming_index_stats_are_aggregated_per_document(spark, awkward):
    chunks, expected = plain.token_chunks(PAGES), []
    for doc_id in {page[0] for page in PAGES}:
        doc_chunks = [chunk for chunk in chunks if chunk[0] == doc_id]
        pages = {page[1] for page in PAGES if page[0] == doc_id}
        expected.append(
            (
                doc_id,
                len(pages),
                len({c[1] for c in doc_chunks}),
                len(doc_chunks),
                sum(c[6] for c in doc_chunks),
            )
        )
    assert_rows(queries.refresh_transcript_index_stream(spark, awkward), expected)


def test_funnel_handles_restarts_and_activity_before_registration(
    spark, awkward, output, replay
):
    def start_query(input_dir):
        return activity.track_funnel(stream_student_tables(spark, input_dir), output)

    replay(awkward, STUDENT_TABLE_NAMES, start_query)
    assert_matches_sql(
        activity.read_current_funnel(spark, output),
        awkward,
        sql.CONVERSION_FUNNEL_STREAM,
    )


@pytest.mark.parametrize(
    ("track", "table", "statement"),
    [
        (
            activity.track_retention,
            activity.retention_table,
            sql.COHORT_RETENTION_STREAM,
        ),
        (
            activity.track_daily_viewing,
            activity.daily_viewing_table,
            sql.DAILY_WATCH_FACT_STREAM,
        ),
    ],
    ids=query_name,
)
def test_watch_events_count_exactly_once_across_restarts(
    spark, small_sample, output, replay, track, table, statement
):
    students_df = read_table(spark, small_sample, "student_info")
    name = "student_video_watched"
    replay(
        small_sample,
        [name],
        lambda input_dir: track(
            stream_table(spark, input_dir, name), students_df, output
        ),
    )
    target = table(spark, output)
    assert_matches_sql(
        target.read().drop(target.partition, "last_batch"), small_sample, statement
    )


def test_answer_quality_is_correct_across_restarts(spark, awkward, output, replay):
    name = "course_questions"
    replay(
        awkward,
        [name],
        lambda input_dir: monitors.monitor_answers(
            stream_table(spark, input_dir, name), output
        ),
    )
    assert_matches_sql(
        monitors.read_current_answer_quality(spark, output),
        awkward,
        sql.QA_MONITORING_STREAM,
    )


def test_streaming_index_matches_reference_chunks_after_replay(
    spark, awkward, output, replay
):
    index = ChunkIndex(spark, output, Chunking(fixes=WORD_FIXES), shards=2)
    name = "transcript_pages"
    replay(
        awkward,
        [name],
        lambda input_dir: indexing.refresh_index(
            stream_table(spark, input_dir, name), index
        ),
    )
    assert_rows(index.chunks().drop("embedding"), plain.word_chunks(PAGES))


def append_and_read_stream(spark, input_dir, name, rows):
    """Append rows to a table and return the table as a streaming DataFrame."""
    create_local_df(spark, rows, SCHEMAS[name]).write.mode("append").parquet(
        f"{input_dir}/{name}.parquet"
    )
    return stream_table(spark, str(input_dir), name)


def test_queue_counts_are_correct_across_restarts(spark, awkward, output, replay):
    name = "scoring_requests"
    columns = ("request_date", "produced", "consumed", "dropped")
    replay(
        awkward,
        [name],
        lambda input_dir: monitors.monitor_queue(
            stream_table(spark, input_dir, name), output
        ),
    )
    expected = queries.queue_health_stream(spark, awkward).select(*columns).collect()
    assert_rows(
        monitors.read_current_queue_health(spark, output).select(*columns), expected
    )


def test_single_late_watch_event_does_not_rewrite_data_files(spark, tmp_path, output):
    students_df = create_local_df(spark, [(1, None)], SCHEMAS["student_info"])

    def ingest_and_list_files(events):
        stream_df = append_and_read_stream(
            spark, tmp_path, "student_video_watched", events
        )
        activity.track_daily_viewing(stream_df, students_df, output).awaitTermination()
        return set(Path(output, "fact_daily_watch").rglob("*.parquet"))

    events = [
        (1, course_id, date(2024, month, 1), 10)
        for course_id in range(9)
        for month in (1, 2, 3)
    ]
    assert (
        ingest_and_list_files(events)
        == ingest_and_list_files(events[:1])
        == ingest_and_list_files(events[:1])
    )
    result_pdf = frame(activity.daily_viewing_table(spark, output).read())
    assert sorted(result_pdf.seconds_watched) == [10] * 26 + [30]
