"""Incremental KPI and fact table updates from student activity streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from learnspark.kpi import metrics
from learnspark.operators.joins import skew_aware_join
from learnspark.sources.formats import publish_json, read_published_json
from learnspark.sources.journal import JournaledTable
from learnspark.sources.tables import StudentTables
from learnspark.sources.upsert import PartitionedTable
from learnspark.streaming.runner import deduplicate_stream, start
from learnspark.streaming.totals import LAST_BATCH, GrandTotals, merge_batch_totals
from learnspark.warehouse.facts import filter_valid_viewings
from learnspark.warehouse.schema import MONTH_COLUMN, with_month

DAILY_GRAIN = ("student_id", "course_id", "watch_date_key")


def track_funnel(
    streams: StudentTables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the conversion funnel after every micro-batch.

    A stream-stream join buffers activity until the matching registration arrives, so each student is
    counted once per stage regardless of arrival order.
    """
    schema = ", ".join(f"{stage} bigint" for stage in metrics.FUNNEL_STAGES)
    totals = GrandTotals(streams.students.sparkSession, f"{output}/totals.json", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            f"count_if(stage_order = {order}) as {stage}"
            for order, stage in enumerate(metrics.FUNNEL_STAGES, 1)
        )
        totals.add(batch_df.selectExpr(*counts), batch_id)
        publish_json(
            metrics.unpivot_funnel_counts(totals.read()), f"{output}/funnel.json"
        )

    stage_events = deduplicate_stream(
        metrics.stage_events(streams), ["student_id", "stage_order"]
    )
    registered_ids = streams.students.select("student_id").dropDuplicates()
    return start(
        stage_events.join(registered_ids, "student_id"),
        process_batch,
        output,
        interval=interval,
    )


def read_current_funnel(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest funnel published by `track_funnel`."""
    schema = (
        "stage string, stage_order int, users bigint, conversion_from_registered double"
    )
    return read_published_json(spark, f"{output}/funnel.json", schema)


def track_retention(
    viewings: DataFrame, students: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the cohort retention rows changed by each micro-batch of viewings.

    `students` is a static DataFrame: a viewing is counted only if its student exists when it arrives.
    """
    table = retention_table(students.sparkSession, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        rates = metrics.compute_retention_rates(batch_df, students).withColumn(
            "cohort_year", expr("int(left(cohort_month, 4))")
        )
        table.upsert(rates, ["cohort_month", "month_number"])

    active_months = deduplicate_stream(
        metrics.viewing_months(viewings), ["student_id", "month"]
    )
    return start(
        metrics.count_retained_students(active_months, students),
        process_batch,
        output,
        "update",
        interval,
    )


def retention_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table maintained by `track_retention`."""
    schema = (
        "cohort_month string, month_number int, retained_users bigint, cohort_users bigint, retention_rate double, "
        "cohort_year int"
    )
    return PartitionedTable(spark, f"{output}/cohort_retention", schema, "cohort_year")


def track_daily_viewing(
    viewings: DataFrame, students: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert viewing totals per student, course and day for known `students`, including all late-arriving data."""
    table = daily_viewing_table(students.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = batch_df.groupBy(*DAILY_GRAIN).agg(
            F.sum("seconds_watched").alias("seconds_watched"),
            count("*").alias("watch_events_count"),
        )
        matched_totals = skew_aware_join(
            daily_totals, students.select("student_id"), "student_id", "left_semi"
        )
        table.upsert(
            merge_batch_totals(
                table,
                with_month(matched_totals, "watch_date_key"),
                DAILY_GRAIN,
                batch_id,
            )
        )

    return start(
        filter_valid_viewings(viewings), process_batch, output, interval=interval
    )


def daily_viewing_table(spark: SparkSession, output: str) -> JournaledTable:
    """Return the fact table maintained by `track_daily_viewing`."""
    schema = (
        "student_id bigint, course_id bigint, watch_date_key int, seconds_watched bigint, watch_events_count bigint, "
        f"{LAST_BATCH} bigint, {MONTH_COLUMN} int"
    )
    return JournaledTable(
        PartitionedTable(spark, f"{output}/fact_daily_watch", schema, MONTH_COLUMN),
        DAILY_GRAIN,
    )
