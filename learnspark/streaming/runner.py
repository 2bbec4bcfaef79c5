"""Shared streaming utilities for starting queries, deduplicating rows and appending to logs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from learnspark.session import get_task_count
from learnspark.sources import storage
from learnspark.sources.formats import safe_overwrite_writer

# Late data is always accepted, so state must not be expired by a watermark; RocksDB keeps it off-heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOCAL_DEDUP_BYTES = 32 * 2**20


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every `interval` (e.g. '1 minute'); if unset, process available data and stop.

    The checkpoint is stored under `output`, alongside the results its batch IDs refer to. The last
    micro-batch may be replayed after a restart, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_state_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate narrow rows by `keys` over the lifetime of the stream.

    Streaming `dropDuplicates` has no map-side step, so rows are first deduplicated locally.
    Otherwise every row of a hot key would be shuffled to the same task. For wide rows duplicated only by
    redelivery, the Python overhead outweighs the benefit; use `dropDuplicates` directly.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            indexed_keys = table.select(keys).append_column(
                "row", [np.arange(table.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield from table.take(first_indices["row_min"]).to_batches()

    return stream.mapInArrow(
        deduplicate_locally, stream.schema.toNullable()
    ).dropDuplicates(list(keys))


def append_to_log(df: DataFrame, log_dir: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own log partition as JSON Lines and return the logged records.

    A committed batch is immutable, even if it is replayed against a different model.
    """
    spark = df.sparkSession
    batch_dir = f"{log_dir}/batch={batch_id}"
    commit_marker = f"{log_dir}/_logged/{batch_id}"
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    if not storage.exists(spark, commit_marker):
        safe_overwrite_writer(df, batch_dir).options(
            ignoreNullFields=False, timeZone="UTC"
        ).json(batch_dir)
        storage.write_text(spark, commit_marker, query_id)
    elif storage.read_text(spark, commit_marker) != query_id:
        raise FileExistsError(
            f"The log {log_dir!r} belongs to a stream with another checkpoint"
        )
    return spark.read.schema(df.schema).option("mode", "FAILFAST").json(batch_dir)


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """Read all records written by `append_to_log`."""
    storage.make_folder(spark, log_dir)
    return (
        spark.read.schema(schema).option("mode", "FAILFAST").json(log_dir).drop("batch")
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        buffer_bytes = buffer_bytes + batch.nbytes
        if buffer_bytes >= LOCAL_DEDUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a query copies the session config when it starts."""
    defaults = STATE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_task_count(spark))
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
