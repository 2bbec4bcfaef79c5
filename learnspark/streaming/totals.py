"""Persisted running totals that track the last batch ID to apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from learnspark.operators.bounded import create_local_df
from learnspark.session import materialize
from learnspark.sources import storage
from learnspark.sources.journal import JournaledTable
from learnspark.sources.upsert import PartitionedTable

LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class GrandTotals:
    """A single row of running totals stored in a JSON file. All totals are 0 before the first batch."""

    spark: SparkSession
    path: str
    schema: str

    def add(self, batch_totals: DataFrame, batch_id: int) -> None:
        """Add a single-row global aggregate to the totals, unless the batch was already applied."""
        (batch_row,), stored = batch_totals.collect(), self._stored()
        if stored.get(LAST_BATCH, -1) < batch_id:
            totals = {
                name: stored.get(name, 0) + (value or 0)
                for name, value in batch_row.asDict().items()
            }
            storage.write_json(self.spark, self.path, totals | {LAST_BATCH: batch_id})

    def read(self) -> DataFrame:
        stored = self._stored()
        columns = StructType.fromDDL(self.schema).names
        return create_local_df(
            self.spark, [[stored.get(name, 0) for name in columns]], self.schema
        )

    def _stored(self) -> dict:
        return (
            storage.read_json(self.spark, self.path)
            if storage.exists(self.spark, self.path)
            else {}
        )


def merge_batch_totals(
    table: PartitionedTable | JournaledTable,
    deltas: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Add a batch's per-key `deltas` to stored totals and return the rows to upsert. `table` is the only state."""
    table.recover()
    batch_id_col = lit(batch_id).cast("bigint")
    if table.is_empty():
        return deltas.withColumn(LAST_BATCH, batch_id_col)
    deltas = materialize(deltas)
    measures = [name for name in deltas.columns if name not in (*keys, table.partition)]
    existing = table.read().filter(
        col(table.partition).isin(table.partitions_of(deltas))
    )
    joined = deltas.join(
        existing.select(*keys, struct(*measures, LAST_BATCH).alias("stored")),
        list(keys),
        "left",
    )
    totals = {name: expr(f"{name} + coalesce(stored.{name}, 0)") for name in measures}
    unapplied = joined.filter(f"stored is null or stored.{LAST_BATCH} < {batch_id}")
    return unapplied.withColumns(totals | {LAST_BATCH: batch_id_col}).drop("stored")
