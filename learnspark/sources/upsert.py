"""Single-writer upserts into plain partitioned Parquet tables.

Only affected partitions are rewritten. Their new contents are fully staged before any partition is
overwritten, so an interrupted run loses no data: the next run recovers from the staging directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from learnspark.operators.bounded import collect_bounded, create_local_df, union_all
from learnspark.session import materialize
from learnspark.sources import storage


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by a single non-null integer column."""

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def is_empty(self) -> bool:
        return not any(
            name.startswith(f"{self.partition}=")
            for name in storage.children(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        if self.is_empty():
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], outdated: DataFrame | None = None
    ) -> None:
        """Replace all existing rows that match `updates` on `keys`, and insert rows with new keys.

        `outdated` holds the keys and partitions of additional rows to delete: those that have no
        replacement, or whose replacement is in a different partition.
        """
        self.recover()
        updates = updates.to(StructType.fromDDL(self.schema))
        if self.is_empty():
            self._overwrite_partitions(updates.hint("rebalance", self.partition))
            return
        updates, existing = materialize(updates), self.read()
        affected = union_all(
            df.select(*keys, self.partition)
            for df in (updates, outdated)
            if df is not None
        )
        changed_keys = affected.select(*keys).distinct()
        partitions = self.partitions_of(affected)
        if not partitions:
            return
        unchanged = existing.filter(col(self.partition).isin(partitions)).join(
            changed_keys, list(keys), "left_anti"
        )
        with storage.staging_folder(self.spark, f"{self.path}/_staged") as staging_dir:
            merged = unchanged.unionByName(updates).hint("rebalance", self.partition)
            merged.write.partitionBy(self.partition).parquet(f"{staging_dir}/rows")
            storage.write_json(self.spark, f"{staging_dir}/ready.json", partitions)
            self._apply(staging_dir)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in `df`."""
        return [
            value
            for (value,) in collect_bounded(
                df.select(self.partition).distinct(), "table partitions"
            )
        ]

    def recover(self) -> None:
        """Complete any upsert that was interrupted after its data was fully staged."""
        for name in storage.children(self.spark, f"{self.path}/_staged"):
            staging_dir = f"{self.path}/_staged/{name}"
            markers = storage.children(self.spark, staging_dir)
            if "ready.json" in markers and "applied" not in markers:
                self._apply(staging_dir)

    def _apply(self, staging_dir: str) -> None:
        self._overwrite_partitions(
            self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")
        )
        staged_partitions = storage.children(self.spark, f"{staging_dir}/rows")
        for value in storage.read_json(self.spark, f"{staging_dir}/ready.json"):
            if f"{self.partition}={value}" not in staged_partitions:
                empty_df = create_local_df(self.spark, [], self.schema).drop(
                    self.partition
                )
                empty_df.write.mode("overwrite").parquet(
                    f"{self.path}/{self.partition}={value}"
                )
        storage.write_text(self.spark, f"{staging_dir}/applied", "")

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).parquet(self.path)
