"""A keyed, single-writer, merge-on-read Parquet table whose upsert cost scales with the size of the change.

An upsert appends its rows and keys to a journal, which readers merge with the base table. The journal is compacted
into the base table once it reaches a set fraction of the table's size, amortizing each rewrite over many changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnspark.operators.bounded import union_all
from learnspark.sources import storage
from learnspark.sources.formats import write_table
from learnspark.sources.upsert import PartitionedTable

COMPACTION_RATIO = 0.25
MAX_JOURNAL_ENTRIES = 256


@dataclass(frozen=True)
class JournaledTable:
    """A base table with a journal of upserts. Rows with the same `keys` are replaced together."""

    base: PartitionedTable
    keys: Sequence[str]

    @property
    def partition(self) -> str:
        return self.base.partition

    def is_empty(self) -> bool:
        return self.base.is_empty()

    def partitions_of(self, df: DataFrame) -> list[int]:
        return self.base.partitions_of(df)

    def recover(self) -> None:
        """Complete an interrupted compaction."""
        self.base.recover()

    def read(self) -> DataFrame:
        return self.laid_over(self.base.read())

    def laid_over(self, base_df: DataFrame) -> DataFrame:
        """Apply pending journal changes to `base_df`, regardless of how the base table was read."""
        if not self._entries():
            return base_df
        latest_entries, pending_rows = self._pending()
        return pending_rows.unionByName(
            base_df.join(latest_entries, list(self.keys), "left_anti")
        )

    def upsert(self, changes: DataFrame, outdated: DataFrame | None = None) -> None:
        """Replace existing rows whose keys appear in `changes` or `outdated` with the rows in `changes`.

        `outdated` holds the keys and partitions of rows that are deleted or moved to another partition.
        """
        self.recover()
        if self.is_empty():
            self.base.upsert(changes, self.keys)
            return
        entry_sizes = self._entries()
        key_columns = [*self.keys, self.partition]
        entry_rows = write_table(
            changes.to(StructType.fromDDL(self.base.schema)),
            self._folder("rows", len(entry_sizes)),
        )
        affected_keys = union_all(
            df.select(key_columns) for df in (entry_rows, outdated) if df is not None
        )
        entry_keys = write_table(
            affected_keys.distinct(), self._folder("keys", len(entry_sizes))
        )
        # An entry is committed once its size is saved to the manifest; files of an uncommitted entry are overwritten.
        entry_sizes.append(max(entry_rows.count(), entry_keys.count()))
        self._save(entry_sizes)
        if (
            len(entry_sizes) >= MAX_JOURNAL_ENTRIES
            or sum(entry_sizes) >= COMPACTION_RATIO * self.base.read().count()
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the journal into the base table, bringing its Parquet files up to date. This is idempotent."""
        if self._entries():
            self.base.upsert(
                self._pending()[1],
                self.keys,
                outdated=self._read("keys", [*self.keys, self.partition]),
            )
            self._save([])

    def _pending(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest journal `entry` for each key, and that entry's rows for the key."""
        latest_entries = (
            self._read("keys", self.keys)
            .groupBy(*self.keys)
            .agg(F.max("entry").alias("entry"))
        )
        columns = StructType.fromDDL(self.base.schema).names
        return latest_entries, self._read("rows", columns).join(
            latest_entries, [*self.keys, "entry"]
        ).select(columns)

    def _read(self, subdir: str, columns: Sequence[str]) -> DataFrame:
        schema = StructType(
            [
                field
                for field in StructType.fromDDL(self.base.schema)
                if field.name in columns
            ]
        )
        reader = self.base.spark.read.schema(schema.add("entry", "integer"))
        paths = (
            self._folder(subdir, entry_id) for entry_id in range(len(self._entries()))
        )
        return reader.option("basePath", f"{self._journal}/{subdir}").parquet(*paths)

    @property
    def _journal(self) -> str:
        return f"{self.base.path}_journal"

    def _folder(self, subdir: str, entry_id: int) -> str:
        return f"{self._journal}/{subdir}/entry={entry_id}"

    def _entries(self) -> list[int]:
        spark = self.base.spark
        path = f"{self._journal}/entries.json"
        return storage.read_json(spark, path) if storage.exists(spark, path) else []

    def _save(self, entry_sizes: list[int]) -> None:
        storage.write_json(
            self.base.spark, f"{self._journal}/entries.json", entry_sizes
        )
