"""Size-checked helpers for collecting and broadcasting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 100_000


class SizeLimitError(ValueError):
    """Raised when data that must fit in one process, such as a model or a report, exceeds its size limit."""


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect all rows to the driver, raising `SizeLimitError` rather than truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"Expected at most {limit:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most `limit` rows; otherwise return it as is for a shuffle join."""
    head = df.limit(limit + 1).toArrow()
    return (
        df
        if head.num_rows > limit
        else broadcast(df.sparkSession.createDataFrame(head, df.schema))
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame from tuples so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
