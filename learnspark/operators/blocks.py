"""Blocked cogroup that bounds the number of rows a task receives from either side."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from learnspark.operators.bounded import broadcast_if_small
from learnspark.session import materialize, get_task_count

# Each task sorts its entire partition, so the task count scales with the row count.
ROWS_PER_TASK = 250_000


class BlockJoinSide(NamedTuple):
    """One side of a block join: its DataFrame, a column that identifies rows within a group, and the block size."""

    rows: DataFrame
    identity: str
    block_rows: int


def apply_to_block_pairs(
    left: BlockJoinSide,
    right: BlockJoinSide,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to cogrouped blocks, covering each left/right row pair with matching keys exactly once.

    A group that fits in one block takes a single call. Larger groups are hash-partitioned into blocks on
    both sides, and `func` is called once per pair of blocks.
    """
    tagged_keys = left.rows.selectExpr(*keys, "true as is_left").unionByName(
        right.rows.selectExpr(*keys, "false as is_left")
    )
    group_sizes = tagged_keys.groupBy(*keys).agg(
        expr("count_if(is_left) as lefts"), expr("count_if(not is_left) as rights")
    )
    block_counts = materialize(
        group_sizes.selectExpr(
            "*",
            f"int(ceil(lefts / {left.block_rows})) as left_blocks",
            f"int(ceil(rights / {right.block_rows})) as right_blocks",
        )
    )
    shuffle_row_count = (
        block_counts.selectExpr(
            "sum(lefts * right_blocks + rights * left_blocks)"
        ).first()[0]
        or 0
    )
    num_partitions = max(
        get_task_count(tagged_keys.sparkSession),
        math.ceil(shuffle_row_count / ROWS_PER_TASK),
    )
    oversized_groups = broadcast_if_small(
        block_counts.where("left_blocks > 1 or right_blocks > 1")
    )
    block_keys = [*keys, "left_block", "right_block"]
    arrow_schema = to_arrow_schema(schema)

    def partition_into_blocks(
        side: BlockJoinSide, side_name: str, other_name: str
    ) -> DataFrame:
        with_block_counts = side.rows.join(oversized_groups, list(keys), "left").where(
            f"{other_name}_blocks is distinct from 0"
        )
        blocks = with_block_counts.selectExpr(
            *(f"{column} as {column}" for column in side.rows.columns),
            f"pmod(hash({side.identity}), coalesce({side_name}_blocks, 1)) as {side_name}_block",
            f"explode(sequence(0, coalesce({other_name}_blocks, 1) - 1)) as {other_name}_block",
        )
        return blocks.repartition(num_partitions, *block_keys)

    def process_block_pair(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not left_block.num_rows or not right_block.num_rows:
            return arrow_schema.empty_table()
        return func(left_block, right_block).cast(arrow_schema)

    cogrouped = (
        partition_into_blocks(left, "left", "right")
        .groupBy(*block_keys)
        .cogroup(partition_into_blocks(right, "right", "left").groupBy(*block_keys))
    )
    return cogrouped.applyInArrow(process_block_pair, schema)
