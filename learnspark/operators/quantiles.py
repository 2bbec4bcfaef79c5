"""Exact quantiles without a global sort or collecting a column into a single task.

Spark's `percentile` keeps every distinct value in a single buffer. Here a mergeable sketch brackets
each target rank, and each further scan narrows the bracket roughly 100x until the remaining values
are few enough to collect. Millions of rows take two scans, and trillions take five.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, count, expr

from learnspark.operators.bounded import create_local_df

GRID_STEPS = 1000
SKETCH_ACCURACY = 4 * GRID_STEPS
MAX_COLLECTED_VALUES = 20_000


class _Bracket(NamedTuple):
    """A closed interval containing a target value of one column, with an upper bound on the count strictly inside it."""

    column: int
    low: float
    high: float
    size: int


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, str],
    probabilities: Sequence[float],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> dict[str, list[float | None]]:
    """Compute the quantiles of each named SQL expression at `probabilities`, interpolating at position p * (n - 1).

    Nulls and NaNs are ignored; a column with no values returns None for every probability.
    """
    quantiles = {name: [None] * len(probabilities) for name in columns}
    if not columns:
        return quantiles
    values_sql = ", ".join(f"double({expression})" for expression in columns.values())
    values = (
        df.selectExpr(f"posexplode(array({values_sql})) as (column, value)")
        .filter("not isnan(value)")
        .dropna()
    )
    sketches = (
        values.groupBy("column")
        .agg(count("*").alias("size"), expr(_quantile_grid_sql("value")).alias("grid"))
        .collect()
    )

    positions = {
        row.column: [p * (row.size - 1) for p in probabilities] for row in sketches
    }
    ranks_by_bracket = defaultdict(set)
    for row in sketches:
        for position in positions[row.column]:
            for rank in (math.floor(position), math.ceil(position)):
                ranks_by_bracket[
                    _narrow_bracket(row.column, row.grid, row.size, rank)
                ].add(rank)
    rank_values = _select_by_rank(values, ranks_by_bracket, max_collected)

    for column_index, name in enumerate(columns):
        for i, position in enumerate(positions.get(column_index, ())):
            lower = rank_values[column_index, math.floor(position)]
            upper = rank_values[column_index, math.ceil(position)]
            quantiles[name][i] = lower + (upper - lower) * (position % 1)
    return quantiles


def _select_by_rank(
    values: DataFrame, ranks_by_bracket: dict[_Bracket, set[int]], max_collected: int
) -> dict[tuple[int, int], float]:
    """Return the value at each zero-based target rank, keyed by (column index, rank)."""
    rank_values = {}
    while ranks_by_bracket:
        brackets = list(ranks_by_bracket)
        unresolved = defaultdict(set)
        for row in _summarize_brackets(values, brackets, max_collected):
            bracket = brackets[row.bracket]
            for rank in ranks_by_bracket[bracket]:
                offset = rank - row.up_to_low
                if offset < 0:
                    rank_values[bracket.column, rank] = bracket.low
                elif offset >= row.size:
                    rank_values[bracket.column, rank] = bracket.high
                elif bracket.size <= max_collected:
                    rank_values[bracket.column, rank] = row.listing[offset]
                else:
                    unresolved[
                        _narrow_bracket(bracket.column, row.grid, row.size, offset)
                    ].add(rank)
        ranks_by_bracket = unresolved
    return rank_values


def _summarize_brackets(
    values: DataFrame, brackets: list[_Bracket], max_collected: int
) -> list[Row]:
    """For each bracket, count the values up to its lower bound and strictly inside it, and collect or sketch the latter."""
    brackets_df = create_local_df(
        values.sparkSession,
        [
            (i, b.column, b.low, b.high, b.size <= max_collected)
            for i, b in enumerate(brackets)
        ],
        "bracket int, column int, low double, high double, is_small boolean",
    )
    joined = values.join(broadcast(brackets_df), "column").withColumn(
        "inside", expr("if(value > low and value < high, value, null)")
    )
    summaries = joined.groupBy("bracket").agg(
        expr("count_if(value <= low) as up_to_low"),
        expr("count(inside) as size"),
        expr("sort_array(collect_list(if(is_small, inside, null))) as listing"),
        expr(_quantile_grid_sql("if(is_small, null, inside)")).alias("grid"),
    )
    return summaries.collect()


def _quantile_grid_sql(expression: str) -> str:
    probabilities = ", ".join(f"{step / GRID_STEPS}" for step in range(GRID_STEPS + 1))
    return f"percentile_approx({expression}, from_json('[{probabilities}]', 'array<double>'), {SKETCH_ACCURACY})"


def _narrow_bracket(
    column_index: int, grid: list[float], size: int, rank: int
) -> _Bracket:
    """Return the grid interval around `rank`, padded by one step and one row to allow for sketch error."""
    low_index = max((rank - 1) * GRID_STEPS // size - 1, 0)
    high_index = min((rank + 2) * GRID_STEPS // size + 2, GRID_STEPS)
    return _Bracket(
        column_index,
        grid[low_index],
        grid[high_index],
        (high_index - low_index + 1) * size // GRID_STEPS + 2,
    )
