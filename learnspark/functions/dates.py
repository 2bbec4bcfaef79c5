"""Date expressions, including the integer keys for facts and cohorts. Null dates return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def date_key(date_expr: str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def month_index(date_expr: str) -> Column:
    """Return the number of calendar months since year 0, so months can be subtracted as integers."""
    return expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def month_label(index_expr: str) -> Column:
    """Format a `month_index` as YYYY-MM-01."""
    return expr(
        f"format_string('%04d-%02d-01', {index_expr} div 12, {index_expr} % 12 + 1)"
    )


def milliseconds_between(start: str, end: str) -> Column:
    """Return signed milliseconds from `start` to `end`, with microsecond precision, in any session time zone."""
    return expr(f"double(cast({end} - {start} as decimal(24, 6)) * 1000)")
