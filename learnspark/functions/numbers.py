"""Numeric helpers for consistent handling of missing values, division by zero and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from learnspark.functions.columns import quoted


def double_literal(value: float | None) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def is_number_sql(expr: str) -> str:
    """Build a SQL predicate that matches decimal number strings. A cast alone would also accept `3d` or `NaN`."""
    return rf"{expr} rlike r'^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z'"


def number_sql(col_name: str) -> str:
    """Build SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(col_name)}), null)"


def number(col_name: str) -> Column:
    """Cast a column to double and replace NaN with null."""
    return F.expr(number_sql(col_name))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, casting them to double."""
    return df.withColumns(
        {
            name: number(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def stddev_sql(value: str, kind: str = "pop") -> str:
    """Build SQL for the `pop` or `samp` standard deviation.

    Constant input is forced to exactly 0, since merging partial aggregates can introduce floating-point error.
    """
    return f"stddev_{kind}({value}) * int(min({value}) < max({value}))"


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 where the result is undefined."""
    return F.expr(f"coalesce(try_divide(double({numerator}), {denominator}), 0d)")


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Divide an integer by a count, rounding half away from zero. Return null if the count is 0.

    The last digit is computed with integer division, so floating-point error cannot round an
    exact tie in the wrong direction.
    """
    scale = 10**decimals
    num = f"cast({numerator} as decimal(30))"
    denom = f"cast({denominator} as decimal(30))"
    return F.expr(
        f"sign({num}) * ((abs({num}) * {2 * scale} + {denom}) div nullif({denom} * 2, 0)) / {scale} + 0d"
    )


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a pseudo-random bigint that, unlike `rand`, is independent of row order, file layout and task retries."""
    return xxhash64(lit(seed), *columns)


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Map `seeded_hash` uniformly onto the open interval (0, 1)."""
    return (shiftrightunsigned(seeded_hash(seed, *columns), 12) + 0.5) / float(2**52)
