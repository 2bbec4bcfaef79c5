"""Helpers for quoting column names and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so the optimizer cannot inline it into each filter that references it."""
    return explode(array(expr))
