"""Key and not-null constraint checks. Parquet does not enforce constraints, so violations are counted by query."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, inline, isnull

from learnspark.operators.bounded import union_all


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for one table. `foreign_keys` maps an integer column to the table and column it references."""

    not_null: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)


_STUDENT_FOREIGN_KEY = {"student_id": ("student_info", "student_id")}

# Constraints the operational tables must satisfy to be loaded into the warehouse unchanged.
SOURCE_CONSTRAINTS = {
    "student_info": TableConstraints(["student_id"], [["student_id"]]),
    "student_video_watched": TableConstraints(
        ["student_id", "course_id", "date_watched", "seconds_watched"],
        [["student_id", "course_id", "date_watched"]],
        _STUDENT_FOREIGN_KEY,
    ),
    "student_purchases": TableConstraints(
        ["purchase_id", "student_id"], [["purchase_id"]], _STUDENT_FOREIGN_KEY
    ),
    "student_certificates": TableConstraints(
        ["certificate_id", "student_id"], [["certificate_id"]], _STUDENT_FOREIGN_KEY
    ),
}


def count_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return one `table_name, rule, column_names, violations` row per constraint, even if it has no violations."""
    return union_all(
        counts_df.selectExpr(f"'{table_name}' as table_name", "*")
        for table_name, table_constraints in constraints.items()
        for counts_df in _count_table_violations(
            tables[table_name], table_constraints, tables
        )
    )


def _count_table_violations(
    df: DataFrame, constraints: TableConstraints, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    if constraints.not_null or constraints.foreign_keys:
        yield _count_null_and_fk_violations(df, constraints, tables)
    for columns in constraints.unique:
        violations_df = _count_rows_per_value(df, columns).selectExpr(
            "coalesce(sum(copies - 1), 0) as violations"
        )
        yield violations_df.selectExpr(
            "'unique' as rule", f"'{','.join(columns)}' as column_names", "violations"
        )


def _count_null_and_fk_violations(
    df: DataFrame, constraints: TableConstraints, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count not-null and foreign key violations in a single scan, using row and null counts per key value."""
    stack_args = [
        f"{fk_index}, bigint({column})"
        for fk_index, column in enumerate(constraints.foreign_keys or ["null"])
    ]
    stacked_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) as (_key, _value)",
        *constraints.not_null,
    )
    null_counts = (
        count_if(isnull(column)).alias(column) for column in constraints.not_null
    )
    counts_df = stacked_df.groupBy("_key", "_value").agg(
        count("_value").alias("_rows"), *null_counts
    )
    parent_key_dfs = [
        tables[parent_table].selectExpr(
            f"{fk_index} as _key", f"bigint({column}) as _value", "true as _known"
        )
        for fk_index, (parent_table, column) in enumerate(
            constraints.foreign_keys.values()
        )
    ]
    if parent_key_dfs:
        counts_df = counts_df.join(
            union_all(parent_key_dfs).distinct(), ["_key", "_value"], "left"
        )
    checks = [
        ("not_null", column, f"if(_key = 0, {column}, 0)")
        for column in constraints.not_null
    ]
    checks += [
        ("foreign_key", column, f"if(_key = {fk_index} and _known is null, _rows, 0)")
        for fk_index, column in enumerate(constraints.foreign_keys)
    ]
    totals_sql = ", ".join(
        f"('{rule}' as rule, '{column}' as column_names, coalesce(sum({count_expr}), 0) as violations)"
        for rule, column, count_expr in checks
    )
    return counts_df.selectExpr(f"array({totals_sql}) as totals").select(
        inline("totals")
    )


def _count_rows_per_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null_df = df.filter(" and ".join(f"{column} is not null" for column in columns))
    return non_null_df.groupBy(*columns).agg(expr("count(*) as copies"))
