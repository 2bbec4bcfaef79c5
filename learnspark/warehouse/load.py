"""Load the full star schema, or selected fact tables and their dimensions, in dependency order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnspark.operators.bounded import union_all
from learnspark.session import materialize, run_concurrently
from learnspark.sources.tables import StudentTables
from learnspark.warehouse import dimensions, facts
from learnspark.warehouse.audit import count_violations
from learnspark.warehouse.schema import TABLES, Warehouse

FACT_SOURCES = {
    "fact_watch_events": "viewings",
    "fact_purchases": "purchases",
    "fact_certificates": "certificates",
}
FACT_MEASURES = {
    "fact_watch_events": "seconds_watched",
    "fact_purchases": "refund_count",
    "fact_certificates": "certificates_count",
}


class ConstraintViolation(RuntimeError):
    """Raised when warehouse data violates a table constraint."""


def load_star_schema(
    warehouse: Warehouse,
    tables: StudentTables,
    fact_names: Sequence[str] = tuple(FACT_SOURCES),
    plans: DataFrame | None = None,
    courses: DataFrame | None = None,
) -> None:
    """Load the given fact tables after the dimensions they reference. `plans` and `courses` supply attributes by id."""
    events = {name: getattr(tables, FACT_SOURCES[name]) for name in fact_names}
    if "fact_watch_events" in events:
        # Get both the course ids and the date range from a single scan of the largest table.
        date_bounds = F.min("date_watched").alias("first_watched"), F.max(
            "date_watched"
        ).alias("last_watched")
        events["fact_watch_events"] = materialize(
            tables.viewings.groupBy("course_id").agg(*date_bounds)
        )
    loaders = {
        "dim_date": lambda: dimensions.load_dates(
            warehouse, tables.students, *events.values()
        ),
        "dim_student": lambda: dimensions.load_students(warehouse, tables.students),
        "dim_plan": lambda: dimensions.load_plans(warehouse, tables.purchases, plans),
        "dim_course": lambda: dimensions.load_courses(
            warehouse, events["fact_watch_events"], courses
        ),
        "fact_watch_events": lambda: facts.load_viewings(warehouse, tables.viewings),
        "fact_purchases": lambda: facts.merge_purchases(warehouse, tables.purchases),
        "fact_certificates": lambda: facts.load_certificates(
            warehouse, tables.certificates
        ),
    }
    dimension_names = {
        dimension
        for name in fact_names
        for dimension in TABLES[name].points_to.values()
    }
    for table_names in (dimension_names, fact_names):
        run_concurrently(warehouse.spark, [loaders[name] for name in table_names])


def check_constraints(warehouse: Warehouse) -> None:
    """Raise `ConstraintViolation` if any primary key, unique, not-null or foreign key constraint is violated."""
    tables = {name: warehouse.table(name) for name in TABLES}
    counts_df = count_violations(
        tables, {name: spec.rules for name, spec in TABLES.items()}
    )
    failed_checks = counts_df.filter("violations > 0").collect()
    if failed_checks:
        raise ConstraintViolation(
            "; ".join(
                f"{row.table_name}({row.column_names}): {row.violations} break {row.rule}"
                for row in failed_checks
            )
        )


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and, for fact tables, the sum of the main measure."""
    return union_all(
        warehouse.table(name).selectExpr(
            f"'{name}' as table_name",
            "count(*) as row_count",
            (
                f"coalesce(sum({FACT_MEASURES[name]}), 0)"
                if name in FACT_MEASURES
                else "bigint(null)"
            )
            + " as measure_total",
        )
        for name in TABLES
    )
