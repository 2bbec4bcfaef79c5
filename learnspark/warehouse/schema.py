"""Star schema table definitions and constraints, and the database that stores the tables."""

from __future__ import annotations

import hashlib
import secrets
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from learnspark.functions.columns import quoted
from learnspark.sources import storage
from learnspark.sources.journal import JournaledTable
from learnspark.sources.upsert import PartitionedTable
from learnspark.warehouse.audit import TableConstraints

MONTH_COLUMN = "month_key"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key; facts are partitioned by the month of `dated_by`."""

    columns: str
    natural_key: str | None = None
    nullable: tuple[str, ...] = ()
    points_to: dict[str, str] = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def names(self) -> list[str]:
        return [column.split()[0] for column in self.columns.split(", ")]

    @property
    def primary_key(self) -> str:
        return self.names[0]

    @property
    def stored_columns(self) -> str:
        return f"{self.columns}, {MONTH_COLUMN} int" if self.dated_by else self.columns

    @property
    def rules(self) -> TableConstraints:
        return TableConstraints(
            not_null=[name for name in self.names if name not in self.nullable],
            unique=[[key] for key in (self.primary_key, self.natural_key) if key],
            foreign_keys={
                column: (table, TABLES[table].primary_key)
                for column, table in self.points_to.items()
            },
        )


TABLES = {
    "dim_date": TableSpec(
        "date_key int, full_date date, day_of_month tinyint, month_number tinyint, month_name string, "
        "quarter_number tinyint, year_number smallint, week_of_year tinyint, is_weekend boolean",
        natural_key="full_date",
    ),
    "dim_student": TableSpec(
        "student_key bigint, student_id bigint, registration_date_key int, registration_date date, load_no int",
        natural_key="student_id",
        nullable=("registration_date_key", "registration_date"),
        points_to={"registration_date_key": "dim_date"},
    ),
    "dim_plan": TableSpec(
        "plan_key int, plan_id bigint, plan_name string, billing_period string, price_usd decimal(10,2)",
        natural_key="plan_id",
        nullable=("plan_name", "billing_period", "price_usd"),
    ),
    "dim_course": TableSpec(
        "course_key int, course_id bigint, course_name string, course_track string",
        natural_key="course_id",
        nullable=("course_name", "course_track"),
    ),
    "fact_watch_events": TableSpec(
        "watch_event_key bigint, student_key bigint, course_key int, watch_date_key int, seconds_watched int, "
        "watch_events_count int",
        points_to={
            "student_key": "dim_student",
            "course_key": "dim_course",
            "watch_date_key": "dim_date",
        },
        dated_by="watch_date_key",
    ),
    "fact_purchases": TableSpec(
        "purchase_key bigint, purchase_id bigint, student_key bigint, plan_key int, purchase_date_key int, "
        "refund_date_key int, is_refunded boolean, purchase_count int, refund_count int",
        natural_key="purchase_id",
        nullable=("plan_key", "purchase_date_key", "refund_date_key"),
        points_to={
            "student_key": "dim_student",
            "plan_key": "dim_plan",
            "purchase_date_key": "dim_date",
            "refund_date_key": "dim_date",
        },
        dated_by="purchase_date_key",
    ),
    "fact_certificates": TableSpec(
        "certificate_fact_key bigint, certificate_id bigint, student_key bigint, issue_date_key int, "
        "certificates_count int",
        natural_key="certificate_id",
        nullable=("issue_date_key",),
        points_to={"student_key": "dim_student", "issue_date_key": "dim_date"},
        dated_by="issue_date_key",
    ),
}


def with_month(df: DataFrame, date_key_column: str) -> DataFrame:
    """Add the YYYYMM partition column; rows with a null date key go to partition 0."""
    return df.withColumn(
        MONTH_COLUMN, expr(f"int(coalesce({date_key_column} div 100, 0))")
    )


class Warehouse:
    """A star schema stored as Parquet directories under one location and registered in a catalog database.

    The files are the source of truth: a new session discovers existing tables by their location.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.database = (
            database
            or f"learning_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self._registered: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {_sql_string_literal(self.location)}"
        )
        if unquote(
            spark.catalog.getDatabase(quoted(self.database)).locationUri
        ) != unquote(self.location):
            raise ValueError(
                f"The database {self.database!r} already exists at another location"
            )

    def table(self, table_name: str) -> DataFrame:
        """Return a table's current rows, creating the table if it does not exist."""
        return self._journaled(table_name).laid_over(
            self.spark.table(self._register(table_name))
        )

    def append(self, table_name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Missing optional columns are filled with null."""
        spec = TABLES[table_name]
        writer = df.to(StructType.fromDDL(spec.stored_columns)).write.partitionBy(
            [MONTH_COLUMN] if spec.dated_by else []
        )
        # With the default attempt id, this job would also commit pending files left by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.mode("append").parquet(f"{self.location}/{table_name}")
        self._refresh(table_name)

    def upsert(self, table_name: str, df: DataFrame) -> None:
        """Upsert fact rows by natural key. Small changes are visible to SQL readers only after `compact`."""
        natural_key = TABLES[table_name].natural_key
        self._journaled(table_name).upsert(
            df,
            outdated=self.table(table_name).join(
                df.select(natural_key), natural_key, "left_semi"
            ),
        )
        self._refresh(table_name)

    def compact(self, table_name: str) -> None:
        """Merge the upsert journal into the affected month partitions."""
        self._journaled(table_name).compact()
        self._refresh(table_name)

    def recover(self, table_name: str) -> None:
        """Complete an interrupted upsert, and register month partitions committed by an interrupted load."""
        self._files(table_name).recover()
        self._refresh(table_name)

    def _refresh(self, table_name: str) -> None:
        identifier = self._register(table_name)
        if not self._files(table_name).is_empty():
            self.spark.catalog.recoverPartitions(identifier)
        self.spark.catalog.refreshTable(identifier)

    def _files(self, table_name: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.location}/{table_name}",
            TABLES[table_name].stored_columns,
            MONTH_COLUMN,
        )

    def _journaled(self, table_name: str) -> JournaledTable:
        return JournaledTable(self._files(table_name), [TABLES[table_name].natural_key])

    def _register(self, table_name: str) -> str:
        spec = TABLES[table_name]
        identifier = f"{quoted(self.database)}.{table_name}"
        if table_name not in self._registered:
            partition_clause = (
                f"PARTITIONED BY ({MONTH_COLUMN})" if spec.dated_by else ""
            )
            storage.make_folder(self.spark, f"{self.location}/{table_name}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {identifier} ({spec.stored_columns}) USING parquet {partition_clause} "
                f"LOCATION {_sql_string_literal(f'{self.location}/{table_name}')}"
            )
            self._registered.add(table_name)
            self._refresh(table_name)
        return identifier


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
