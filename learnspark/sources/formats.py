"""Readers and writers for CSV with headers (preserving text verbatim), Parquet and small JSON reports."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    struct,
    to_json,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType, StructType

from learnspark.functions.columns import quoted
from learnspark.functions.numbers import is_number_sql, nan_as_null
from learnspark.operators.bounded import collect_bounded
from learnspark.session import materialize
from learnspark.sources import storage

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RESULT_FILE_PATTERN = re.compile(r"\.?(part-\d+-.*|_SUCCESS|_temporary)(\.crc)?")


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if `path` is a file or contains anything other than Spark output."""
    spark = df.sparkSession
    if storage.is_file(spark, path) or not all(
        map(_RESULT_FILE_PATTERN.fullmatch, storage.children(spark, path))
    ):
        raise FileExistsError(
            f"{path!r} holds files that are not a job's result; choose another output location"
        )
    return df.write.mode("overwrite")


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with headers, overwriting previous output, and return a DataFrame that reads them back.

    Nulls, NaNs and empty strings all become empty fields. Each file was written by a single task, so it is safe
    to read back without splitting.
    """
    safe_overwrite_writer(nan_as_null(df), path).options(
        **CSV_OPTIONS, emptyValue=""
    ).csv(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and return a DataFrame that reads it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema_ddl: str | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read CSV with a header, using the empty field as the null marker so the country code `NA` is preserved.

    Columns in `schema_ddl` are matched by name and cast to their declared types. The rest remain strings
    unless `infer_types` is set and all their values are numeric. All files must have the same header.
    """
    storage.require_path(spark, path, "CSV input")
    raw_df = _read_csv_as_strings(spark, path)
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema_ddl)}
        if schema_ddl
        else {}
    )
    types |= _infer_numeric_types(
        raw_df, [name for name in raw_df.columns if infer_types and name not in types]
    )
    return nan_as_null(
        raw_df.withColumns(
            {
                name: _parse_column(name, types[name])
                for name in raw_df.columns
                if name in types
            }
        )
    )


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings. Only files with quoted line breaks, detected by unbalanced quotes, are read unsplit."""

    def read(multi_line: bool) -> DataFrame:
        return spark.read.options(
            **CSV_OPTIONS, enforceSchema=False, multiLine=multi_line
        ).csv(path)

    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    unbalanced_lines = spark.read.text(path).filter(quote_count % 2 == 1)
    unsplittable_files = [
        file_path
        for (file_path,) in unbalanced_lines.select("_metadata.file_path")
        .distinct()
        .collect()
    ]
    if not unsplittable_files:
        return read(False)
    multiline_df = read(True)
    is_unsplittable = col("_metadata.file_path").isin(unsplittable_files)
    if any(set(name) & set("\r\n") for name in multiline_df.columns):
        return multiline_df
    return (
        read(False).filter(~is_unsplittable).union(multiline_df.filter(is_unsplittable))
    )


def _infer_numeric_types(raw_df: DataFrame, columns: list[str]) -> dict[str, DataType]:
    """Infer long or double for each given column whose non-null values are all numeric, skipping all-null columns."""
    if not columns:
        return {}
    # Failed casts are slow, so only cast values that match the integer pattern.
    is_integer_template = (
        "if({0} rlike '^[+-]?[0-9]+$', try_cast({0} as long) is not null, {0} is null)"
    )
    check_exprs = (
        f"(every({is_number_sql(x)}), every({is_integer_template.format(x)}))"
        for x in map(quoted, columns)
    )
    results = zip(columns, raw_df.selectExpr(*check_exprs).first(), strict=True)
    return {
        name: LongType() if is_integer else DoubleType()
        for name, (is_numeric, is_integer) in results
        if is_numeric
    }


def _parse_column(name: str, data_type: DataType) -> Column:
    column = col(quoted(name))
    # Spreadsheets and DataFrame libraries export integer columns with missing values as floats, e.g. 3.0.
    return (
        regexp_replace(column, r"\.0*$", "")
        if isinstance(data_type, IntegralType)
        else column
    ).cast(data_type)


def read_rows(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read Parquet if the path ends in `.parquet`, otherwise CSV with the column types in `schema_ddl`."""
    if not path.rstrip("/").endswith(".parquet"):
        return read_csv(spark, path, schema_ddl)
    storage.require_path(spark, path, "Parquet input")
    return spark.read.parquet(path)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row_id` column if `df` does not already have one."""
    if "row_id" in df.columns:
        return df
    return materialize(df.select(monotonically_increasing_id().alias("row_id"), "*"))


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect a summary DataFrame as a list of dictionaries for a JSON report."""
    return [row.asDict(recursive=True) for row in collect_bounded(df, "report rows")]


def publish_json(df: DataFrame, path: str) -> None:
    """Write a summary DataFrame to one JSON Lines file, replacing any existing file in a single step."""
    lines = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    text = "".join(f"{line}\n" for (line,) in collect_bounded(lines, "report rows"))
    storage.write_text(df.sparkSession, path, text)


def read_published_json(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a JSON Lines file written by `publish_json`."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
