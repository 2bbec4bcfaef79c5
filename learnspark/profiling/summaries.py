"""Missing value counts, moments, quartiles and histograms, each computed in scans shared across columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    percentile_approx,
    stddev_samp,
)
from pyspark.sql.types import NumericType

from learnspark.functions.columns import quoted
from learnspark.functions.numbers import nan_as_null, number, number_sql
from learnspark.operators.bounded import create_local_df
from learnspark.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
# Bounds the relative rank error of percentile_approx at 0.1%.
QUARTILE_ACCURACY = 1000


def infer_column_roles(
    df: DataFrame, exclude: Collection[str] = ()
) -> tuple[list[str], list[str]]:
    """Split the feature column names into numeric and categorical lists by data type."""
    feature_fields = [field for field in df.schema if field.name not in exclude]
    numeric_cols = [
        field.name
        for field in feature_fields
        if isinstance(field.dataType, NumericType)
    ]
    return numeric_cols, [
        field.name for field in feature_fields if field.name not in numeric_cols
    ]


def describe_roles(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return the role, non-missing count and exact distinct count of each feature column."""
    numeric_cols, categorical_cols = infer_column_roles(df, exclude)
    # Adding 0 normalizes -0.0 to 0.0 before numbers are compared as strings.
    string_exprs = [
        f"string({quoted(name)} + 0) as {quoted(name)}" for name in numeric_cols
    ]
    string_exprs += [
        f"string({quoted(name)}) as {quoted(name)}" for name in categorical_cols
    ]
    values_df = (
        nan_as_null(df)
        .selectExpr(*string_exprs)
        .unpivot([], None, "column_name", "value")
    )
    counts_df = values_df.groupBy("column_name").agg(
        count("value").alias("filled"), count_distinct("value").alias("distinct_values")
    )
    roles = [(name, "numeric") for name in numeric_cols] + [
        (name, "categorical") for name in categorical_cols
    ]
    roles_df = create_local_df(
        df.sparkSession, roles, "column_name string, column_role string"
    )
    return roles_df.join(counts_df, "column_name", "left").fillna(0)


def missing_counts(df: DataFrame) -> DataFrame:
    """Count null and NaN values per column. Empty strings do not count as missing."""
    null_counts = create_map(
        *(
            part
            for name in df.columns
            for part in (lit(name), expr(f"count_if({quoted(name)} is null)"))
        )
    )
    counts_df = nan_as_null(df).agg(
        count("*").alias("total_rows"), null_counts.alias("gaps")
    )
    per_column_df = counts_df.select(
        "total_rows", explode("gaps").alias("column_name", "missing")
    )
    return per_column_df.select("column_name", "total_rows", "missing")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    quartiles = exact_quantiles(
        df, {name: number_sql(name) for name in columns}, QUARTILES
    )
    quartiles_df = create_local_df(
        df.sparkSession,
        [(name, *values) for name, values in quartiles.items()],
        "feature string, q25 double, q50 double, q75 double",
    )
    stats_df = (
        _unpivot_values(df, columns)
        .groupBy("feature")
        .agg(
            count("*").alias("value_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    summary_df = quartiles_df.join(stats_df, "feature", "left").fillna(
        0, ["value_count"]
    )
    return summary_df.select(
        "feature",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    )


def describe_groups(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return a column's exact count, mean, min and max per group, with quartiles from a mergeable sketch."""
    summary_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col)
        .agg(
            count("*").alias("value_count"),
            avg(value_col).alias("mean_value"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            percentile_approx(number(value_col), QUARTILES, QUARTILE_ACCURACY).alias(
                "q"
            ),
        )
    )
    return summary_df.selectExpr(
        "* except (q)", "q[0] as q25", "q[1] as q50", "q[2] as q75"
    )


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int = 30) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins."""
    values_df = _unpivot_values(df, columns)
    padding_sql = "if(min(value) = max(value), 0.5d, 0d)"
    ranges_df = values_df.groupBy("feature").agg(
        expr(f"min(value) - {padding_sql} as low"),
        expr(f"max(value) + {padding_sql} as high"),
    )
    # The ranges have one row per column, so they are safe to broadcast.
    binned_df = values_df.join(broadcast(ranges_df), "feature").selectExpr(
        "feature",
        f"int(least(floor(try_divide({num_bins} * (value - low), high - low)), {num_bins - 1})) as bin_no",
    )
    counts_df = binned_df.groupBy("feature", "bin_no").count()
    all_bins_df = ranges_df.withColumn(
        "bin_no", expr(f"explode(sequence(0, {num_bins - 1}))")
    )
    return all_bins_df.join(counts_df, ["feature", "bin_no"], "left").selectExpr(
        "feature",
        "bin_no",
        f"low + bin_no * (high - low) / {num_bins} as bin_low",
        f"low + (bin_no + 1) * (high - low) / {num_bins} as bin_high",
        "coalesce(count, 0) as value_count",
    )


def class_balance(split_df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's row count and share per `subset`, plus a 'full' subset covering all rows."""
    exploded_df = split_df.selectExpr(
        "explode(array('full', subset)) as subset", label_col
    )
    counts_df = exploded_df.groupBy("subset", label_col).agg(
        count("*").alias("learners")
    )
    return counts_df.withColumn(
        "class_share",
        col("learners") / F.sum("learners").over(Window.partitionBy("subset")),
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    numeric_df = df.select(*(number(name).alias(name) for name in columns))
    return numeric_df.unpivot([], None, "feature", "value").filter("value is not null")
