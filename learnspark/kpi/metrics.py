"""KPI calculations. Activity is aggregated per student before joining to avoid skew from shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    max_by,
)

from learnspark.functions.dates import month_index, month_label
from learnspark.functions.numbers import rounded_ratio
from learnspark.operators.bounded import union_all
from learnspark.operators.joins import skew_aware_join
from learnspark.sources.tables import StudentTables

FUNNEL_STAGES = (
    "registered_students",
    "engaged_students",
    "purchasers",
    "certified_students",
)
# HyperLogLog sketches with 2**14 buckets have a standard error of about 0.8%.
SKETCH_BITS = 14


def valid_purchases(purchases_df: DataFrame) -> DataFrame:
    """Return purchases that were never refunded or whose refund date precedes the purchase date."""
    return purchases_df.filter(
        "date_refunded is null or date_refunded < date_purchased"
    )


def stage_events(tables: StudentTables) -> DataFrame:
    """Return all funnel events as `student_id, stage_order` rows. Also supports streaming DataFrames."""
    source_dfs = (
        tables.students,
        tables.viewings,
        valid_purchases(tables.purchases),
        tables.certificates,
    )
    event_dfs = (
        df.selectExpr("student_id", f"{order} as stage_order")
        for order, df in enumerate(source_dfs, 1)
    )
    return union_all(event_dfs).filter("student_id is not null")


def stages_reached(tables: StudentTables) -> DataFrame:
    """Return one row per registered student, with a boolean flag for each funnel stage."""
    flags = (
        expr(f"bool_or(stage_order = {order}) as {stage}")
        for order, stage in enumerate(FUNNEL_STAGES, 1)
    )
    return (
        stage_events(tables)
        .groupBy("student_id")
        .agg(*flags)
        .filter("registered_students")
    )


def unpivot_funnel_counts(counts_df: DataFrame) -> DataFrame:
    """Unpivot a single row of stage counts into one row per funnel stage, with its conversion rate."""
    stack_args = ", ".join(
        f"'{stage}', {order}, {stage}" for order, stage in enumerate(FUNNEL_STAGES, 1)
    )
    stacked_df = counts_df.selectExpr(
        f"stack({len(FUNNEL_STAGES)}, {stack_args}) as (stage, stage_order, users)",
        "registered_students",
    )
    conversion_rate = rounded_ratio("users", "registered_students", 4)
    return stacked_df.select(
        "stage",
        "stage_order",
        "users",
        conversion_rate.alias("conversion_from_registered"),
    )


def conversion_funnel(tables: StudentTables) -> DataFrame:
    """Count registered students who watched, purchased or earned a certificate. Stages are counted independently."""
    return unpivot_funnel_counts(
        stages_reached(tables).agg(
            *(count_if(stage).alias(stage) for stage in FUNNEL_STAGES)
        )
    )


def funnel_by_goal(tables: StudentTables, onboarding_df: DataFrame) -> DataFrame:
    """Compute the funnel by each student's latest onboarding goal. Students with no response get a null goal."""
    goals_df = onboarding_df.groupBy(col("user_id").alias("student_id")).agg(
        max_by("onboarding_goals_label", "row_id").alias("goal")
    )
    students_df = stages_reached(tables).join(goals_df, "student_id", "left")
    counts_df = students_df.groupBy("goal").agg(
        *(count_if(stage).alias(stage) for stage in FUNNEL_STAGES)
    )
    return counts_df.withColumn(
        "purchase_conversion", rounded_ratio("purchasers", "registered_students", 4)
    )


def assign_cohorts(students_df: DataFrame) -> DataFrame:
    """Assign each student with a registration date to a `cohort`, the index of their registration month."""
    valid_df = students_df.filter("date_registered is not null")
    return valid_df.select("student_id", month_index("date_registered").alias("cohort"))


def viewing_months(viewings_df: DataFrame) -> DataFrame:
    """Return the `student_id` and `month` index of each viewing where both are non-null."""
    valid_df = viewings_df.filter("student_id is not null and date_watched is not null")
    return valid_df.select("student_id", month_index("date_watched").alias("month"))


def compute_retention_rates(counts_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Add cohort labels, cohort sizes and retention rates to `cohort, month, retained` counts."""
    cohort_sizes_df = (
        assign_cohorts(students_df)
        .groupBy("cohort")
        .agg(count("*").alias("cohort_users"))
    )
    retention_df = counts_df.join(cohort_sizes_df, "cohort").select(
        month_label("cohort").alias("cohort_month"),
        expr("month - cohort as month_number"),
        least("retained", "cohort_users").alias("retained_users"),
        "cohort_users",
    )
    return retention_df.withColumn(
        "retention_rate", rounded_ratio("retained_users", "cohort_users", 4)
    )


def count_retained_students(
    active_months_df: DataFrame, students_df: DataFrame
) -> DataFrame:
    """Count students per cohort and month, from the cohort month onward. Expects distinct `student_id, month` rows."""
    active_df = active_months_df.join(assign_cohorts(students_df), "student_id").filter(
        "month >= cohort"
    )
    return active_df.groupBy("cohort", "month").agg(count("*").alias("retained"))


def cohort_retention(tables: StudentTables) -> DataFrame:
    """Compute the share of each monthly registration cohort with viewing activity N calendar months later."""
    counts_df = count_retained_students(
        viewing_months(tables.viewings).distinct(), tables.students
    )
    return compute_retention_rates(counts_df, tables.students)


def estimated_cohort_retention(tables: StudentTables) -> DataFrame:
    """Approximate `cohort_retention` with a HyperLogLog sketch per cohort and month to avoid the `distinct` shuffle."""
    active_df = skew_aware_join(
        viewing_months(tables.viewings), assign_cohorts(tables.students), "student_id"
    )
    approx_count = hll_sketch_estimate(hll_sketch_agg("student_id", SKETCH_BITS))
    counts_df = (
        active_df.filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(approx_count.alias("retained"))
    )
    return compute_retention_rates(counts_df, tables.students)


def days_to_first_purchase(tables: StudentTables) -> DataFrame:
    """Compute each student's `days` from registration to their earliest valid purchase date. May be negative."""
    purchases_df = valid_purchases(tables.purchases).filter(
        "date_purchased is not null"
    )
    first_purchase_df = purchases_df.groupBy("student_id").agg(
        F.min("date_purchased").alias("first_purchase")
    )
    converted_df = tables.students.filter("date_registered is not null").join(
        first_purchase_df, "student_id"
    )
    return converted_df.select(
        "student_id", datediff("first_purchase", "date_registered").alias("days")
    )


def time_to_purchase(tables: StudentTables) -> DataFrame:
    """Return the number of converted students and their average, minimum and maximum days to purchase."""
    return days_to_first_purchase(tables).agg(
        count("*").alias("converted_students"),
        rounded_ratio("sum(days)", "count(*)", 2).alias("avg_days_to_purchase"),
        F.min("days").alias("min_days_to_purchase"),
        F.max("days").alias("max_days_to_purchase"),
    )


def purchase_week_buckets(tables: StudentTables) -> DataFrame:
    """Count converted students by week of first purchase: days 0 to 6 are week 0, and day -1 is week -1."""
    weeks_df = days_to_first_purchase(tables).selectExpr(
        "int(floor(days / 7)) as week_bucket"
    )
    return weeks_df.groupBy("week_bucket").agg(count("*").alias("students"))


def student_rollup(tables: StudentTables) -> DataFrame:
    """Aggregate totals per registered student. Only refunds dated on or after their purchase are counted."""
    agg_dfs = (
        tables.certificates.groupBy("student_id").agg(
            count("*").alias("certificates_earned")
        ),
        tables.viewings.groupBy("student_id").agg(
            F.sum("seconds_watched").alias("total_seconds_watched")
        ),
        tables.purchases.groupBy("student_id").agg(
            count("*").alias("purchases"),
            expr("count_if(date_refunded >= date_purchased) as refunded_purchases"),
        ),
    )
    rollup_df = tables.students.select("student_id")
    for agg_df in agg_dfs:
        rollup_df = rollup_df.join(agg_df, "student_id", "left")
    return rollup_df.fillna(0, rollup_df.columns[1:])


def certificate_performance(tables: StudentTables) -> DataFrame:
    """Compare average watch time, purchases and refunds for certified and uncertified students."""
    group_col = expr("if(certificates_earned > 0, 'certified', 'not_certified')")
    students_df = student_rollup(tables).withColumn("certificate_group", group_col)
    return students_df.groupBy("certificate_group").agg(
        count("*").alias("students"),
        rounded_ratio("sum(total_seconds_watched)", "count(*)", 2).alias(
            "avg_seconds_watched"
        ),
        rounded_ratio("sum(purchases)", "count(*)", 2).alias("avg_purchases"),
        rounded_ratio("sum(refunded_purchases)", "count(*)", 2).alias(
            "avg_refunded_purchases"
        ),
        rounded_ratio("count_if(purchases > 0)", "count(*)", 4).alias("purchase_rate"),
    )
