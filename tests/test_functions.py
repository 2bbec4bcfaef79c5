import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from learnspark.functions.dates import (
    date_key,
    milliseconds_between,
    month_index,
    month_label,
)
from learnspark.functions.numbers import rounded_ratio, seeded_uniform
from learnspark.functions.text import (
    WHITE_SPACE,
    collapse_whitespace,
    strip,
    word_count,
)
from learnspark.operators.bounded import create_local_df


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in (-1005, -1, 0, 1, 145, 1005, 2**62)
        for denominator in (8, 200, 1000, 2**40)
    ]
    pairs_df = create_local_df(spark, pairs, "a bigint, b bigint").filter(
        "a < 10000 or b > 1000"
    )
    for numerator, denominator, ratio in pairs_df.select(
        "*", rounded_ratio("a", "b", 2)
    ).collect():
        assert ratio == float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
    assert spark.range(1).select(rounded_ratio("1", "id", 2)).first()[0] is None


def test_seeded_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    draws_df = spark.range(20_000).select(
        seeded_uniform(1, "id").alias("a"), seeded_uniform(2, "id").alias("b")
    )
    minimum, maximum, mean, correlation = draws_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 < minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01) and abs(correlation) < 0.03


def test_date_keys_and_months(spark):
    dates_df = create_local_df(
        spark, [(date(2024, 2, 29),), (date(2023, 12, 1),)], "day date"
    )
    keys_df = dates_df.select(
        date_key("day"), month_index("day").alias("month")
    ).select("*", month_label("month"))
    leap_day, december = keys_df.collect()
    assert (leap_day[0], leap_day[2], december[2]) == (
        20240229,
        "2024-02-01",
        "2023-12-01",
    )
    assert leap_day.month - december.month == 2


def test_latency_preserves_microseconds_and_sign_across_dst(spark):
    timestamps = [(datetime(2024, 3, 10, 3, 0, 0, 1), datetime(2024, 3, 10, 1, 0))]
    intervals_df = create_local_df(
        spark, timestamps, "a timestamp_ntz, b timestamp_ntz"
    )
    assert (
        intervals_df.select(milliseconds_between("a", "b")).first()[0] == -7_200_000.001
    )


def test_text_functions_use_unicode_whitespace(spark):
    df = create_local_df(
        spark, [(f"{WHITE_SPACE}a{WHITE_SPACE}b\x1f{WHITE_SPACE}",)], "text string"
    )
    stripped, collapsed, num_words = df.select(
        strip("text"), collapse_whitespace("text"), word_count("text")
    ).first()
    assert (stripped, collapsed, num_words) == (f"a{WHITE_SPACE}b\x1f", " a b\x1f ", 2)
