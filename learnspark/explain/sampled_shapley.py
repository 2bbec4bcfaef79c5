"""Model-agnostic Shapley values estimated by permutation sampling (Strumbelj and Kononenko, 2014).

Each walk follows one feature permutation: it starts from a background row and substitutes the explained row's
values one column at a time. A column's marginal contribution is the change in probability at its step. Every
background row starts the same number of walks, so the Shapley values sum exactly to the prediction minus the
mean background prediction.

Many walks share the same coalition (a mix of explained and background values), so each coalition is scored once
and weighted by its usage counts.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import explode, expr, from_json, inline, lit

from learnspark.config import DEFAULTS
from learnspark.features.engineered import INPUT_COLUMNS, ROW_ID
from learnspark.operators.bounded import collect_bounded
from learnspark.scoring.predict import with_probability
from learnspark.session import spread

MAX_BACKGROUND_ROWS = 10_000

# One pair per column: (True, None) to use the explained row's value, otherwise (False, background value).
Coalition = tuple[tuple[bool, object], ...]


def select_background_rows(
    learners_df: DataFrame, num_rows: int = DEFAULTS.shapley_background
) -> DataFrame:
    """Return the default background dataset: the `num_rows` learners with the smallest row IDs."""
    return learners_df.orderBy(ROW_ID).limit(num_rows)


def sampled_shapley_values(
    model: Transformer,
    learners_df: DataFrame,
    background_df: DataFrame,
    columns: Sequence[str] = INPUT_COLUMNS,
    walks: int = DEFAULTS.shapley_walks,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Estimate Shapley values, returning one row per learner and raw column.

    Once the input is partitioned by row ID, coalitions are generated, scored and aggregated without a shuffle.
    """
    background_rows = collect_bounded(
        background_df.select(*columns), "background learners", MAX_BACKGROUND_ROWS
    )
    background_rows *= math.ceil(walks / (2 * max(len(background_rows), 1)))
    walks = 2 * len(background_rows)
    column_indices = range(len(columns))
    coalitions = _coalitions_to_array(
        _sample_coalitions(background_rows, seed),
        [dtype for _, dtype in background_df.select(*columns).dtypes],
    )
    coalitions_df = (
        spread(learners_df.select(ROW_ID, *columns), ROW_ID)
        .select("*", inline(coalitions))
        .selectExpr(
            ROW_ID,
            "_is_end",
            "_begun",
            *(f"_weight{i}" for i in column_indices),
            *(
                f"if(_taken{i}, {name}, _start{i}) as {name}"
                for i, name in enumerate(columns)
            ),
        )
    )
    # Add and subtract a large offset to round off the low-order bits. This makes the floating-point sums exact,
    # so a column that the model ignores gets exactly 0.
    offset = f"{1 << walks.bit_length()}d"
    scored_df = with_probability(coalitions_df, model).withColumn(
        "_coarse", expr(f"probability + {offset} - {offset}")
    )
    contributions = ", ".join(
        f"'{name}', sum(_weight{i} * _coarse)" for i, name in enumerate(columns)
    )
    totals_df = scored_df.groupBy(ROW_ID).agg(
        expr(f"map({contributions}) as credits"),
        expr(
            "try_divide(sum(_begun * probability), sum(nvl2(probability, _begun, 0d))) as base_value"
        ),
        expr("max(if(_is_end, probability, null)) as prediction"),
    )
    per_feature_df = totals_df.select(
        "*", explode("credits").alias("feature", "credit")
    )
    return per_feature_df.selectExpr(
        ROW_ID,
        "feature",
        f"credit / {walks} as shapley_value",
        "base_value",
        "prediction",
    )


def _sample_coalitions(
    background_rows: Sequence[Row], seed: int
) -> dict[Coalition, Counter]:
    """Sample feature permutations and return the usage counts of each coalition visited.

    `_begun` counts the walks that start at the coalition. `_weightN` counts the walks that enter it by adding
    column N, minus those that leave it by adding column N.

    Each permutation is also traversed in reverse (antithetic sampling), which cancels the sampling noise from
    pairwise feature interactions.
    """
    rng = np.random.default_rng(seed)
    coalition_counts = defaultdict(Counter)
    for row in background_rows:
        permutation = rng.permutation(len(row)).argsort().tolist()
        for order in (permutation, permutation[::-1]):
            coalition = [(False, value) for value in row]
            coalition_counts[tuple(coalition)]["_begun"] += 1
            for column_index in order:
                coalition_counts[tuple(coalition)][f"_weight{column_index}"] -= 1
                coalition[column_index] = (True, None)
                coalition_counts[tuple(coalition)][f"_weight{column_index}"] += 1
    return coalition_counts


def _coalitions_to_array(
    coalition_counts: dict[Coalition, Counter], dtypes: Sequence[str]
) -> Column:
    """Encode the coalitions and their counts as a constant array of structs, given the input column types."""
    count_fields = ["_begun", *(f"_weight{i}" for i in range(len(dtypes)))]
    fields = {"_is_end": "boolean"} | dict.fromkeys(count_fields, "int")
    for i, dtype in enumerate(dtypes):
        fields |= {f"_taken{i}": "boolean", f"_start{i}": dtype}
    rows = (
        [
            all(included for included, _ in coalition),
            *(counts[name] for name in count_fields),
            *chain.from_iterable(coalition),
        ]
        for coalition, counts in coalition_counts.items()
    )
    schema = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    rows_json = json.dumps([dict(zip(fields, row, strict=True)) for row in rows])
    return from_json(lit(rows_json), f"array<struct<{schema}>>")
