"""Helpers for building small source datasets and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from learnspark.features.engineered import DERIVED_FEATURES, MEASURES
from learnspark.sources.tables import SCHEMAS

NUMERIC_COLUMNS = [*MEASURES, *DERIVED_FEATURES]


def write_source(folder, **tables):
    """Write every operational table to Parquet from row tuples. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def read_table_rows(source, name):
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def run_sql(source, query, extra_tables=()):
    with duckdb.connect() as conn:
        for name in (*SCHEMAS, *extra_tables):
            conn.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def to_tuples(table):
    return list(zip(*table.to_pydict().values(), strict=True))


def frame(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that `df` contains exactly the expected rows, in any order, comparing floats within `tolerance`."""
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (to_tuples(df.toArrow()), expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, source, query):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(source, query)
    assert [(f.name, f.type) for f in to_arrow_schema(df.schema)] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(df, to_tuples(expected))


def query_name(value):
    """Return the pytest parameter ID for a query function or its reference SQL."""
    return getattr(value, "__name__", "sql")


def add_derived_features(learners):
    """Add the three derived feature columns using pandas."""
    exams_started = learners.practice_exams_started
    return learners.assign(
        engagement_score=0.6 * learners.minutes_watched
        + 0.3 * learners.days_on_platform
        + 10 * learners.courses_started,
        exam_success_rate=(
            learners.practice_exams_passed / (exams_started + 1e-6)
        ).where(exams_started > 0, 0.0),
        learning_consistency=learners.minutes_watched
        / learners.days_on_platform.clip(lower=1),
    )


def load_complete_learners(source):
    learners = pd.read_parquet(f"{source}/purchase_training.parquet").dropna()
    return add_derived_features(learners).sort_values("row_id", ignore_index=True)


def starter_probability(learners):
    features = add_derived_features(learners)
    return 1 / (
        1
        + np.exp(
            4 - 0.013 * features.engagement_score - 2.5 * features.exam_success_rate
        )
    )


def build_design_matrix(train_df, learners):
    """Standardize numeric features and one-hot encode countries, using statistics and categories from `train_df`."""
    stddevs = train_df[NUMERIC_COLUMNS].std(ddof=0).replace(0, 1)
    countries = np.array(sorted(set(train_df.student_country)), object)
    indicators = learners.student_country.to_numpy()[:, None] == countries
    return np.hstack(
        [
            (learners[NUMERIC_COLUMNS] - train_df[NUMERIC_COLUMNS].mean()) / stddevs,
            indicators,
        ]
    )


def roc_auc(scores, labels):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def assert_near_rank(estimate, values, quantile, relative_error=0.01):
    """Assert that `estimate` lies between the values at ranks `quantile` +/- `relative_error`."""
    sorted_values, n = sorted(values), len(values)
    low_rank = math.floor((quantile - relative_error) * n)
    high_rank = math.ceil((quantile + relative_error) * n) + 1
    assert (
        sorted_values[max(low_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(high_rank, n) - 1]
    )


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
