"""DataFrame and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    named_struct,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from learnspark.functions.columns import quoted
from learnspark.session import get_task_count

ROWS_PER_SALT = 20_000
SALTED_KEYS_PER_TASK = 8
BLOOM_FILTER_WORDS = 1 << 17


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner, left or semi join to a lookup table with few rows per key, salting hot keys to mitigate skew.

    `salt_by` is hashed to choose the salt, so it should vary within a key. `counts` optionally provides a precomputed
    row `count` per key. The hot key list is broadcast, so its length is capped; any key beyond the cap has at most
    an eighth of an average task's rows. Evaluation is lazy: no job runs until the result is used.
    """
    num_tasks = get_task_count(df.sparkSession)
    counts = df.groupBy(*keys).count() if counts is None else counts
    hot_keys = counts.filter(col("count") > rows_per_salt).orderBy(desc("count"), *keys)
    salts_per_key = least(ceil(col("count") / rows_per_salt), lit(num_tasks))
    salted_keys = broadcast(
        hot_keys.limit(SALTED_KEYS_PER_TASK * num_tasks).select(
            *keys, salts_per_key.alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(salted_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Keep all rows whose `key` is in `lookup`, plus some false positives, to reduce the shuffle in a later join.

    The key must have the same type on both sides. Keys are broadcast as a fixed-size bitmap, so the false positive
    rate rises as it fills. With `how="anti"`, return only the rows the filter rejects.
    """
    word_idx = pmod(shiftright(xxhash64(key), 6), lit(BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(xxhash64(key), lit(64)).cast("int")
    )
    bitmap = broadcast(
        lookup.groupBy(word_idx.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    return df.join(
        bitmap,
        (word_idx == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        how,
    )


def group_bounds(*keys: np.ndarray | pa.ChunkedArray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    same_as_prev = np.zeros(len(keys[0]) + 1, bool)
    same_as_prev[1:-1] = np.logical_and.reduce(
        [key[1:] == key[:-1] for key in map(np.asarray, keys)]
    )
    return np.flatnonzero(~same_as_prev)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by `keys` into tables of about `batch_size` rows without splitting a group."""
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            table = pa.Table.from_batches([*pending, batch.slice(start, batch_size)])
            if len(table) >= batch_size and (
                last_group_start := group_bounds(*table.select(keys).columns)[-2]
            ):
                yield table.slice(0, last_group_start)
                table = table.slice(last_group_start)
            pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def null_safe_key(value: Column | str) -> Column:
    """Build a null-safe join key, so that nulls compare equal."""
    return named_struct(lit("value"), value)


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack the `row` struct. Each result column replaces the input column of the same name, or is appended."""
    columns = {
        name.lower(): col(f"row.{quoted(name)}").alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (result_cols or {}).items()
    }
    return df.select(*columns.values())
