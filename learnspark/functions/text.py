"""Text functions that handle Unicode whitespace; Spark's built-in `trim` only removes ASCII spaces."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_count, regexp_replace

# The characters with Unicode's White_Space property, in code point order.
_WHITESPACE_CODE_POINTS = (
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
TEXT_BATCH_BYTES = 1 << 18


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(r"(?U)\S+"))


def text_lots(texts: pa.Array) -> Iterator[list[str]]:
    """Group whole texts into batches of about `TEXT_BATCH_BYTES` to limit memory use. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // TEXT_BATCH_BYTES
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (
        texts[start:end].fill_null("").to_pylist()
        for start, end in pairwise([*starts, len(texts)])
    )
