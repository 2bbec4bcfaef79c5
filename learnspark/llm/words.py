"""Vectorized tokenization and hashing of Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
# Byte widths by UTF-8 lead byte, for Latin-1 punctuation, general punctuation and symbols, and emoji.
_SYMBOL_WIDTHS = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_ALPHANUMERIC = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each to keep intermediate arrays small. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIXER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIXER)
    return values ^ (values >> 31)


def _build_power_tables(base: int, max_exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Build two small lookup tables where `high[n >> 10] * low[n & 1023]` is `base ** n` for n up to `max_exponent`."""

    def compute_powers(factor: int, length: int) -> np.ndarray:
        return np.cumprod(
            np.append(np.uint64(1), np.full(length - 1, factor, np.uint64))
        )

    return compute_powers(
        pow(base, 1024, 1 << 64), (max_exponent >> 10) + 1
    ), compute_powers(base, min(max_exponent + 1, 1024))


def make_range_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the 64-bit hash of any `values[start:end]` in constant time using prefix sums."""
    terms = np.outer(*_build_power_tables(_GOLDEN, len(values))).ravel()[
        : len(values) + 1
    ]
    terms[0] = 0
    terms[1:] *= values
    prefix_sums, (high, low) = np.cumsum(terms, out=terms), _build_power_tables(
        pow(_GOLDEN, -1, 1 << 64), len(values)
    )

    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (
            (prefix_sums[ends] - prefix_sums[starts])
            * high[starts >> 10]
            * low[starts & 1023]
        )
        return mix_hash64(shifted + ((ends - starts).astype(np.uint64) << 32))

    return hash_ranges


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment `values[bounds[i]:bounds[i + 1]]`. Segments must cover `values`; empty segments give 0."""
    non_empty = np.diff(bounds) > 0
    reduced = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    reduced[non_empty] = operation.reduceat(values, bounds[:-1][non_empty])
    return reduced


def non_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating ASCII whitespace as the delimiter."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumerics(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating whitespace, punctuation and symbols as delimiters."""
    word_mask = _ALPHANUMERIC[data]
    for lead_byte, width in _SYMBOL_WIDTHS.items():
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return word_mask


class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays. Null texts have no words.

    Text `i` is `data[text_bounds[i]:text_bounds[i + 1]]` and contains the words `bounds[i]:bounds[i + 1]`.
    Word `j` is `data[starts[j]:ends[j]]`.
    """

    def __init__(
        self,
        texts: pa.Array,
        mask_func: Callable[[np.ndarray], np.ndarray] = non_spaces,
    ) -> None:
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.text_bounds = offsets - offsets[0]
        word_mask = mask_func(self.data)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.hash_bytes = make_range_hasher(self.data)
        self.hashes = self.hash_bytes(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def follows(self) -> np.ndarray:
        """Return a mask of the words that follow another word in the same text."""
        return np.diff(self.owners(), prepend=-1) == 0

    def character_starts(self) -> np.ndarray:
        """Return the byte offset of every code point in `data`, followed by the end offset."""
        return np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        with_delimiters = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_delimiters.take(np.arange(0, len(with_delimiters), 2))
