"""Match a seed to its occurrences in earlier documents by comparing the surrounding words (its context).

Identical contexts are deduplicated, and the contexts of a hot seed are partitioned into block pairs. Two prefilters
with no false negatives run before alignment. First, a context must share enough word trigrams with other documents.
Then a tile tree finds the earliest sources with enough word overlap, pruning thousands of others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from learnspark.llm.frames import (
    group_bounds,
    salted_join,
    bloom_prefilter,
    rebatch_by_group,
)
from learnspark.llm.seeds import lookup_seed_occurrences
from learnspark.llm.words import TokenizedTexts, expand_ranges, iter_text_slices
from learnspark.operators.bounded import union_all
from learnspark.session import spread, materialize_and_free_shuffle

CONTEXTS_PER_BLOCK = 8_192
LEAST_WORDS_PER_WAVE = 1 << 26
MOST_BROADCAST_SEEDS = 1 << 17
_CODE_DTYPE = np.dtype("<u2")
_GROUP_KEYS = ("seed", "cell")
_OCCURRENCE_FIELDS = ("position", "seed", "asks", "crowded")
_ROWS_PER_STEP = 384
_ROWS_PER_SEARCH = 8_192
_SLOTS_PER_TRIGRAM = 6
_SLOTS_PER_KIND = 1 << 13
# Each bit of this dtype represents one member of a tile.
_MEMBER_MASK_DTYPE = np.dtype("<u2")
_TILE_FANOUT = 8 * _MEMBER_MASK_DTYPE.itemsize
_TREE_LEVELS = 3
_TILES_PER_STEP = 32
_MIN_PAIRS_PER_ROUND = 128
_MAX_PAIRS_PER_ROUND = 32_768
_PAIRS_PER_CALL = 1_024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CODE_HASH_MULTIPLIER = np.uint16(0x9E37)


@dataclass(frozen=True)
class ContextMatchCriteria:
    """Length and identity thresholds for a matching passage, and the length of the seed at a context's centre."""

    min_words: int
    min_identity: float
    seed_words: int

    @property
    def radius(self) -> int:
        """Number of words on each side of the seed: the maximum source length of a minimum-length passage."""
        return math.ceil(self.min_words / self.min_identity)

    @property
    def width(self) -> int:
        return 2 * self.radius + self.seed_words

    @cached_property
    def edit_rate(self) -> Fraction:
        return Fraction(1 - self.min_identity).limit_denominator(1000)

    @cached_property
    def spare_type(self) -> type[np.signedinteger]:
        """Integer type for edit slack (allowed minus actual edits), in units of 1 / `edit_rate.denominator`."""
        return np.promote_types(
            np.min_scalar_type(-4 * self.width * self.edit_rate.denominator), np.int16
        ).type

    def common_runs(self, n: int) -> int:
        """Return the minimum number of n-grams a passage shares with its source. Each edit breaks up to `n`."""
        return math.floor(self.min_words * (1 - n * self.edit_rate)) - n + 1


def _encode_words(texts: DataFrame, radius: int) -> DataFrame:
    """Encode each text as 16-bit word `codes` with `radius` zeros at both ends. Code 0 is reserved for padding."""
    padding = bytes(radius * _CODE_DTYPE.itemsize)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                words = TokenizedTexts(batch["text"][rows])
                codes = np.split(
                    np.maximum(words.hashes.astype(_CODE_DTYPE), 1), words.bounds[1:-1]
                )
                padded = pa.array(
                    [padding + doc_codes.tobytes() + padding for doc_codes in codes],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "codes": padded}
                )

    return texts.select("doc_id", "text").mapInArrow(
        encode_batches, "doc_id bigint, codes binary"
    )


def _accumulate_in_place(operation: np.ufunc, table: np.ndarray) -> np.ndarray:
    """Accumulate in place, row by row, which is several times faster than `ufunc.accumulate` on a wide array."""
    for prev_row, row in pairwise(table):
        operation(prev_row, row, out=row)
    return table


def _split_sides(values: np.ndarray, radius: int) -> np.ndarray:
    """Rearrange a (context, position) array into (distance from seed, side, context)."""
    return np.stack([values[:, radius - 1 :: -1], values[:, -radius:]]).transpose(
        2, 0, 1
    )


def _fits_edit_budget(
    slack: np.ndarray, rule: ContextMatchCriteria, scale: int = 1
) -> np.ndarray:
    """Check whether a long enough passage fits the edit budget.

    `slack` is `scale` times the edit slack, indexed by length (from 1) and side. It is modified in place.
    """
    min_slack = -scale * rule.edit_rate.numerator * rule.seed_words
    min_len = rule.min_words - rule.seed_words
    if min_len <= 0:
        return np.ones(slack.shape[2:], bool)
    slack[min_len - 1] = side_max = slack[min_len - 1 :].max(axis=0)
    right = _accumulate_in_place(np.maximum, slack[min_len - 1 :: -1, 1])
    joint_fit = (slack[: min_len - 1, 0] >= min_slack - right[1:]).any(axis=0) | (
        side_max[0] >= min_slack - right[-1]
    )
    return joint_fit | (side_max >= min_slack).any(axis=0)


def _mark_shared_trigrams(
    codes: np.ndarray, groups: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Mark each trigram that another owner in the same group has on the same side of the seed.

    Hash collisions cause a few false positives. Each slot stores its owner id, or 0 if it has multiple owners.
    """
    width = codes.shape[1] - 2
    hash_bits = min((_SLOTS_PER_TRIGRAM * len(codes) * width).bit_length(), 32)
    chunks = [
        slice(start, start + _ROWS_PER_STEP)
        for start in range(0, len(codes), _ROWS_PER_STEP)
    ]
    slots = np.empty((len(codes), width), np.intp)
    is_valid = (codes[:, :-2] != 0) & (codes[:, 2:] != 0)
    owners = owners.astype(np.min_scalar_type(owners.max(initial=0)))[:, None]
    slot_owners = np.empty(1 << hash_bits, owners.dtype)
    for chunk in chunks:
        keys = (
            np.add.outer(
                2 * groups[chunk].astype(np.uint32), np.arange(width) >= width // 2
            )
            * _HASH_MULTIPLIER
        )
        for words in (codes[chunk, :-2], codes[chunk, 1:-1], codes[chunk, 2:]):
            keys ^= words
            keys *= _HASH_MULTIPLIER
        slots[chunk] = (keys >> (32 - hash_bits)) * is_valid[chunk]
        slot_owners[slots[chunk].ravel()] = owners[chunk].repeat(width)
    for chunk in chunks:
        slot_owners[slots[chunk][slot_owners.take(slots[chunk]) != owners[chunk]]] = 0
    return is_valid & (slot_owners.take(slots) == 0)


def _passes_trigram_filter(
    is_shared: np.ndarray, rule: ContextMatchCriteria
) -> np.ndarray:
    """Check a necessary condition for `_aligns`, counting each unshared trigram as a third of an edit."""
    rate, dtype = rule.edit_rate, rule.spare_type
    slack_deltas = dtype(3 * rate.numerator) - ~_split_sides(
        is_shared, rule.radius
    ).copy() * dtype(rate.denominator)
    return _fits_edit_budget(_accumulate_in_place(np.add, slack_deltas), rule, scale=3)


def _find_candidate_rows(
    rows: pa.Table, counts: np.ndarray, rule: ContextMatchCriteria
) -> np.ndarray:
    """Return the indices of distinct contexts that share enough trigrams with the rest of their group.

    Groups with no remaining query are dropped. `counts` is the number of identical rows each context represents;
    such duplicates trivially match each other.
    """
    codes, groups = _unpack_codes_and_groups(rows, rule)
    doc_ids = np.asarray(rows["doc_id"])
    last_query_ids = np.asarray(rows["last_asker"])
    is_query = last_query_ids >= doc_ids
    has_later_copy = last_query_ids > doc_ids
    # Owner ids number the documents from 1. A context that also occurs in a later document gets its own id.
    sizes = np.diff(group_bounds(doc_ids, np.cumsum(has_later_copy) * has_later_copy))
    owners = np.repeat(np.arange(1, len(sizes) + 1), sizes)
    candidates = np.arange(len(rows))
    while len(candidates):
        chunk_bounds = group_bounds(
            np.searchsorted(groups[candidates], groups[candidates]) // _ROWS_PER_STEP
        )
        chunks = np.split(candidates, chunk_bounds[1:-1])
        is_shared = np.concatenate(
            [
                _mark_shared_trigrams(codes[idx], groups[idx], owners[idx])
                for idx in chunks
            ]
        )
        passes = is_shared.sum(
            axis=1, dtype=np.min_scalar_type(rule.width)
        ) >= rule.common_runs(3)
        passes[passes] = _passes_trigram_filter(is_shared[passes], rule)
        remaining = candidates[passes | (has_later_copy & (counts > 1))[candidates]]
        remaining = remaining[
            np.isin(groups[remaining], groups[remaining[is_query[remaining]]])
        ]
        # Pruning contexts leaves fewer shared trigrams, so repeat while a pass removes more than a quarter.
        if len(remaining) >= 0.75 * len(candidates):
            return remaining
        candidates = remaining
    return candidates


def _build_match_bitmasks(own: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """For each word in `own`, build a bitmask of the matching words in `theirs` (at most 64)."""
    own, padded = np.ascontiguousarray(own.T), np.zeros((own.shape[1], 64), _CODE_DTYPE)
    padded[:, : len(theirs)] = theirs.T
    is_run_start = np.ones(own.shape, bool)
    is_run_start[:, 1:] = own[:, 1:] != own[:, :-1]
    starts = np.flatnonzero(is_run_start)
    words = own.take(starts)
    masks = np.packbits(
        padded.take(starts // own.shape[1], axis=0) == words[:, None], bitorder="little"
    ).view("<u8")
    return (
        np.repeat(masks * (words != 0), np.diff(starts, append=own.size))
        .reshape(own.shape)
        .T.copy()
    )


def _compute_myers_deltas(
    match_masks: np.ndarray, boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the +1 and -1 edit distance deltas of each query prefix as bit vectors over source words (Myers, 1999).

    `boundary` holds the distance from each query prefix, starting with the empty one, to the source words that
    precede this block.
    """
    pos_deltas, neg_deltas = np.empty((2, *match_masks.shape), np.uint64)
    (vp, vn, one), boundary_deltas = np.array([-1, 0, 1]).view(np.uint64), np.diff(
        boundary, axis=0
    )
    carries = (boundary_deltas > 0).astype(np.uint64), (boundary_deltas < 0).astype(
        np.uint64
    )
    for i, (match_mask, pos_carry, neg_carry) in enumerate(
        zip(match_masks, *carries, strict=True)
    ):
        diag_zero = match_mask | neg_carry
        diag_zero |= (((diag_zero & vp) + vp) ^ vp) | vn
        hp = (vn | ~(diag_zero | vp)) << one | pos_carry
        hn = (vp & diag_zero) << one | neg_carry
        vp = np.bitwise_or(hn, ~(diag_zero | hp), out=pos_deltas[i])
        vn = np.bitwise_and(hp, diag_zero, out=neg_deltas[i])
    return pos_deltas, neg_deltas


def _compute_edit_slack(
    own: np.ndarray, theirs: np.ndarray, rule: ContextMatchCriteria
) -> np.ndarray:
    """Return the maximum edit slack per `own` prefix and column pair, over alignments ending in two matching words.

    The first table allows `edit_rate` edits per word of `own` (the query), the second per word of `theirs` (the
    source). Values are in units of 1 / `edit_rate.denominator`.
    """
    dtype, gain, cost = rule.spare_type, *rule.edit_rate.as_integer_ratio()
    lengths = np.arange(len(own) + 1, dtype=dtype)[:, None]
    best = np.full((2, own.size), -2 * rule.width * cost, dtype)
    boundary = lengths.repeat(own.shape[1], axis=1)
    for start in range(0, len(theirs), 64):
        ends = _build_match_bitmasks(own, theirs[start : start + 64])
        pos_deltas, neg_deltas = _compute_myers_deltas(ends, boundary)
        ends[1:] &= ends[:-1] << 1 | (own[:-1] == theirs[start - 1] if start else 0)
        # Of two adjacent end positions, prefer the later one unless it costs an extra edit.
        ends &= ~((ends & ~pos_deltas) >> 1 | ends << 1 & pos_deltas)
        cells = np.flatnonzero(ends != 0)
        bits = ends.take(cells)
        while len(cells):
            prefix = bits ^ (bits - 1)
            num_pos, num_neg = (
                np.bitwise_count(deltas.take(cells) & prefix)
                for deltas in (pos_deltas, neg_deltas)
            )
            slack = -cost * (boundary[1:].take(cells) + num_pos - num_neg)
            source_lengths = np.bitwise_count(prefix) + dtype(start)
            for table, value in zip(
                best, (slack, slack + gain * source_lengths), strict=True
            ):
                table[cells] = np.maximum(table.take(cells), value)
            bits &= ~prefix
            cells, bits = cells[bits != 0], bits[bits != 0]
        boundary[0] += 64
        boundary[1:] += np.bitwise_count(pos_deltas).astype(dtype) - np.bitwise_count(
            neg_deltas
        )
    best = best.reshape(2, *own.shape)
    best[0] += gain * lengths[1:]
    return best


def _aligns(
    own: np.ndarray, theirs: np.ndarray, rule: ContextMatchCriteria
) -> np.ndarray:
    """Check whether each context pair has a span around the seed that meets the length and identity thresholds."""
    sides = (
        np.ascontiguousarray(_split_sides(codes, rule.radius)).reshape(rule.radius, -1)
        for codes in (own, theirs)
    )
    slack_tables = _compute_edit_slack(*sides, rule).reshape(2, rule.radius, 2, -1)
    return (
        _fits_edit_budget(np.concatenate(slack_tables, axis=-1), rule)
        .reshape(2, -1)
        .any(axis=0)
    )


def _passes_unpaired_word_filter(
    may_end: np.ndarray, is_paired: np.ndarray, rule: ContextMatchCriteria
) -> np.ndarray:
    """Check whether a passage fits the edit budget at one edit per unpaired word. May overwrite both 0/1 arrays."""
    gain, cost = rule.edit_rate.as_integer_ratio()
    # The other side cannot offset this deficit. Larger ones are masked, so a narrow dtype can safely overflow.
    deficit_limit = gain * (rule.radius + rule.seed_words) + 1
    dtype = np.min_scalar_type(-max(deficit_limit, cost, rule.radius) - 1)
    thresholds = (cost - gain) * np.arange(1, rule.radius + 1)[
        :, None, None
    ] - deficit_limit
    slack = _accumulate_in_place(
        np.add, is_paired.view(np.int8).astype(dtype, copy=False)
    )
    may_end &= (slack > (thresholds // cost).astype(dtype)).view(np.uint8)
    slack *= cost
    slack -= thresholds.astype(dtype)
    slack *= may_end.view(np.int8)
    slack -= deficit_limit
    return _fits_edit_budget(slack, rule)


def _count_prior_occurrences(sides: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each word along the last axis."""
    positions = np.arange(sides.shape[-1], dtype=_CODE_DTYPE)
    keys = np.sort(sides.astype(np.uint32) << 16 | positions).reshape(
        -1, len(positions)
    )
    run_starts = np.zeros(keys.shape, _CODE_DTYPE)
    counts = np.empty(sides.size, _CODE_DTYPE)
    run_starts[:, 1:] = ((keys[:, 1:] ^ keys[:, :-1]) > 0xFFFF) * positions[1:]
    flat_indices = (keys & 0xFFFF) + np.arange(0, sides.size, len(positions))[:, None]
    counts[flat_indices.ravel()] = (
        positions - np.maximum.accumulate(run_starts, axis=-1)
    ).ravel()
    return counts.reshape(sides.shape)


def _compute_hash_slots(codes: np.ndarray, radius: int) -> np.ndarray:
    """Compute two hash slots per context, side and distance from the seed. Padding maps to slot 0.

    The first hashes the bigram of a word and its inner neighbour. The second hashes a word with its occurrence count
    closer to the seed, so a prefix shares as many of these slots with a source as an alignment could match, even
    when words repeat.
    """
    words, bigrams = (
        _split_sides(x, radius).T.copy()
        for x in (codes, codes[:, :-1] * _CODE_HASH_MULTIPLIER + 2 * codes[:, 1:])
    )
    slots = np.stack(
        [bigrams, words + 2 * _count_prior_occurrences(words) * (words | 1)], axis=1
    )
    slots[:, :, 1] ^= _CODE_HASH_MULTIPLIER
    slots &= _SLOTS_PER_KIND - 1
    slots[:, 1] += _SLOTS_PER_KIND
    # The word adjacent to the seed can end a passage regardless of its neighbour in the source.
    slots[:, 0, :, 0] = slots[:, 1, :, 0]
    return (slots + 1) * (words != 0)[:, None]


def _split_into_batches(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / size)) if len(rows) else []


class _TileTree:
    """Hierarchical bitmap index over tiles of consecutive contexts. Each tile records which members occupy each slot.

    A level-n tile covers `_TILE_FANOUT ** n` contexts, so level-0 tiles are individual contexts.
    """

    def __init__(self, codes: np.ndarray, rule: ContextMatchCriteria) -> None:
        self.rule, self.tables = rule, {}
        self.slots = np.concatenate(
            [
                _compute_hash_slots(batch, rule.radius)
                for batch in _split_into_batches(codes, _ROWS_PER_STEP)
            ]
        )
        for level in range(1, _TREE_LEVELS + 1):
            num_tiles = math.ceil(len(codes) / _TILE_FANOUT**level)
            table = self.tables[level] = np.zeros(
                (num_tiles, 2 * _SLOTS_PER_KIND + 1), _MEMBER_MASK_DTYPE
            )
            for start, offset in product(
                range(0, num_tiles, _TILES_PER_STEP), range(_TILE_FANOUT)
            ):
                members = slice(
                    start * _TILE_FANOUT + offset,
                    (start + _TILES_PER_STEP) * _TILE_FANOUT,
                    _TILE_FANOUT,
                )
                bit = _MEMBER_MASK_DTYPE.type(1 << offset)
                if level == 1:
                    slots = self.slots[members]
                    flat_indices = self._cells(
                        slots, start + np.arange(len(slots))
                    ).ravel()
                    table.ravel()[flat_indices] = table.take(flat_indices) | bit
                else:
                    occupied = self.tables[level - 1][members] != 0
                    table[start : start + len(occupied)] |= occupied * bit
            table[:, 0] = 0

    @staticmethod
    def _cells(slots: np.ndarray, tile_ids: np.ndarray) -> np.ndarray:
        return slots + (tile_ids * (2 * _SLOTS_PER_KIND + 1))[:, None, None, None]

    def likely(self, pairs: np.ndarray, level: int) -> np.ndarray:
        """Expand (context, tile) pairs into the (context, member) pairs that may align."""
        context_ids, tile_ids = pairs.T
        member_masks = self.tables[level].take(
            self._cells(self.slots.take(context_ids, axis=0), tile_ids)
        )
        flags = np.unpackbits(
            member_masks.transpose(1, 3, 2, 0).copy().view(np.uint8), bitorder="little"
        )
        passes = _passes_unpaired_word_filter(
            *flags.reshape(2, self.rule.radius, 2, -1), self.rule
        )
        pair_indices, offsets = np.divmod(np.flatnonzero(passes), _TILE_FANOUT)
        return np.column_stack(
            [context_ids[pair_indices], tile_ids[pair_indices] * _TILE_FANOUT + offsets]
        )


def _dequeue_pairs(
    queue: np.ndarray, attempts: np.ndarray, ready: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next pairs for each `ready` context, and the remaining queue.

    A context's quota grows with its `attempts`, which is updated in place.
    """
    bounds = group_bounds(queue[:, 0])
    context_ids = queue[bounds[:-1], 0]
    n_ready = max(np.count_nonzero(ready[context_ids]), 1)
    quotas = (
        np.clip(
            attempts[context_ids] // 3,
            _MIN_PAIRS_PER_ROUND // n_ready,
            _MAX_PAIRS_PER_ROUND // n_ready,
        )
        + 1
    )
    quotas = np.minimum(quotas, np.diff(bounds)) * ready[context_ids]
    attempts[context_ids] += quotas
    selected = np.zeros(len(queue), bool)
    selected[expand_ranges(bounds[:-1], quotas)] = True
    return queue.compress(selected, axis=0), queue.compress(~selected, axis=0)


def _find_overlapping_tiles(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a (context, tile) pair for each tile of `size` rows that overlaps the context's search range."""
    counts = ((ends - 1) // size + 1 - starts // size) * (starts < ends)
    return np.column_stack(
        [
            np.repeat(np.arange(len(starts)), counts),
            expand_ranges(starts // size, counts),
        ]
    )


def _find_first_matches(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: ContextMatchCriteria
) -> np.ndarray:
    """For each context i, return the first row in `starts[i]:ends[i]` that it aligns with, or -1.

    Each context traverses the tree depth first, with one queue per level. Aligning a few pairs takes as long as
    aligning a hundred, so all contexts advance together in batched calls.
    """
    tree = _TileTree(codes, rule)
    sources = np.full(len(codes), -1)
    # Start each range with small tiles, because near-duplicates of a text all match within the first few rows.
    queues, bounds = [np.zeros((0, 2), np.int64)], [starts]
    for level in range(1, _TREE_LEVELS + 1):
        tile_size = _TILE_FANOUT**level
        bounds.append(
            ends
            if level == _TREE_LEVELS
            else np.minimum((bounds[-1] // tile_size + 2) * tile_size, ends)
        )
        queues.append(_find_overlapping_tiles(*bounds[-2:], tile_size))
    attempts = np.zeros((len(queues), len(codes)), np.int64)
    while any(map(len, queues)):
        for level in range(_TREE_LEVELS, 0, -1):
            ready = np.ones(len(codes), bool)
            tile_size = _TILE_FANOUT ** (level - 1)
            for lower_queue in queues[:level]:
                ready[lower_queue[:, 0]] = False
            pairs, queues[level] = _dequeue_pairs(queues[level], attempts[level], ready)
            if not len(pairs):
                continue
            candidates = np.concatenate(
                [
                    tree.likely(batch, level)
                    for batch in _split_into_batches(pairs, _PAIRS_PER_CALL)
                ]
            )
            context_ids = candidates[:, 0]
            tile_starts = candidates[:, 1] * tile_size
            in_range = (tile_starts >= bounds[level - 1][context_ids]) & (
                tile_starts < ends[context_ids]
            )
            queues[level - 1] = np.concatenate(
                [queues[level - 1], candidates.compress(in_range, axis=0)]
            )
        pairs, queues[0] = _dequeue_pairs(queues[0], attempts[0], sources < 0)
        if len(pairs):
            aligned = np.concatenate(
                [
                    batch[_aligns(*codes[batch.T], rule)]
                    for batch in _split_into_batches(pairs, _PAIRS_PER_CALL)
                ]
            )
            matched_ids, first_indices = np.unique(aligned[:, 0], return_index=True)
            sources[matched_ids] = aligned[first_indices, 1]
            queues = [
                queue.compress(sources[queue[:, 0]] < 0, axis=0) for queue in queues
            ]
    return sources


def _compute_group_ids(rows: pa.Table) -> np.ndarray:
    sizes = np.diff(group_bounds(*rows.select(_GROUP_KEYS).columns))
    return np.repeat(np.arange(len(sizes)), sizes)


def _unpack_codes_and_groups(
    rows: pa.Table, rule: ContextMatchCriteria
) -> tuple[np.ndarray, np.ndarray]:
    packed = (
        rows["context"]
        .combine_chunks()
        .cast(pa.binary(rule.width * _CODE_DTYPE.itemsize))
    )
    codes = np.frombuffer(
        packed.buffers()[1], _CODE_DTYPE, (packed.offset + len(rows)) * rule.width
    )
    return codes.reshape(-1, rule.width)[packed.offset :], _compute_group_ids(rows)


def _deduplicate_contexts(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the first row and the row count of each distinct context in a group.

    `last_asker` is the minimum int64 value if none of a context's rows is a query.
    """
    groups = _compute_group_ids(rows)
    keys = np.asarray(rows["key"])
    last_query_ids = np.asarray(rows["last_asker"].fill_null(np.iinfo(np.int64).min))
    order = np.argsort(keys, kind="stable")
    bounds = group_bounds(keys[order], groups[order])
    first_indices = order[bounds[:-1]]
    last_query_ids = np.maximum.reduceat(last_query_ids[order], bounds[:-1])
    row_order = np.argsort(first_indices)
    distinct = rows.drop_columns("last_asker").take(first_indices[row_order])
    return (
        distinct.append_column("last_asker", [last_query_ids[row_order]]),
        np.diff(bounds)[row_order],
    )


def _filter_candidate_batches(
    rule: ContextMatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, counts in map(
        _deduplicate_contexts, rebatch_by_group(batches, _GROUP_KEYS, _ROWS_PER_SEARCH)
    ):
        yield from rows.take(_find_candidate_rows(rows, counts, rule)).to_batches()


def _search_batches(
    rule: ContextMatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_group(
        _filter_candidate_batches(rule, batches), _GROUP_KEYS, _ROWS_PER_SEARCH
    ):
        codes, groups = _unpack_codes_and_groups(rows, rule)
        keys, doc_ids, positions = (
            np.asarray(rows[name]) for name in ("key", "doc_id", "position")
        )
        # For each context, search the rows of its group that precede the last document querying it.
        ranks = np.searchsorted(
            np.unique(doc_ids), [doc_ids, np.asarray(rows["last_asker"])]
        )
        ranks += groups * (len(rows) + 1)
        sources = _find_first_matches(
            codes, np.searchsorted(groups, groups), np.searchsorted(*ranks), rule
        )
        query_idx = np.flatnonzero(sources >= 0)
        src_idx = sources[sources >= 0]
        if len(query_idx):
            matches = {
                "key": keys[query_idx],
                "source_doc_id": doc_ids[src_idx],
                "source_position": positions[src_idx],
            }
            yield pa.record_batch(matches)


def _collect_seed_positions(
    shared_seeds: DataFrame, query_seeds: DataFrame
) -> DataFrame:
    """Collect each document's occurrences of seeds queried by it or a later document, as one array per field."""
    last_queries = query_seeds.groupBy("seed").agg(F.max("doc_id").alias("last_asker"))
    sources = lookup_seed_occurrences(shared_seeds, last_queries).filter(
        "doc_id <= last_asker"
    )
    combined = sources.unionByName(
        query_seeds.withColumn("asks", lit(True)), allowMissingColumns=True
    ).repartition("doc_id")
    occurrences = combined.groupBy("doc_id", "position", "seed").agg(
        F.max("asks").alias("asks"),
        (F.max("count") > CONTEXTS_PER_BLOCK).alias("crowded"),
    )
    per_doc = occurrences.groupBy("doc_id").agg(
        collect_list(struct(*_OCCURRENCE_FIELDS)).alias("places")
    )
    return per_doc.select("doc_id", *(f"places.{name}" for name in _OCCURRENCE_FIELDS))


def _assign_block_pairs(contexts: DataFrame) -> DataFrame:
    """Deduplicate contexts, keeping the first occurrence, and assign them to block pairs.

    Each context is replicated to one `cell` per other block of its seed, so any two of a seed's contexts share a cell.
    """
    first = F.min(struct("doc_id", "position")).alias("first")
    last = F.max("last_asker").alias("last_asker")
    deduped = contexts.groupBy("seed", "context").agg(first, last)
    deduped = materialize_and_free_shuffle(
        deduped.select("seed", "context", "first.*", "last_asker")
    )
    counts = materialize_and_free_shuffle(deduped.groupBy("seed").count())
    if counts.count() <= MOST_BROADCAST_SEEDS:
        with_counts = deduped.join(broadcast(counts), "seed")
    else:
        with_counts = salted_join(deduped, counts, ["seed"], "context", counts=counts)
    num_blocks = greatest(ceil(col("count") / CONTEXTS_PER_BLOCK), lit(2))
    with_block = with_counts.withColumn("own", pmod(xxhash64("context"), num_blocks))
    paired = with_block.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    ).filter("own != other")
    return paired.select(
        *deduped.columns,
        (least("own", "other") * num_blocks + greatest("own", "other")).alias("cell"),
    )


def match_contexts(
    texts: DataFrame,
    shared_seeds: DataFrame,
    query_seeds: DataFrame,
    rule: ContextMatchCriteria,
) -> DataFrame:
    """Match each query seed to its earliest occurrence in `shared_seeds` that lies within a matching passage.

    Returns the matched seeds with `source_doc_id` and `source_position`. Contexts overlap, so they are larger than the
    texts in total. They are shuffled in waves, each with a subset of the seeds and about twice the texts' word count.
    """
    docs = materialize_and_free_shuffle(
        _encode_words(texts, rule.radius).join(
            _collect_seed_positions(shared_seeds, query_seeds), "doc_id"
        )
    )
    context_bytes = rule.width * _CODE_DTYPE.itemsize
    # If several texts share an id, a position from one can be out of bounds in another.
    contexts = (
        docs.select("doc_id", "codes", inline(arrays_zip(*_OCCURRENCE_FIELDS)))
        .filter(
            col("position") * _CODE_DTYPE.itemsize + context_bytes <= length("codes")
        )
        .withColumn(
            "context",
            substring(
                "codes", col("position") * _CODE_DTYPE.itemsize + 1, context_bytes
            ),
        )
        .selectExpr(
            "seed",
            "context",
            "doc_id",
            "position",
            "if(asks, doc_id, null) as last_asker",
            "crowded",
        )
    )
    non_skewed = (
        contexts.filter("not crowded").drop("crowded").withColumn("cell", lit(0))
    )
    cells = non_skewed.unionByName(_assign_block_pairs(contexts.filter("crowded")))
    num_contexts, num_words = docs.agg(
        F.sum(F.size("seed")), F.sum(length("codes")) / _CODE_DTYPE.itemsize
    ).first()
    num_waves = (
        math.ceil(num_contexts * rule.width / max(2 * num_words, LEAST_WORDS_PER_WAVE))
        if num_contexts
        else 1
    )

    def search_wave(wave: int) -> DataFrame:
        rows = spread(
            cells.filter(pmod("seed", lit(num_waves)) == wave), "seed", "cell"
        )
        rows = rows.sortWithinPartitions(
            "seed", "cell", "doc_id", "position"
        ).withColumn("key", xxhash64("context"))
        return materialize_and_free_shuffle(
            rows.mapInArrow(
                partial(_search_batches, rule),
                "key bigint, source_doc_id bigint, source_position int",
            )
        )

    earliest_source = F.min(struct("source_doc_id", "source_position")).alias("first")
    matches = union_all(map(search_wave, range(num_waves)))
    sources = matches.groupBy("key").agg(earliest_source).select("key", "first.*")
    queries = contexts.filter("last_asker is not null").withColumn(
        "key", xxhash64("context")
    )
    queries = bloom_prefilter(
        queries.select("doc_id", "position", "seed", "key"), matches, "key"
    )
    return (
        salted_join(materialize_and_free_shuffle(queries), sources, ["key"], "doc_id")
        .filter("source_doc_id < doc_id")
        .drop("key")
    )
