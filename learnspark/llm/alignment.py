"""Word-level alignment that turns a chain of anchors into passages with exact boundaries and edit counts."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise, product
from typing import NamedTuple

from learnspark.llm.chaining import Anchor

# A gap between two anchors that needs more edits than this ends the passage.
MAX_GAP_EDITS = 20
# Stop extending after this many edits without a score improvement.
MAX_STALLED_EDITS = 5


class Alignment(NamedTuple):
    """An alignment of words `start:end` to source words `source_start:source_end` with at most `edits` word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        max_len = max(self.end - self.start, self.source_end - self.source_start)
        return (max_len - self.edits) / max_len


def _wavefronts(a: Sequence[int], b: Sequence[int]) -> Iterator[dict[int, int]]:
    """For each edit count, yield the furthest i per diagonal d where a[:i] aligns with b[:i + d] (Ukkonen, 1985)."""
    len_a = len(a)
    len_b = len(b)
    min_diagonal = 0
    starts = [0]
    while True:
        wavefront = {}
        for diagonal, i in enumerate(starts, min_diagonal):
            if -len_a <= diagonal <= len_b:
                limit = len_a if len_a + diagonal < len_b else len_b - diagonal
                while i < limit and a[i] == b[i + diagonal]:
                    i += 1
                wavefront[diagonal] = i if i < limit else limit
        yield wavefront
        advanced = [i + 1 for i in wavefront.values()]
        min_diagonal = min(wavefront) - 1
        starts = map(
            max, [*advanced, 0, 0], [0, *advanced, 0], [0, 0, *wavefront.values()]
        )


def edit_distance(a: Sequence[int], b: Sequence[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_edits`."""
    if abs(len(a) - len(b)) > max_edits:
        return None
    for edits, wavefront in enumerate(islice(_wavefronts(a, b), max_edits + 1)):
        if wavefront.get(len(b) - len(a)) == len(a):
            return edits
    return None


def extend(
    a: Sequence[int], b: Sequence[int], min_identity: float
) -> tuple[int, int, int]:
    """Return the lengths and edit count of the highest-scoring prefix alignment.

    Extending past an edit only improves the score if the surrounding words meet `min_identity`.
    """
    best = (0, 0, 0)
    best_score = 0.0
    gain = max(1 - min_identity, 1e-9)
    for edits, wavefront in enumerate(_wavefronts(a, b)):
        for diagonal, i in (
            wavefront.items()
            if max(wavefront.values()) * gain - edits > best_score
            else ()
        ):
            score = min(i, i + diagonal) * gain - edits
            if score > best_score:
                best, best_score = (i, i + diagonal, edits), score
        if (
            edits >= best[2] + MAX_STALLED_EDITS
            or min(len(a), len(b)) * gain - (edits + 1) <= best_score
        ):
            break
    return best


def _align_chain_segments(
    words: Sequence[int], source: Sequence[int], chain: Sequence[Anchor]
) -> Iterator[Alignment]:
    """Align the anchors and the gaps between them, splitting the chain at gaps that exceed `MAX_GAP_EDITS`."""
    segment = None
    for anchor in chain:
        doc_span = words[anchor.start : anchor.end]
        source_span = source[anchor.source_start : anchor.source_end]
        edits = (
            0
            if doc_span == source_span
            else sum(map(operator.ne, doc_span, source_span))
        )
        if segment:
            gaps = (
                words[segment.end : anchor.start],
                source[segment.source_end : anchor.source_start],
            )
            if (gap_edits := edit_distance(*gaps, MAX_GAP_EDITS)) is not None:
                segment = segment._replace(
                    end=anchor.end,
                    source_end=anchor.source_end,
                    edits=segment.edits + gap_edits + edits,
                )
                continue
            yield segment
        segment = Alignment(
            anchor.start, anchor.end, anchor.source_start, anchor.source_end, edits
        )
    if segment:
        yield segment


def _find_extension_endpoints(
    a: Sequence[int], b: Sequence[int], min_words: int, min_identity: float
) -> list[tuple[int, int, int]]:
    """Return the lengths and edit counts of increasingly long prefix alignments.

    Alignments that contain edits must end in two matching words.
    """
    endpoints = [(0, 0, 0)]
    longest = 0
    b_bigrams = set(pairwise(b))
    last_match_end = next(
        (i for i in range(len(a), 1, -1) if (a[i - 2], a[i - 1]) in b_bigrams), 0
    )
    for edits, wavefront in enumerate(_wavefronts(a, b)):
        for diagonal, i in wavefront.items():
            j = i + diagonal
            if (
                i > longest
                and j > 0
                and a[i - 1] == b[j - 1]
                and a[max(0, i - 2) : i] == b[max(0, j - 2) : j]
            ):
                endpoints.append((longest := i, j, edits))
        # The rest of a short passage contributes at most the edit budget of a minimum-length passage.
        if longest >= last_match_end or edits >= (
            min_words + max(wavefront.values())
        ) * (1 - min_identity):
            break
    return endpoints


def _extend_alignment(
    segment: Alignment, left: tuple[int, int, int], right: tuple[int, int, int]
) -> Alignment:
    source_bounds = segment.source_start - left[1], segment.source_end + right[1]
    return Alignment(
        segment.start - left[0],
        segment.end + right[0],
        *source_bounds,
        segment.edits + left[2] + right[2],
    )


def _extend_to_passage(
    words: Sequence[int],
    source: Sequence[int],
    segment: Alignment,
    min_words: int,
    min_identity: float,
    max_extension: int,
) -> Alignment | None:
    """Extend a segment into a passage. If it is still too short, spend its unused edit budget on the extensions."""

    def meets_thresholds(alignment: Alignment) -> bool:
        return (
            alignment.end - alignment.start >= min_words
            and alignment.identity >= min_identity
        )

    start, end, source_start, source_end, _ = segment
    left = (
        words[max(0, start - max_extension) : start][::-1],
        source[max(0, source_start - max_extension) : source_start][::-1],
    )
    right = (
        words[end : end + max_extension],
        source[source_end : source_end + max_extension],
    )
    if meets_thresholds(
        alignment := _extend_alignment(
            segment, extend(*left, min_identity), extend(*right, min_identity)
        )
    ):
        return alignment
    endpoints = (
        _find_extension_endpoints(*side, min_words, min_identity)
        for side in (left, right)
    )
    candidates = (_extend_alignment(segment, *ends) for ends in product(*endpoints))
    return max(
        filter(meets_thresholds, candidates),
        key=lambda x: x.end - x.start - 2 * x.edits,
        default=None,
    )


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_words: int,
    min_identity: float,
    max_extension: int,
) -> list[Alignment]:
    """Return the alignments along a chain that meet `min_words` and `min_identity`.

    Each is extended by up to `max_extension` words at both ends. A spurious anchor can push a segment below the
    identity threshold, so anchors not covered by a passage are retried individually.
    """
    valid_anchors = [
        anchor
        for anchor in chain
        if anchor.end <= len(words) and anchor.source_end <= len(source)
    ]

    def align_anchors(anchors: Sequence[Anchor]) -> Iterator[Alignment]:
        for segment in _align_chain_segments(words, source, anchors):
            if passage := _extend_to_passage(
                words, source, segment, min_words, min_identity, max_extension
            ):
                yield passage

    passages = list(align_anchors(valid_anchors))
    for anchor in valid_anchors if len(valid_anchors) > 1 else ():
        if not any(
            passage.start <= anchor.start and anchor.end <= passage.end
            for passage in passages
        ):
            passages += align_anchors([anchor])
    return passages
