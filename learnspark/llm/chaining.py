"""Collinear chaining of the seed matches between a document and one of its sources."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Anchor(NamedTuple):
    """A match of `length` words, at `start` in the document and `source_start` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class _MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries over (score, anchor index) entries at positions 1 to `size`."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int) -> None:
        self.nodes = [self.NOTHING] * (size + 1)

    def offer(self, pos: int, entry: tuple[float, int]) -> None:
        while pos < len(self.nodes) and self.nodes[pos] < entry:
            self.nodes[pos] = entry
            pos += pos & -pos

    def best_up_to(self, pos: int) -> tuple[float, int]:
        best = self.NOTHING
        while pos:
            if self.nodes[pos] > best:
                best = self.nodes[pos]
            pos &= pos - 1
        return best


def chain_scores(
    anchors: Sequence[Anchor], gap_penalty: float
) -> tuple[list[float], list[int]]:
    """Return the best score and predecessor index (or -1) of a chain ending at each anchor. `anchors` must be sorted.

    A chain's score is the sum of its anchor lengths minus `gap_penalty` per word skipped in either sequence. The
    penalty splits into one term for the earlier anchor and one for the later, so the best predecessor is a prefix
    maximum over source positions among the anchors behind the sweep line. Runs in O(n log n).
    """
    ends = [anchor.end for anchor in anchors]
    source_ends = [anchor.source_end for anchor in anchors]
    positions = sorted(set(source_ends))
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(positions))
    scores = []
    predecessors = []
    for start, source_start, length in anchors:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            adjusted_score = scores[index] + gap_penalty * (
                ends[index] + source_ends[index]
            )
            tree.offer(
                bisect_right(positions, source_ends[index]), (adjusted_score, index)
            )
        adjusted_score, index = tree.best_up_to(bisect_right(positions, source_start))
        gain = adjusted_score - gap_penalty * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def best_chains(
    anchors: Sequence[Anchor], gap_penalty: float
) -> Iterator[list[Anchor]]:
    """Partition the anchors into collinear chains, yielding the highest-scoring first."""
    anchors = sorted(anchors)
    scores, predecessors = chain_scores(anchors, gap_penalty)
    unassigned = set(range(len(anchors)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]
