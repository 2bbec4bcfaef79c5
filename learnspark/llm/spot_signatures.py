"""Document fingerprints from spot signatures (Theobald et al., 2008), using only DataFrame operations.

A spot signature is a stop word (the anchor) followed by the next few content words. Anchors are frequent in prose
but rare in menus and tables, so the set of signatures represents the prose of a page.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    sha2,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

# The most common stop words in English, French, German and Spanish.
COMMON_WORDS = {
    "en": "a an and are as at be by for from in is it of on that the this to was with",
    "fr": "au avec dans de des du en est et la le les par pour que qui sur un une",
    "de": "als auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "es": "con de del el en es la las los para por que se un una y",
}
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSettings:
    """Spot signature parameters.

    A chain takes every `distance`-th content (non-anchor) word after an anchor, up to `chain_length` words.
    """

    anchors: tuple[str, ...] = tuple(
        sorted({word for words in COMMON_WORDS.values() for word in words.split()})
    )
    chain_length: int = 3
    distance: int = 1


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for every element of an array."""
    return transform(array(value), func)[0]


def spot_signatures(text: Column, settings: SpotSettings = SpotSettings()) -> Column:
    """Return the fingerprint of a full text: a sorted, non-empty array of distinct 64-bit signature hashes.

    Words are lowercased alphanumeric sequences, and chains are truncated at the end of the text. If a text has no
    anchors, a chain starts at every word. If it has no words, the text itself is hashed. Null is treated as empty.
    """
    text = coalesce(text, lit(""))
    offsets = range(
        settings.distance - 1,
        settings.distance * settings.chain_length,
        settings.distance,
    )

    def is_anchor(word: Column) -> Column:
        return word.isin(*settings.anchors)

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        return xxhash64(
            anchor, *(get(content_words, start + offset) for offset in offsets)
        )

    def build_signatures(words: Column) -> Column:
        def hash_chains(content_words: Column) -> Column:
            anchor_positions = array_compact(
                transform(words, lambda word, pos: when(is_anchor(word), pos))
            )
            # Anchor n is preceded by n anchors, so the next content word has index pos - n.
            anchored = transform(
                anchor_positions,
                lambda pos, n: hash_chain(get(words, pos), content_words, pos - n),
            )
            unanchored = transform(
                content_words, lambda _, pos: hash_chain(lit(""), content_words, pos)
            )
            chain_hashes = when(
                F.size(content_words) < F.size(words), anchored
            ).otherwise(unanchored)
            return when(F.size(words) > 0, chain_hashes).otherwise(
                array(xxhash64(text))
            )

        return _bind_once(F.filter(words, lambda word: ~is_anchor(word)), hash_chains)

    words = array_remove(split(lower(text), _NON_WORD_PATTERN), "")
    return sort_array(array_distinct(_bind_once(words, build_signatures)))


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes geometrically, so sets with similarity >= `threshold` are in the same or adjacent buckets."""
    return floor(log(size) / (1e-9 - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if their size ratio rules out reaching `threshold`."""
    sizes = F.size(left), F.size(right)
    jaccard = _bind_once(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return when(least(*sizes) / greatest(*sizes) >= threshold, jaccard).otherwise(0.0)


def digest(signatures: Column) -> Column:
    """Return the SHA-256 hex digest of a fingerprint."""
    return sha2(signatures.cast("string"), 256)


def fingerprint_documents(
    docs: DataFrame, settings: SpotSettings = SpotSettings()
) -> DataFrame:
    """Return `doc_id` and `signatures` for every input row, including rows with null or duplicate ids."""
    return docs.select(
        "doc_id", spot_signatures(col("text"), settings).alias("signatures")
    )
