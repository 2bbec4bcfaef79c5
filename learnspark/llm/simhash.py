"""Near-duplicate detection with SimHash (Charikar, 2002), using pivot distance tables to find similar fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, xxhash64

from learnspark.llm.components import connected_components, label_duplicate_groups
from learnspark.llm.frames import unpack_row, pack_row
from learnspark.llm.pivots import CELL_ROWS, find_hamming_edges
from learnspark.operators.ranking import top_n_per_group
from learnspark.session import materialize_and_free_shuffle

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # Lowercasing and splitting bytes uses ASCII rules only, as the fingerprint definition requires.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
    )
    digests = b"".join(
        [xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in shingles]
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is lowercased (A to Z only) and split on ASCII whitespace. Repeated shingles count each time. A text with
    fewer than `shingle_words` words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the connected component) for each row.

    Fingerprints match if their Hamming distance is at most `max_distance`. They are deduplicated before the search,
    so even a large group of exact duplicates adds only one row. Null and empty texts have fingerprint 0 and are
    matched normally. Rows that share an id are treated as one document. Rows with a null id match nothing and have
    a null component. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize_and_free_shuffle(
        docs.select(col("doc_id").cast("bigint"), fingerprint)
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("count")
    )
    originals = materialize_and_free_shuffle(distinct.filter("node is not null"))
    components = connected_components(
        find_hamming_edges(originals, max_distance, cell_rows), "node", "root"
    )
    return label_duplicate_groups(
        fingerprints, "fingerprint", originals, components
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group, choosing the smallest id. All rows with a null id are kept."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter("doc_id > component_id").select("doc_id").distinct()
    packed_rows = docs.filter("doc_id is not null").select(
        "doc_id", xxhash64("text").alias("digest"), pack_row()
    )
    deduplicated = top_n_per_group(packed_rows, ["doc_id"], ["digest"], 1).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return unpack_row(deduplicated).union(docs.filter("doc_id is null"))
