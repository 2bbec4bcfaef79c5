"""Text embeddings, computed with any encoder callable that accepts a list of texts."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from learnspark.functions.text import WHITE_SPACE, text_lots
from learnspark.operators.vectors import to_list_column

TextEncoder = Callable[[list[str]], np.ndarray | Sequence[Sequence[float]]]

EMBEDDING_DIM = 256
ENCODER_BATCH_SIZE = 1024


def hashed_bag_of_words(texts: list[str]) -> np.ndarray:
    """Encode texts offline as L2-normalized counts of hashed, lowercased words.

    Each word is hashed into two buckets, so two different words almost never get the same vector.
    A text with no words gets a zero vector.
    """
    token_lists = pc.split_pattern_regex(
        pa.array([text.lower() for text in texts], pa.string()), f"[{WHITE_SPACE}]+"
    )
    words = pc.list_flatten(token_lists).dictionary_encode()
    vocabulary = words.dictionary.to_pylist()
    word_indices = np.asarray(words.indices)
    hashes = np.array([zlib.crc32(word.encode()) for word in vocabulary])[word_indices]
    is_word = np.array([word != "" for word in vocabulary])[word_indices]
    row_offsets = np.asarray(pc.list_parent_indices(token_lists)) * EMBEDDING_DIM
    buckets = np.concatenate(
        [
            row_offsets + hashes % EMBEDDING_DIM,
            row_offsets + (hashes >> 16) % EMBEDDING_DIM,
        ]
    )
    counts = np.bincount(
        buckets, np.tile(is_word, 2), len(texts) * EMBEDDING_DIM
    ).reshape(len(texts), EMBEDDING_DIM)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


def embed(text: Column | str, encoder: TextEncoder = hashed_bag_of_words) -> Column:
    """Return the embedding of each text as an array of floats. Null is treated as an empty string."""

    @arrow_udf("array<float>")
    def embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chain.from_iterable(map(text_lots, batches)):
            for start in range(0, len(texts), ENCODER_BATCH_SIZE):
                yield to_list_column(
                    np.asarray(
                        encoder(texts[start : start + ENCODER_BATCH_SIZE]), np.float32
                    )
                )

    return embed_udf(text)
