"""Word and byte-pair encoding (BPE) tokenizers for chunking."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from learnspark.functions.text import text_lots
from learnspark.sources import storage

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The published pre-tokenization regex for this type of vocabulary, applied before the BPE merges.
BYTE_PAIR_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer(NamedTuple):
    """`split` turns text into an array of tokens; `glue` is the separator that joins them back into text."""

    split: Callable[[Column], Column]
    glue: str


WORDS = Tokenizer(lambda text: F.split(text, r"(?U)\s+"), " ")


def byte_pair_tokenizer(
    spark: SparkSession, vocab_path: str | None = None
) -> Tokenizer:
    """Build a BPE tokenizer from a tiktoken rank file, by default the 50k vocabulary in TOKENIZER_DIR.

    Tokens are byte sequences and may contain only part of a multi-byte character.
    """
    if vocab_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a vocabulary, or name its folder in TOKENIZER_DIR"
            )
        vocab_path = "file:" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
    storage.require_path(spark, vocab_path, "tokenizer vocabulary")
    entries = map(bytes.split, storage.read_bytes(spark, vocab_path).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    lengths_by_rank = np.zeros(max(ranks.values()) + 1, np.int32)
    lengths_by_rank[list(ranks.values())] = list(map(len, ranks))

    @arrow_udf("array<binary>")
    def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        encoding = tiktoken.Encoding(
            "chunks",
            pat_str=BYTE_PAIR_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        yield from tokenize_batches(
            batches, lambda text: lengths_by_rank[encoding.encode_ordinary(text)]
        )

    return Tokenizer(lambda text: tokenize_udf(text).cast("array<string>"), "")


def tokenize_batches(
    batches: Iterator[pa.Array], get_token_lengths: Callable[[str], np.ndarray]
) -> Iterator[pa.Array]:
    """Split each text into binary tokens. Yields small batches because tokens use far more memory than the text."""
    for texts in chain.from_iterable(map(text_lots, batches)):
        token_lengths = list(map(get_token_lengths, texts))
        # Tokens are views into the UTF-8 text buffer; their offsets are the cumulative sum of their byte lengths.
        token_offsets = np.concatenate([[0], *token_lengths]).cumsum().astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(token_offsets),
            pa.py_buffer("".join(texts).encode()),
        ]
        list_offsets = np.cumsum([0, *map(len, token_lengths)], dtype=np.int32)
        yield pa.ListArray.from_arrays(
            list_offsets,
            pa.Array.from_buffers(pa.binary(), len(token_offsets) - 1, buffers),
        )
