"""Byte-pair encoding (BPE) token ids and token counts, using a published vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from learnspark.sources import storage
from learnspark.transcripts.tokens import BYTE_PAIR_PATTERN, DEFAULT_VOCABULARY

# Encoding time and stack usage scale poorly with word length, so texts are encoded in segments. Segments end at
# word boundaries, which leaves the tokens unchanged; only character runs over the limit are split in the middle.
MAX_SEGMENT_CHARS = 20_000
_SEGMENT_PATTERN = re.compile(
    rf".{{1,{MAX_SEGMENT_CHARS}}}(?:\Z|(?<=\S)(?=[ \t\r\n]))|.{{{MAX_SEGMENT_CHARS}}}",
    re.DOTALL,
)


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a byte-level tokenizer.

    Special token strings are encoded as ordinary text, and invalid UTF-8 bytes become replacement characters.
    """

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a tiktoken rank file, defaulting to the 50k vocabulary in TOKENIZER_DIR."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "Give the path of a vocabulary, or name its folder in TOKENIZER_DIR"
                )
            path = "file:" + os.path.abspath(
                os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            )
        storage.require_path(spark, path, "tokenizer vocabulary")
        entries = map(bytes.split, storage.read_bytes(spark, path).splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_document(self) -> int:
        """The end-of-document token id. It is one above the highest rank, so no text encodes to it."""
        return max(self.ranks.values()) + 1

    def encoder(self) -> Callable[[str | None], np.ndarray]:
        """Build a function that encodes text as token ids. Call once per task. Null text produces no tokens."""
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=BYTE_PAIR_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def encode(text: str | None) -> np.ndarray:
            segments = _SEGMENT_PATTERN.findall(text) if text else [""]
            return np.concatenate(
                [
                    encoding.encode_to_numpy(segment, disallowed_special=())
                    for segment in segments
                ]
            )

        return encode

    def token_count(self, text: Column | str) -> Column:
        @arrow_udf("bigint")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                yield pa.array(
                    [len(encode(text.as_py())) for text in texts], pa.int64()
                )

        return token_count(make_valid_utf8(text))

    def token_ids(self, text: Column | str) -> Column:
        @arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                yield pa.array(
                    [encode(text.as_py()).view(np.int32) for text in texts],
                    pa.list_(pa.int32()),
                )

        return token_ids(make_valid_utf8(text))
