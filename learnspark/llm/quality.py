"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Each word, character n-gram and word bigram is hashed to a learned embedding. A document is represented by the mean
of its embeddings, which a softmax layer maps to class probabilities. A bigram's hash is the difference of its word
hashes, so all immediately repeated words share one embedding and repetition is learned as a single feature. An
additional end-of-text embedding encodes text length through its weight in the mean.

The model is fitted on a bounded sample (`SampleLimits`). Scoring reads each full text once and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from learnspark.llm.training import (
    SampleLimits,
    fit_averaged,
    pack_arrays,
    sample_labelled,
    unpack_arrays,
)
from learnspark.llm.words import (
    TokenizedTexts,
    expand_ranges,
    reduce_segments,
    mix_hash64,
    iter_text_slices,
)
from learnspark.sources import storage

NUM_CLASSES = 2
END_OF_TEXT = 0
# The end-of-text marker counts as this many subwords.
END_OF_TEXT_WEIGHT = 100
VOCABULARY_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class QualitySettings:
    """Model size and SGD hyperparameters. Each shard trains for at least `epochs` passes and `min_steps` documents."""

    buckets: int = 1 << 17
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (3, 4)
    epochs: int = 5
    min_steps: int = 6_000
    learning_rate: float = 1.0
    seed: int = 42


class Subwords(NamedTuple):
    """Hashed subword features for a batch of texts.

    `words` holds each word's vocabulary index, and `pairs` the hash bucket of the bigram ending at that word.
    `text_bounds` holds each text's offsets into both. `word_bounds` holds each distinct word's offsets into `buckets`.
    """

    text_bounds: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    word_bounds: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, bucket_count: int, ngram_sizes: np.ndarray
    ) -> Subwords:
        """Extract features, computing n-grams once per distinct word, padded with the boundary markers `<` and `>`."""
        tokens = TokenizedTexts(texts)
        encoded = tokens.spellings().dictionary_encode()
        padded = TokenizedTexts(
            pc.binary_join_element_wise(
                "<", encoded.dictionary.cast(pa.string()), ">", ""
            )
        )
        char_offsets = padded.character_starts()
        word_char_bounds = np.searchsorted(char_offsets, padded.text_bounds)
        ngram_counts = np.maximum(
            np.diff(word_char_bounds) - ngram_sizes[:, None] + 1, 0
        )
        bounds = np.append(0, np.cumsum(1 + ngram_counts.sum(axis=0)))
        hashes = np.empty(bounds[-1], np.uint64)
        write_offsets = bounds[:-1] + 1
        hashes[bounds[:-1]] = mix_hash64(padded.hashes)
        for size, count in zip(ngram_sizes, ngram_counts, strict=True):
            starts = expand_ranges(word_char_bounds[:-1], count)
            hashes[expand_ranges(write_offsets, count)] = padded.hash_bytes(
                char_offsets[starts], char_offsets[starts + size]
            )
            write_offsets += count
        prev_hashes = np.roll(tokens.hashes, 1) * tokens.follows()
        bigrams, buckets = (
            1 + (h % (bucket_count - 1)).astype(np.int32)
            for h in (tokens.hashes - prev_hashes, hashes)
        )
        return cls(tokens.bounds, encoded.indices.to_numpy(), bigrams, bounds, buckets)

    def means(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean of each text's feature embeddings."""
        word_sums = reduce_segments(
            np.add, embeddings.take(self.buckets, axis=0), self.word_bounds
        )
        sums = reduce_segments(
            np.add,
            word_sums.take(self.words, axis=0) + embeddings.take(self.pairs, axis=0),
            self.text_bounds,
        )
        counts = reduce_segments(
            np.add, np.diff(self.word_bounds)[self.words] + 1, self.text_bounds
        )
        return (sums + END_OF_TEXT_WEIGHT * embeddings[END_OF_TEXT]) / (
            counts + END_OF_TEXT_WEIGHT
        )[:, None]

    def bag(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct buckets and their weights in its mean embedding."""
        text_slice = slice(*self.text_bounds[text_idx : text_idx + 2])
        starts = self.word_bounds[self.words[text_slice]]
        ends = self.word_bounds[self.words[text_slice] + 1]
        buckets = np.append(
            self.pairs[text_slice], self.buckets[expand_ranges(starts, ends - starts)]
        )
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        counts = np.append(END_OF_TEXT_WEIGHT, counts)
        return np.insert(unique_buckets, 0, END_OF_TEXT), (
            counts / counts.sum()
        ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A classifier with one embedding per hash bucket in `vectors` and one softmax column per class in `output`."""

    vectors: np.ndarray
    output: np.ndarray
    ngram_sizes: np.ndarray

    def judge(self, texts: pa.Array) -> np.ndarray:
        subwords = Subwords.of(texts, len(self.vectors), self.ngram_sizes)
        # The output layer is linear, so apply it before averaging to reduce the width of each row.
        scores = _softmax(
            subwords.means(self.vectors.astype(np.float64) @ self.output)
        )[:, 1]
        return np.where(np.diff(subwords.text_bounds) > 0, scores, 0.0)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = [
                self.judge(texts[rows])
                for rows in iter_text_slices(texts, VOCABULARY_SLICE_BYTES)
            ]
            return pa.array(np.concatenate(scores))

        return predict_quality(make_valid_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_bytes(spark, path, pack_arrays(vars(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        return cls(**unpack_arrays(storage.read_bytes(spark, path)))


def _init_weights(settings: QualitySettings) -> dict[str, np.ndarray]:
    output = np.random.default_rng(settings.seed).standard_normal(
        (settings.dimensions, NUM_CLASSES), np.float32
    )
    return {
        "vectors": np.zeros((settings.buckets, settings.dimensions), np.float32),
        "output": output,
    }


def _train_sgd(
    settings: QualitySettings, examples: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Minimize cross-entropy with SGD, using one document per step and a learning rate that decays to zero."""
    bags = []
    for rows in iter_text_slices(examples["text"]):
        subwords = Subwords.of(
            examples["text"][rows], settings.buckets, np.array(settings.ngram_sizes)
        )
        bags += map(subwords.bag, range(rows.stop - rows.start))
    targets = np.eye(NUM_CLASSES, dtype=np.float32)[examples["label"].to_numpy()]
    rng = np.random.default_rng(settings.seed)
    epochs = max(settings.epochs, settings.min_steps // len(bags))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    model = _init_weights(settings)
    vectors = model["vectors"]
    output = model["output"]
    for step, example_idx in enumerate(order.tolist()):
        buckets, weights = bags[example_idx]
        rows = vectors.take(buckets, axis=0)
        hidden = weights @ rows
        error = (
            settings.learning_rate
            * (1 - step / len(order))
            * (targets[example_idx] - _softmax(hidden @ output))
        )
        vectors[buckets] = rows + np.outer(weights, output @ error)
        output += np.outer(hidden, error)
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    bounds: SampleLimits = SampleLimits(),
) -> QualityClassifier:
    """Fit a classifier on `labels` with columns `doc_id` and `quality` (0 or 1).

    If there are no labels, every text that contains words scores 0.5.
    """
    sample = sample_labelled(
        docs, labels.select("doc_id", col("quality").cast("int").alias("label")), bounds
    )
    parameters = fit_averaged(sample, partial(_train_sgd, settings)) or _init_weights(
        settings
    )
    return QualityClassifier(**parameters, ngram_sizes=np.array(settings.ngram_sizes))


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for each input row.

    Null texts and texts without words score 0. Long texts are not truncated. Duplicate rows and null ids are scored
    normally, other columns are ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", classifier.score("text").alias("score"))
