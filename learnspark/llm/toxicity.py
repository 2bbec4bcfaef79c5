"""Toxicity scoring: a conditional random field (CRF) tags toxic tokens, and its marginals give the document score.

The CRF is fitted on a bounded sample (`SampleLimits`). Scoring reads each full text once and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size, when

from learnspark.llm import crf
from learnspark.llm.toxic_cues import (
    SPANS_TYPE,
    find_cue_spans,
    find_cues,
    tags_to_spans,
    hash_stems,
    spans_to_tags,
    tokenize_texts,
)
from learnspark.llm.training import (
    SampleLimits,
    fit_averaged,
    pack_arrays,
    sample_labelled,
    unpack_arrays,
)
from learnspark.llm.words import (
    TokenizedTexts,
    reduce_segments,
    mix_hash64,
    iter_text_slices,
)
from learnspark.sources import storage

TOXICITY_THRESHOLD = 0.3
WEIGHT_BITS = 22
SUFFIX_BYTES = 4
# Prior log-odds that an unseen token is toxic.
PRIOR_LOG_ODDS = -8.0
BATCH_BYTES = 1 << 16
STEPS = 600
LEARNING_RATE = 0.7
CALIBRATION_RIDGE = 0.1
SCORE_SCHEMA = f"score double, peak double, toxic_share double, spans {SPANS_TYPE}"


def _extract_token_features(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hashed feature indices and whether it follows another token in the same text.

    Each word maps to two weights, so a single hash collision with a toxic word does not cause a false positive.
    """
    suffixes = tokens.hash_bytes(
        np.maximum(tokens.ends - SUFFIX_BYTES, tokens.starts), tokens.ends
    )
    feature_hashes = np.stack(
        [
            tokens.hashes,
            tokens.hashes << WEIGHT_BITS,
            hash_stems(tokens),
            mix_hash64(~suffixes),
        ]
    )
    return (feature_hashes >> (64 - WEIGHT_BITS)).astype(np.int32), tokens.follows()


def _build_calibration_features(
    peak: np.ndarray, toxic_share: np.ndarray
) -> np.ndarray:
    return np.column_stack([np.ones_like(peak), peak, np.sqrt(toxic_share)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True, eq=False)
class ToxicityTagger:
    """CRF weights and the logistic `calibration` that maps a text's marginals to its score.

    The defaults give an untrained tagger that flags nothing as toxic.
    """

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << WEIGHT_BITS, np.float32)
    )
    coupling: float = 0.0
    calibration: np.ndarray = field(default_factory=lambda: np.array([-4.0, 8.0, 0.0]))

    def judge(self, texts: pa.Array) -> pa.Array:
        tokens = tokenize_texts(texts)
        features, has_previous = _extract_token_features(tokens)
        emissions = self.weights[features].sum(axis=0) + PRIOR_LOG_ODDS
        marginals = crf.forward_backward(emissions, has_previous, self.coupling).single
        peak = reduce_segments(np.maximum, marginals, tokens.bounds)
        toxic_share = reduce_segments(np.add, marginals, tokens.bounds) / np.maximum(
            np.diff(tokens.bounds), 1
        )
        columns = [
            _sigmoid(_build_calibration_features(peak, toxic_share) @ self.calibration),
            peak,
            toxic_share,
            tags_to_spans(tokens, marginals >= 0.5),
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "peak", "toxic_share", "spans"]
        )

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the text's `score`, maximum marginal (`peak`), mean marginal (`toxic_share`) and `spans`."""

        @arrow_udf(SCORE_SCHEMA)
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.judge(texts[rows]) for rows in iter_text_slices(texts)]
            )

        return toxicity(make_valid_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_bytes(spark, path, pack_arrays(vars(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityTagger:
        return cls(**unpack_arrays(storage.read_bytes(spark, path)))


def _fit_shard(examples: pa.RecordBatch) -> dict[str, np.ndarray]:
    batches = []
    for rows in iter_text_slices(examples["text"], BATCH_BYTES):
        tokens = tokenize_texts(examples["text"][rows])
        batches.append(
            crf.LabeledSequences(
                *_extract_token_features(tokens),
                spans_to_tags(tokens, examples["spans"][rows]),
            )
        )
    weights, coupling = crf.fit(
        batches,
        1 << WEIGHT_BITS,
        PRIOR_LOG_ODDS,
        max(STEPS, len(batches)),
        LEARNING_RATE,
    )
    return {"weights": weights, "coupling": np.array(coupling)}


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = CALIBRATION_RIDGE * np.eye(features.shape[1])
    for _ in range(30):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (labels - scores) - ridge @ weights
        )
    return weights


def _fit_tagger(sample: DataFrame) -> ToxicityTagger:
    """Fit the CRF on the sample's `spans`, then fit the calibration on its `label`."""
    parameters = fit_averaged(sample, _fit_shard)
    tagger = ToxicityTagger(**parameters)
    if not parameters:
        return tagger
    predictions = sample.select("label", tagger.verdict("text").alias("verdict"))
    calibration_data = predictions.select(
        "label", "verdict.peak", "verdict.toxic_share"
    ).toArrow()
    labels, peak, toxic_share = (
        column.to_numpy() for column in calibration_data.columns
    )
    return replace(
        tagger,
        calibration=_fit_calibration(
            _build_calibration_features(peak, toxic_share), labels
        ),
    )


def fit_from_spans(
    docs: DataFrame, annotations: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityTagger:
    """Fit a tagger on `annotations` with `doc_id` and `spans` (toxic code point ranges, empty for clean texts)."""
    sample = sample_labelled(
        docs,
        annotations.select("doc_id", col("spans").cast(SPANS_TYPE).alias("label")),
        limits,
    )
    return _fit_tagger(
        sample.withColumns(
            {"spans": col("label"), "label": (size("label") > 0).cast("int")}
        )
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityTagger:
    """Fit a tagger on `labels` with `doc_id` and `toxic` (0 or 1), using cues in toxic documents as token labels."""
    sample = sample_labelled(
        docs, labels.select("doc_id", col("toxic").cast("int").alias("label")), limits
    )
    return _fit_tagger(
        sample.withColumn(
            "spans",
            find_cue_spans(when(col("label") == 1, col("text")), find_cues(sample)),
        )
    )


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `peak`, `toxic_share` and the toxic `spans` for every input row.

    Spans are zero-based, end-exclusive code point offsets. Null or empty text gets no spans and the baseline
    (intercept-only) score. Long texts are not truncated. Duplicate rows and null ids are scored normally, other
    columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", tagger.verdict("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows with a toxicity score below `threshold`."""
    return docs.filter(tagger.verdict("text")["score"] < threshold)
