"""Bounded sampling of labelled documents, and data-parallel training on the sample's shards.

Each shard is fitted by one task from the same initialization, and the fitted parameters are averaged
(Zinkevich et al., 2010). Texts stay on the executors; only sizes and parameters are collected to the driver.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from learnspark.session import materialize_and_free_shuffle


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most `documents` full texts and `text_bytes` in total, about `shard_bytes` per task."""

    documents: int = 20_000
    text_bytes: int = 48 << 20
    shard_bytes: int = 8 << 20
    seed: int = 42


def sample_labelled(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a seeded sample (`draw`, `text`, `label`, `shard`) of the documents in `labels` (`doc_id`, `label`).

    Null ids and null labels are dropped, and null text is treated as empty. Duplicate ids are resolved by taking
    the maximum label and the maximum text.
    """
    deduped_labels = (
        labels.filter("label is not null")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = deduped_labels.join(docs.select("doc_id").distinct(), "doc_id")
    ordered_labels = matched_labels.withColumn(
        "draw", xxhash64(lit(limits.seed), "doc_id")
    ).orderBy("draw")
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sampled_docs = texts.join(
        broadcast(ordered_labels.limit(limits.documents)), "doc_id"
    )
    examples = sampled_docs.groupBy("draw").agg(
        make_valid_utf8(F.max("text")).alias("text"), F.max("label").alias("label")
    )
    sample = materialize_and_free_shuffle(
        examples.filter(octet_length("text") <= limits.text_bytes)
    )

    sizes = (
        sample.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    cumulative_bytes = np.cumsum(sizes["size"].to_numpy(), dtype=np.int64)
    num_docs = int(np.searchsorted(cumulative_bytes, limits.text_bytes, side="right"))
    if not num_docs:
        return sample.withColumn("shard", lit(0))
    num_shards = max(1, math.ceil(cumulative_bytes[num_docs - 1] / limits.shard_bytes))
    capped_sample = sample.filter(col("draw") <= sizes["draw"][num_docs - 1].as_py())
    return capped_sample.withColumn(
        "shard", pmod("draw", lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")


def pack_arrays(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize named arrays to a compressed NumPy `.npz` archive."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    return archive.getvalue()


def unpack_arrays(payload: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(payload)))


def fit_averaged(
    sample: DataFrame, fit: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]]
) -> dict[str, np.ndarray]:
    """Run `fit` on each shard and average the resulting arrays. Return an empty dict if the sample is empty.

    Each shard is sorted by `draw`, so the result does not depend on partitioning or retries.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        (examples,) = shard.sort_by("draw").combine_chunks().to_batches()
        return pa.table(
            {"shard": shard["shard"][:1], "arrays": [pack_arrays(fit(examples))]}
        )

    shard_params = (
        sample.groupBy("shard")
        .applyInArrow(fit_shard, "shard int, arrays binary")
        .toArrow()
        .sort_by("shard")
    )
    mean_params: dict[str, np.ndarray] = {}
    for payload in shard_params["arrays"]:
        for name, values in unpack_arrays(payload.as_py()).items():
            mean_params[name] = (
                mean_params.get(name, 0) + values / shard_params.num_rows
            )
    return mean_params
