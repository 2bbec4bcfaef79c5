import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from learnspark.llm import length_buckets
from learnspark.llm.length_buckets import (
    PackingPolicy,
    optimal_boundaries,
    pack_batches,
    plan_batches,
)
from learnspark.llm.queries import packed_sequences
from learnspark.llm.tokenizer import Vocabulary
from learnspark.operators.bounded import create_local_df
from tests.llm.support import DOCUMENTS_SCHEMA, text, with_conflicting_columns
from tests.support import assert_rows, frame, read_table_rows

SMALL_POLICY = PackingPolicy(max_length=50, buckets=3, batch_tokens=200)


def assert_batches_are_full(plan, policy):
    assert plan.bucket_length.nunique() <= policy.buckets and (plan.padding >= 0).all()
    for length, bucket in plan.groupby("bucket_length"):
        batch_slots = sorted(zip(bucket.batch_no, bucket.slot, strict=True))
        assert batch_slots == [
            divmod(n, policy.batch_tokens // length) for n in range(len(bucket))
        ]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**10), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, buckets):
    def cost(boundaries):
        return sum(
            count * min(b for b in boundaries if b >= length)
            for length, count in histogram.items()
        )

    lengths = sorted(histogram)
    actual = optimal_boundaries(
        np.array(lengths), np.array([histogram[length] for length in lengths]), buckets
    )
    choices = itertools.combinations(lengths[:-1], min(buckets, len(lengths)) - 1)
    assert len(actual) <= buckets and cost(actual) == min(
        cost([*choice, lengths[-1]]) for choice in choices
    )


def test_handles_skewed_lengths_and_many_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "COPIES_PER_TASK", 70)
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) as doc_id", "if(id % 3 = 0, 9, id % 130) as size"
    )
    plan = frame(plan_batches(docs, col("size"), SMALL_POLICY))
    assert_batches_are_full(plan, SMALL_POLICY)
    assert (
        plan.groupby("doc_id").n_tokens.sum().to_dict()
        == frame(docs).groupby("doc_id")["size"].sum().to_dict()
    )
    assert sorted(plan[plan.doc_id == 0].copy_no) == list(range(1000))


def test_handles_edge_case_rows(spark):
    docs = create_local_df(
        spark,
        [(1, None), (2, 0), (None, 4), (3, 120), (4, 4), (4, 4)],
        "doc_id bigint, size int",
    )
    plan = plan_batches(
        with_conflicting_columns(docs, "n_tokens", "document", "slot"),
        col("size"),
        SMALL_POLICY,
    )
    expected = [
        (1, 0, 0, 0, 4),
        (2, 0, 0, 0, 4),
        (None, 0, 0, 4, 4),
        (4, 0, 0, 4, 4),
        (4, 1, 0, 4, 4),
    ]
    expected += [(3, 0, 0, 50, 50), (3, 0, 50, 50, 50), (3, 0, 100, 20, 20)]
    assert_rows(plan.drop("batch_no", "slot", "padding"), expected)
    assert plan_batches(docs.limit(0), col("size")).count() == 0


def test_batches_contain_every_token_exactly_once(spark):
    vocabulary = Vocabulary.load(spark)
    rows = [(n, text(n, n)) for n in range(40)] + [
        (None, None),
        (7, text(7, 7)),
        (7, "another text"),
    ]
    batches = pack_batches(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA),
        vocabulary.token_ids("text"),
        -1,
        SMALL_POLICY,
    ).collect()
    unpacked = []
    for batch in batches:
        assert len(batch.input_ids) * batch.bucket_length <= SMALL_POLICY.batch_tokens
        for doc_id, length, ids in zip(
            batch.doc_ids, batch.lengths, batch.input_ids, strict=True
        ):
            assert ids[length:] == [-1] * (batch.bucket_length - length)
            unpacked.append((doc_id, ids[:length]))
    encode = vocabulary.encoder()
    encoded = [(doc_id, encode(value).tolist()) for doc_id, value in rows]
    expected = [
        (doc_id, ids[start : start + 50])
        for doc_id, ids in encoded
        for start in range(0, len(ids) or 1, 50)
    ]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)


def test_policy_rejects_batch_tokens_below_max_length():
    with pytest.raises(ValueError):
        PackingPolicy(max_length=100, batch_tokens=99)


def test_packs_sample_corpus_with_low_padding(spark, sample):
    plan = frame(packed_sequences(spark, sample))
    encode = Vocabulary.load(spark).encoder()
    assert_batches_are_full(plan, PackingPolicy())
    lengths = {
        row["doc_id"]: len(encode(row["text"]))
        for row in read_table_rows(sample, "documents")
    }
    assert plan.groupby("doc_id").n_tokens.sum().to_dict() == lengths
    assert plan.padding.sum() < 0.12 * plan.n_tokens.sum()
