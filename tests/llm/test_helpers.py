import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length, spark_partition_id

from learnspark.llm import tokenizer
from learnspark.llm.components import connected_components
from learnspark.llm.frames import salted_join
from learnspark.llm.training import SampleLimits, sample_labelled
from learnspark.llm.words import TokenizedTexts, iter_text_slices
from learnspark.operators.bounded import create_local_df
from tests.llm.support import documents, brute_force_components, text
from tests.support import assert_rows


@given(st.lists(st.none() | st.text("ab é\n\t 😀", max_size=12), min_size=1))
def test_word_tokenization_matches_whitespace_split(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(value or "").encode().split() for value in texts]
    words = [word.encode() for word in tokenized.spellings().to_pylist()]
    assert words == sum(expected, []) and np.diff(tokenized.bounds).tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(words, tokenized.hashes, strict=True)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


@given(st.lists(st.none() | st.text(max_size=30)))
def test_slices_cover_every_text_once(texts):
    assert (
        sum(
            (
                texts[row_slice]
                for row_slice in iter_text_slices(pa.array(texts, pa.string()), 20)
            ),
            [],
        )
        == texts
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 40, 1)) as key"
    )
    lookup = spark.range(30).selectExpr("id as key", "-id as value")
    expected = df.join(lookup, "key", how).collect()
    assert_rows(salted_join(df, lookup, ["key"], "id", how, rows_per_salt=20), expected)


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(4000).selectExpr("id", "id div 5000 as key")
    lookup = session.range(2).toDF("key")
    joined = salted_join(df, lookup, ["key"], "id", rows_per_salt=100)
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2200
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(200, 260)),
        (5, 5),
        (None, 3),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    nodes = {node for edge in edges for node in edge} - {None}
    expected = brute_force_components(
        nodes, lambda *pair, edge_set=set(edges): pair in edge_set
    )
    actual = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_training_sample_respects_limits(spark):
    docs = documents(spark, ["x" * 100] * 300 + ["y" * 9000])
    labels = spark.range(1000).selectExpr("id as doc_id", "1 as label")
    assert sample_labelled(docs, labels, SampleLimits(documents=40)).count() == 40
    sample = sample_labelled(
        docs, labels, SampleLimits(text_bytes=5000, shard_bytes=2000)
    )
    assert tuple(
        sample.agg(F.sum(length("text")), count_distinct("shard")).first()
    ) == (5000, 3)


def test_chunked_tokenization_matches_whole_text_tokenization(spark):
    vocabulary = tokenizer.Vocabulary.load(spark)
    pattern = tokenizer.BYTE_PAIR_PATTERN
    reference = tiktoken.Encoding(
        "t", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    encode = vocabulary.encoder()
    long_text = "  \n".join(text(line, 30) + " é<|endoftext|>" for line in range(600))
    assert encode(long_text).tolist() == reference.encode_ordinary(long_text)
    for pathological_text in ("a" * 300_000, " " * 300_000 + "b"):
        assert reference.decode(encode(pathological_text).tolist()) == pathological_text
    assert len(encode(None)) == len(encode("")) == 0
