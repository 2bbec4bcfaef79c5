"""Answering prompts with a replaceable answerer, and auditing what it says."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, size, struct, when

from learnspark.answers.citations import CITATION_FORMAT, audit_replies, citation_of
from learnspark.functions.text import strip
from learnspark.session import materialize

# The fixed reply when there is nothing to answer from.
REFUSAL = "I don't have enough context to answer confidently."
SYSTEM_PROMPT = (
    "You help the students of an online course. Answer from the numbered passages alone. "
    f"If they do not settle the question, reply with exactly: {REFUSAL} "
    f"Name each passage that you used as {CITATION_FORMAT % ('its section', 'its lecture')}, and name no other."
)
# What is stored with an answer beside its text and figures.
ANSWER_DETAIL_COLUMNS = (
    "sources",
    "citations",
    "invalid_citations",
    "citations_valid",
    "latency_ms",
)

# Maps a struct of `rules`, `question`, `context` (the numbered passages) and `sources` to the answer.
Answerer = Callable[[Column], Column]


def answer_schema(passage_id: str = "bigint") -> str:
    """The columns of stored answers, whose passages have ids of the given type."""
    return (
        f"question_id bigint, passages int, top_passage_id {passage_id}, answer string, "
        f"sources array<struct<passage_id: {passage_id}, section: string, lecture: string>>, citations array<string>, "
        "invalid_citations array<string>, citations_valid boolean, citation_count int, retrieval_accuracy double, "
        "hallucination_flag boolean, confidence double, latency_ms double"
    )


def quote_nearest_passage(prompt: Column) -> Column:
    """The offline answerer: the nearest passage, and its citation."""
    nearest = prompt["sources"][0]
    return concat(strip(nearest["text"]), lit("\n"), citation_of(nearest))


def generate_answers(
    prompts: DataFrame, answerer: Answerer | None = quote_nearest_passage
) -> DataFrame:
    """Answer and audit each prompt. Without an answerer, every question is refused at confidence 0."""
    if answerer is None:
        return build_audited_answers(
            prompts.withColumn("reply", lit(REFUSAL))
        ).withColumn("confidence", lit(0.0))
    prompt = struct(
        lit(SYSTEM_PROMPT).alias("rules"),
        expr("question_text as question"),
        expr("context_text as context"),
        "sources",
    )
    # A Python answerer runs on every row, whatever the condition; it gets null where there are no passages.
    return build_audited_answers(
        prompts.withColumn("reply", answerer(when(size("sources") > 0, prompt)))
    )


def with_batch_latency(answer: Callable[[], DataFrame]) -> DataFrame:
    """Compute some answers together. Each waits for all of them, and gets that time as its `latency_ms`."""
    began = time.perf_counter()
    answers = materialize(answer())
    return answers.withColumn(
        "latency_ms", lit(round(1000 * (time.perf_counter() - began), 3))
    )


def build_audited_answers(replies: DataFrame, *carry: str) -> DataFrame:
    """Prompts with their `reply`, as answers with citations and audit. Those without passages are refused."""
    settled = replies.withColumn(
        "reply", when(size("sources") > 0, col("reply")).otherwise(REFUSAL)
    )
    return audit_replies(settled).selectExpr(
        "question_id",
        "size(sources) as passages",
        "get(sources, 0).passage_id as top_passage_id",
        "reply as answer",
        "transform(sources, source -> struct(source.passage_id, source.section, source.lecture)) as sources",
        "citations",
        "invalid_citations",
        "citations_valid",
        "citation_count",
        "retrieval_accuracy",
        "hallucination_flag",
        "confidence",
        *carry,
    )
