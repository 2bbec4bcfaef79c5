"""Batch job that answers course questions and writes the audited answers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from learnspark.answers.answering import (
    Answerer,
    generate_answers,
    quote_nearest_passage,
    with_batch_latency,
)
from learnspark.answers.hosted import ChatService, generate_hosted_answers
from learnspark.answers.prompts import build_prompts, embed_questions, invalid_questions
from learnspark.session import materialize
from learnspark.sources.formats import write_table
from learnspark.transcripts.embedding import TextEncoder


def run_qa_pipeline(
    questions: DataFrame,
    passages: DataFrame,
    output_dir: str,
    answerer: Answerer | ChatService | None = quote_nearest_passage,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Quarantine invalid questions, answer the valid ones, and return the persisted answers.

    If the passages' `encoder` is given, questions are re-embedded with it instead of using their stored vectors.
    With a `ChatService`, a rerun on the same `output_dir` only submits questions that are still unanswered.
    """
    write_table(invalid_questions(questions), f"{output_dir}/invalid_questions")
    return write_table(
        answer_valid_questions(questions, passages, output_dir, answerer, encoder),
        f"{output_dir}/answers",
    )


def answer_valid_questions(
    questions: DataFrame,
    passages: DataFrame,
    output_dir: str,
    answerer: Answerer | ChatService | None,
    encoder: TextEncoder | None,
) -> DataFrame:
    """Return an answer for each valid question, with audit results and latency."""

    def prepare_prompts() -> DataFrame:
        return build_prompts(
            materialize(embed_questions(questions, encoder)) if encoder else questions,
            passages,
        )

    if isinstance(answerer, ChatService):
        return generate_hosted_answers(
            prepare_prompts(), answerer, f"{output_dir}/ledger"
        )
    return with_batch_latency(lambda: generate_answers(prepare_prompts(), answerer))
