"""Validate questions and build prompts that pair each question with its retrieved, numbered passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    expr,
    format_string,
    transform,
)

from learnspark.answers.citations import get_source_tags
from learnspark.answers.retrieval import retrieve_passages
from learnspark.functions.text import strip
from learnspark.transcripts.embedding import TextEncoder, embed

QUESTION_FIELDS = ("question_lecture", "question_title", "question_body")
# Templates for a question and for a single context passage.
QUESTION_FORMAT = "Lecture: %s\nTitle: %s\nBody: %s"
PASSAGE_FORMAT = "[%d] Section: %s | Lecture: %s\n%s"

_VALID_QUESTION_SQL = " and ".join(
    f"coalesce({field}, '') != ''" for field in QUESTION_FIELDS
)


def question_text() -> Column:
    """Format a question as three labelled lines, without trimming its fields."""
    return format_string(QUESTION_FORMAT, *QUESTION_FIELDS)


def embed_questions(questions_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Compute each question's `embedding`. The index being searched must have been built with the same encoder."""
    return questions_df.withColumn("embedding", embed(question_text(), encoder))


def invalid_questions(questions_df: DataFrame) -> DataFrame:
    """Return questions with null or empty fields, listed in `missing_fields`. Whitespace-only values are valid."""
    missing_fields_sql = ", ".join(
        f"if(coalesce({field}, '') = '', '{field}', null)" for field in QUESTION_FIELDS
    )
    invalid_df = (
        questions_df.filter(f"not ({_VALID_QUESTION_SQL})")
        .select("question_id", *QUESTION_FIELDS)
        .distinct()
    )
    return invalid_df.withColumn(
        "missing_fields", expr(f"concat_ws(',', {missing_fields_sql})")
    )


def build_prompts(questions_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Return one row per valid question with `question_text`, its ranked `sources` and their `context_text`."""
    valid_df = questions_df.filter(_VALID_QUESTION_SQL)
    hits_df = retrieve_passages(
        valid_df, passages_df, carry=["section", "lecture", "text"]
    )
    ranked_sources = expr(
        "sort_array(collect_list(struct(rank_no, passage_id, section, lecture, text))) as sources"
    )
    question_text_df = valid_df.select(
        "question_id", question_text().alias("question_text")
    ).distinct()
    joined_df = question_text_df.join(
        hits_df.groupBy("question_id").agg(ranked_sources), "question_id", "left"
    )
    prompts_df = joined_df.withColumn("sources", coalesce("sources", array()))
    return prompts_df.withColumn(
        "context_text", array_join(transform("sources", _format_passage), "\n\n")
    )


def _format_passage(source: Column) -> Column:
    return format_string(
        PASSAGE_FORMAT,
        source["rank_no"],
        *get_source_tags(source),
        strip(source["text"]),
    )
