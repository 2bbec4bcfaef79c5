"""Retrieval and citation audit queries over the question and passage tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnspark.answers import citations, retrieval
from learnspark.answers.prompts import build_prompts
from learnspark.sources.tables import read_table


def retrieve_top_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each question's four nearest passages within its course, using exact search."""
    return retrieval.retrieve_passages(*_read_questions_and_passages(spark, sf_dir))


def retrieve_across_courses_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each question's four nearest passages across all courses, using approximate search."""
    return retrieval.retrieve_passages_approx(
        *_read_questions_and_passages(spark, sf_dir)
    )


def build_answer_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the language model input for each valid question: its text and numbered passages."""
    prompts_df = build_prompts(*_read_questions_and_passages(spark, sf_dir))
    return prompts_df.selectExpr(
        "question_id", "question_text", "size(sources) as passages", "context_text"
    )


def extract_citations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all citations from the logged replies."""
    return citations.extract_citations(_read_logged_replies(spark, sf_dir)).distinct()


def audit_logged_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the citation accuracy, hallucination flag and confidence of each logged reply."""
    audited_df = citations.audit_replies(_read_logged_replies(spark, sf_dir))
    columns = (
        "question_id",
        "citation_count",
        "retrieval_accuracy",
        "hallucination_flag",
        "confidence",
    )
    return audited_df.select(*columns).distinct()


def list_invented_citations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hallucinated citations: logged citations that match none of the reply's source passages."""
    return citations.find_hallucinated_citations(
        _read_logged_replies(spark, sf_dir)
    ).distinct()


def answer_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean latency, mean citation accuracy and hallucination rate of all logged replies."""
    return citations.answer_quality(
        citations.select_quality_metrics(_read_logged_replies(spark, sf_dir)).distinct()
    )


def _read_questions_and_passages(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "course_questions"), read_table(
        spark, sf_dir, "course_passages"
    )


def _read_logged_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read answered questions, including redelivered duplicates.

    Callers deduplicate after projecting to fewer columns, which shuffles far less data.
    """
    return read_table(spark, sf_dir, "course_questions").filter("reply is not null")
