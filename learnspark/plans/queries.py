"""Queries that run the end-to-end jobs on a source directory, each writing to a new shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnspark.answers.answering import ANSWER_DETAIL_COLUMNS
from learnspark.config import Settings
from learnspark.models.starter import save_starter_bundle
from learnspark.models.store import ModelStore
from learnspark.plans.answering import run_qa_pipeline
from learnspark.plans.reporting import load_warehouse, publish_kpis
from learnspark.plans.retraining import retrain_if_drifted
from learnspark.plans.study import run_study
from learnspark.session import new_scratch_dir
from learnspark.sources.tables import read_table, table_path
from learnspark.transcripts.index import chunk_ids
from learnspark.transcripts.queries import build_index


def kpi_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the five KPI tables and return the row and student counts of each."""
    return publish_kpis(spark, sf_dir, new_scratch_dir(spark, "kpis"))


def warehouse_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and validate the full star schema, and return each table's totals."""
    return load_warehouse(spark, sf_dir, new_scratch_dir(spark, "warehouse"))


def purchase_model_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the five classifiers on all learners, then calibrate, tune and explain the best model."""
    return run_study(
        read_table(spark, sf_dir, "purchase_training"), new_scratch_dir(spark, "study")
    )


def answer_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer every valid question by quoting its nearest passage, and audit the answers."""
    questions, passages = (
        read_table(spark, sf_dir, name)
        for name in ("course_questions", "course_passages")
    )
    return run_qa_pipeline(questions, passages, new_scratch_dir(spark, "answers")).drop(
        *ANSWER_DETAIL_COLUMNS
    )


def answer_from_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the transcripts, and answer each valid question from the nearest chunks in the same course."""
    index = build_index(spark, sf_dir)
    questions = read_table(spark, sf_dir, "course_questions")
    passages = index.as_passages(read_table(spark, sf_dir, "course_transcripts"))
    answers = run_qa_pipeline(
        questions, passages, new_scratch_dir(spark, "answers"), encoder=index.encoder
    )
    return answers.withColumn("chunk_ids", chunk_ids("sources.passage_id")).drop(
        "top_passage_id", *ANSWER_DETAIL_COLUMNS
    )
