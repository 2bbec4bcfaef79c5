"""Command-line interface. Run `python -m learnspark JOB ...`, or pass this package's `__main__.py` to `spark-submit`.

Each `@job` function is a subcommand. Its parameters after `spark` become CLI arguments: required parameters
are positional and the rest are options. If a job returns a DataFrame, it is printed, and the exit status
is 1 if it has a `passed` column that is false in any row.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from learnspark.answers.answering import Answerer, quote_nearest_passage
from learnspark.answers.hosted import ChatService
from learnspark.config import DEFAULTS, Settings, load_settings
from learnspark.experiments import jobs
from learnspark.experiments.statistics import BASELINE_SCENARIO
from learnspark.lineage import manifest
from learnspark.models.store import ModelStore
from learnspark.plans import (
    answering,
    backfill,
    inference,
    reporting,
    retraining,
    segmentation,
    training,
)
from learnspark.plans.release import release as run_release
from learnspark.plans.study import run_study
from learnspark.scoring.exported import score_with_onnx
from learnspark.session import build_session
from learnspark.sources.formats import write_table
from learnspark.sources.tables import (
    read_table,
    stream_student_tables,
    stream_table,
    table_path,
)
from learnspark.streaming import activity, indexing, monitors, services, serving
from learnspark.transcripts.chunks import Chunking
from learnspark.transcripts.cleaning import WORD_FIXES
from learnspark.transcripts.extraction import (
    extract_pages,
    pdf_extractor,
    text_pages,
    unreadable_files,
)
from learnspark.transcripts.index import DEFAULT_SHARDS, ChunkIndex
from learnspark.transcripts.tokens import byte_pair_tokenizer

Job = Callable[..., DataFrame | StreamingQuery | None]

JOBS: dict[str, Job] = {}
MAX_DISPLAY_ROWS = 20
MAX_DISPLAY_WIDTH = 64


def job(function: Job) -> Job:
    """Register a function as a CLI subcommand."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def kpis(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish the five KPI tables."""
    return reporting.publish_kpis(spark, source, output)


@job
def warehouse(
    spark: SparkSession,
    source: str,
    location: str,
    database: str | None = None,
    keep_journal: bool = False,
) -> DataFrame:
    """Create or incrementally load the star schema, and validate its constraints."""
    return reporting.load_warehouse(
        spark, source, location, database, compact=not keep_journal
    )


@job
def train(spark: SparkSession, config: str) -> DataFrame:
    """Compare the classifiers, and save the best with its threshold, metrics, baseline and lineage."""
    return training.train(spark, config)


@job
def study(spark: SparkSession, config: str, output: str) -> DataFrame:
    """Profile the learners, compare the classifiers, and calibrate, tune and explain the best."""
    settings = load_settings(spark, config)
    return run_study(training.read_labelled(spark, settings), output, settings)


@job
def predict(
    spark: SparkSession,
    learners_csv: str,
    model_folder: str,
    output: str,
    config: str | None = None,
) -> DataFrame:
    """Score learners from CSV files."""
    return inference.predict_csv(
        spark, learners_csv, model_folder, output, _resolve_settings(spark, config)
    )


@job
def infer(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    mode: str = "both",
    config: str | None = None,
) -> DataFrame:
    """Score the learners in the given mode: batch, stream or both."""
    return inference.run_inference(
        spark, source, model_folder, output, mode, _resolve_settings(spark, config)
    )


@job
def score_onnx(
    spark: SparkSession,
    source: str,
    onnx_file: str,
    output: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Score the learners with an ONNX model."""
    return write_table(
        score_with_onnx(
            read_table(spark, source, "purchase_training"), onnx_file, threshold
        ),
        output,
    )


@job
def rescore(
    spark: SparkSession,
    log: str,
    model_folder: str,
    output: str,
    config: str | None = None,
) -> DataFrame:
    """Rescore a prediction log with a new model, and report the changed decisions per day."""
    return backfill.rescore_log(
        spark, log, model_folder, output, _resolve_settings(spark, config)
    )


@job
def publish(
    spark: SparkSession, model_folder: str, store: str, config: str | None = None
) -> None:
    """Publish a model directory as the model store's active version. The directory must not change afterwards."""
    ModelStore(spark, store, _resolve_settings(spark, config)).publish(model_folder)


@job
def retrain(spark: SparkSession, source: str, store: str, config: str) -> DataFrame:
    """Retrain and publish a new model version if the scoring requests have drifted."""
    requests_df = read_table(spark, source, "scoring_requests")
    settings = load_settings(spark, config)
    return retraining.retrain_if_drifted(
        ModelStore(spark, store, settings), requests_df, settings
    )


@job
def release(
    spark: SparkSession,
    source: str,
    output: str,
    config: str | None = None,
    exporter: str = "learnspark.plans.release:export_saved_copy",
) -> DataFrame:
    """Train, export and verify a model, stopping at the first failed quality gate."""
    return run_release(
        spark,
        source,
        output,
        _resolve_settings(spark, config),
        exporter=resolve_name(exporter),
    )


@job
def segment(
    spark: SparkSession, answers: str, output: str, config: str | None = None
) -> DataFrame:
    """Cluster learners by their onboarding answers, and write the segment profiles and playbook."""
    return segmentation.segment_learners(
        spark, answers, output, settings=_resolve_settings(spark, config)
    )


@job
def experiments(
    spark: SparkSession, runs: str, output: str, baseline: str = BASELINE_SCENARIO
) -> DataFrame:
    """Write confidence intervals, paired comparisons, trade-offs and a dashboard for a file of benchmark runs."""
    return jobs.report_all(jobs.read_runs(spark, runs), output, baseline=baseline)


@job
def parity(
    spark: SparkSession, source: str, output: str, config: str | None = None
) -> DataFrame:
    """Check score parity between exported models and their originals."""
    return jobs.report_parity(
        read_table(spark, source, "holdout_scores"),
        output,
        _resolve_settings(spark, config),
    )


@job
def verify_lineage(spark: SparkSession, lineage: str, report: str) -> DataFrame:
    """Check that no artifact in a lineage manifest has changed."""
    return manifest.verify_lineage(spark, lineage, report)


@job
def extract(
    spark: SparkSession, folder: str, output: str, pdf: bool = False
) -> DataFrame:
    """Extract text or PDF transcripts into the pages table under `output`, and list any unreadable files."""
    pages_df = extract_pages(
        spark, folder, output, pdf_extractor() if pdf else text_pages
    )
    write_table(
        pages_df.selectExpr("doc_id", "page_position as page_no", "text"),
        table_path(output, "transcript_pages"),
    )
    return unreadable_files(spark, output)


@job
def index(
    spark: SparkSession,
    source: str,
    location: str,
    vocabulary: str | None = None,
    clean: bool = False,
    shards: int = DEFAULT_SHARDS,
) -> None:
    """Build the search index of transcript chunks."""
    pages_df = read_table(spark, source, "transcript_pages")
    _build_chunk_index(spark, location, vocabulary, clean, shards).replace_documents(
        pages_df
    )


@job
def answer(
    spark: SparkSession,
    source: str,
    output: str,
    index: str | None = None,
    url: str | None = None,
    model: str | None = None,
    key_variable: str | None = None,
) -> DataFrame:
    """Answer questions from course passages or an index, using the model at `url` or else quoting the top passage."""
    questions_df = read_table(spark, source, "course_questions")
    answerer = _build_answerer(url, model, key_variable)
    if index is None:
        return answering.run_qa_pipeline(
            questions_df, read_table(spark, source, "course_passages"), output, answerer
        )
    chunk_index = ChunkIndex(spark, index)
    chunk_index.require_built()
    passages_df = chunk_index.as_passages(
        read_table(spark, source, "course_transcripts")
    )
    return answering.run_qa_pipeline(
        questions_df, passages_df, output, answerer, chunk_index.encoder
    )


@job
def serve(
    spark: SparkSession, source: str, config: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream: validate, score and log prediction requests, and monitor the served requests for drift."""
    return services.run_prediction_service(
        stream_table(spark, source, "scoring_requests"), config, output, every
    )


@job
def serve_answers(
    spark: SparkSession,
    source: str,
    output: str,
    index: str | None = None,
    url: str | None = None,
    model: str | None = None,
    key_variable: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream: answer incoming questions and log the answers. With an index, also track their latency and quality."""
    questions_df = stream_table(spark, source, "course_questions")
    answerer = _build_answerer(url, model, key_variable)
    if index is None:
        load_passages = partial(read_table, spark, source, "course_passages")
        return serving.serve_questions(
            questions_df, load_passages, output, answerer, every
        )
    course_transcripts_df = read_table(spark, source, "course_transcripts")
    return services.run_answer_service(
        questions_df,
        ChunkIndex(spark, index),
        course_transcripts_df,
        output,
        answerer,
        every,
    )


@job
def watch_drift(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    daily: bool = False,
    config: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream: monitor drift, overall or per day, to determine whether the model needs retraining."""
    monitor = monitors.monitor_daily_drift if daily else monitors.monitor_drift
    requests_df = stream_table(spark, source, "scoring_requests")
    return monitor(
        requests_df, model_folder, output, _resolve_settings(spark, config), every
    )


@job
def watch_queue(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream: track dropped requests and latency per day."""
    return monitors.monitor_queue(
        stream_table(spark, source, "scoring_requests"), output, every
    )


@job
def watch_answers(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream: track the latency and citation accuracy of answered questions."""
    return monitors.monitor_answers(
        stream_table(spark, source, "course_questions"), output, every
    )


@job
def track_funnel(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream: incrementally update the conversion funnel."""
    return activity.track_funnel(stream_student_tables(spark, source), output, every)


@job
def track_retention(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream: incrementally update cohort retention."""
    watch_events_df = stream_table(spark, source, "student_video_watched")
    return activity.track_retention(
        watch_events_df, read_table(spark, source, "student_info"), output, every
    )


@job
def track_viewing(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream: incrementally update watch time per student, course and day."""
    watch_events_df = stream_table(spark, source, "student_video_watched")
    return activity.track_daily_viewing(
        watch_events_df, read_table(spark, source, "student_info"), output, every
    )


@job
def track_index(
    spark: SparkSession,
    source: str,
    location: str,
    vocabulary: str | None = None,
    clean: bool = False,
    shards: int = DEFAULT_SHARDS,
    every: str | None = None,
) -> StreamingQuery:
    """Stream: incrementally update the search index as pages arrive."""
    pages_df = stream_table(spark, source, "transcript_pages")
    return indexing.refresh_index(
        pages_df, _build_chunk_index(spark, location, vocabulary, clean, shards), every
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    result = JOBS[options.pop("job")](build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, MAX_DISPLAY_WIDTH)
        return int(
            "passed" in result.columns and not result.filter("not passed").isEmpty()
        )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="learnspark",
        epilog="A stream catches up and stops, unless --every gives an interval such as '1 minute'.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    default=default,
                    type=str if default is None else type(default),
                )
    return parser


def _resolve_settings(spark: SparkSession, config: str | None) -> Settings:
    return load_settings(spark, config) if config else DEFAULTS


def _build_answerer(
    url: str | None, model: str | None, key_variable: str | None
) -> Answerer | ChatService:
    return ChatService(url, model, key_variable) if url else quote_nearest_passage


def _build_chunk_index(
    spark: SparkSession, location: str, vocabulary: str | None, clean: bool, shards: int
) -> ChunkIndex:
    chunking = Chunking(
        byte_pair_tokenizer(spark, vocabulary), WORD_FIXES if clean else None
    )
    return ChunkIndex(spark, location, chunking, shards=shards)
