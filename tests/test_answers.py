import json
import os
import uuid
from collections import Counter
from pathlib import Path
from urllib.error import HTTPError

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql.functions import udf

from learnspark.answers import queries, sql
from learnspark.answers.answering import REFUSAL, SYSTEM_PROMPT, generate_answers
from learnspark.answers.citations import audit_replies
from learnspark.answers.hosted import ChatService, UnansweredPromptsError
from learnspark.answers.prompts import build_prompts, embed_questions
from learnspark.operators.bounded import create_local_df
from learnspark.plans.answering import run_qa_pipeline
from learnspark.sources.tables import SCHEMAS, read_table
from learnspark.transcripts.chunks import Chunking
from learnspark.transcripts.index import ChunkIndex
from tests.support import assert_matches_sql, assert_rows, query_name, read_table_rows


@pytest.fixture
def course(spark, awkward):
    return read_table(spark, awkward, "course_questions"), read_table(
        spark, awkward, "course_passages"
    )


def neighbour_recall(hits, questions, passages):
    """Return the fraction of (question, passage, squared distance) hits within the true fourth-nearest distance."""
    passage_vectors = np.array(list(passages.values()))
    kth_distances = {
        key: np.sort(np.square(passage_vectors - vector).sum(axis=1))[3]
        for key, vector in questions.items()
    }
    assert Counter(
        question for question, _ in {hit[:2] for hit in hits}
    ) == dict.fromkeys(questions, 4)
    for question, passage, distance in hits:
        assert distance == pytest.approx(
            np.square(np.subtract(questions[question], passages[passage])).sum()
        )
    return np.mean(
        [distance <= kth_distances[question] + 1e-9 for question, _, distance in hits]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.retrieve_top_passages, sql.RETRIEVE_TOP_PASSAGES),
        (queries.build_answer_prompts, sql.BUILD_ANSWER_PROMPTS),
        (queries.extract_citations, sql.EXTRACT_CITATIONS),
        (queries.audit_logged_replies, sql.AUDIT_LOGGED_REPLIES),
        (queries.list_invented_citations, sql.LIST_INVENTED_CITATIONS),
        (queries.answer_quality, sql.ANSWER_QUALITY),
    ],
    ids=query_name,
)
def test_query_matches_sql(spark, source, query, statement):
    assert_matches_sql(query(spark, source), source, statement)


def test_irregular_citation_spacing_is_flagged_as_hallucination_unless_ignored(spark):
    # The reply is synthetic.
    reply = "[Section: A, Lecture: B] [Section: A, Lecture: B] [Section:A ,Lecture: B]"
    schema = "reply string, sources array<struct<section: string, lecture: string>>"
    replies = create_local_df(spark, [(reply, [("A", "B")] * 4)], schema)
    assert audit_replies(replies).first()[-4:] == (3, 0.6667, True, 0.8667)
    assert audit_replies(replies).first()[-6:-4] == (["[Section:A ,Lecture: B]"], True)
    assert audit_replies(replies, forgive_spacing=True).first()[-4:] == (
        3,
        1.0,
        False,
        1.0,
    )


def test_search_without_passages_returns_no_rows(spark, empty):
    assert queries.retrieve_across_courses_approx(spark, empty).isEmpty()


@pytest.mark.parametrize("folder", ["sample", "large_sample", "awkward"])
def test_cross_course_search_has_high_recall(spark, request, folder):
    source = request.getfixturevalue(folder)
    questions, passages = (
        {
            row[key]: row["embedding"]
            for row in read_table_rows(source, table)
            if row["embedding"]
        }
        for table, key in (
            ("course_questions", "question_id"),
            ("course_passages", "passage_id"),
        )
    )
    hits = (
        queries.retrieve_across_courses_approx(spark, source).drop("rank_no").collect()
    )
    assert neighbour_recall(hits, questions, passages) > 0.95


def test_passes_full_prompt_to_answerer_and_refuses_without_one(course):
    prompts = build_prompts(*course)
    expected = {
        prompt.question_id: (
            f"{SYSTEM_PROMPT}|{prompt.question_text}|{prompt.context_text}"
            if prompt.sources
            else REFUSAL
        )
        for prompt in prompts.collect()
    }
    echo_udf = udf(
        lambda prompt: prompt and f"{prompt.rules}|{prompt.question}|{prompt.context}"
    )
    assert_rows(
        generate_answers(prompts, echo_udf).select("question_id", "answer"),
        expected.items(),
    )
    assert_rows(
        generate_answers(prompts, None).select("answer", "confidence"),
        [(REFUSAL, 0.0)] * len(expected),
    )


def test_answers_questions_from_newly_built_index(spark, output):
    # The transcript and the question are synthetic.
    page = "# Charts\n## Bars\nBar charts compare categories\n## Lines\nLine charts show trends over time"
    index = ChunkIndex(spark, output, Chunking())
    index.replace_documents(
        create_local_df(spark, [(5, 1, page)], SCHEMAS["transcript_pages"])
    )
    question = (
        1,
        None,
        5,
        "Lines",
        "trends",
        "How do I show trends over time",
        None,
        None,
        None,
        None,
    )
    course_transcripts = create_local_df(
        spark, [(5, 5), (5, 5), (5, None)], SCHEMAS["course_transcripts"]
    )
    questions = embed_questions(
        create_local_df(spark, [question], SCHEMAS["course_questions"]), index.encoder
    )
    (answer,) = generate_answers(
        build_prompts(questions, index.as_passages(course_transcripts))
    ).collect()
    assert (answer.citations, answer.retrieval_accuracy) == (
        ["[Section: Charts, Lecture: Lines]"],
        1.0,
    )


def make_fake_service(calls_dir, before_reply=lambda key: None, **options):
    """Create a fake chat service that writes a marker file to `calls_dir` for each reply."""

    def send(request):
        idempotency_key = request.get_header("Idempotency-key")
        before_reply(idempotency_key)
        Path(calls_dir, f"{idempotency_key}.{uuid.uuid4().hex}.call").touch()
        return json.dumps(
            {"choices": [{"message": {"content": "Made up [Section: X, Lecture: Y]"}}]}
        ).encode()

    return ChatService(
        "https://chat.invalid", "test", first_pause_seconds=0, send=send, **options
    )


def count_replies_per_prompt(calls_dir):
    return Counter(path.name[:64] for path in calls_dir.glob("*.call"))


def test_replies_persist_after_task_failure(course, output, tmp_path):
    def crash_on_fourth_call(_):
        if len(list(tmp_path.glob("*.call"))) == 3:
            os._exit(1)

    with pytest.raises((Py4JJavaError, PythonException)):
        run_qa_pipeline(
            *course,
            output,
            make_fake_service(tmp_path, crash_on_fourth_call, calls_per_task=1),
        )
    assert len(count_replies_per_prompt(tmp_path)) == 3
    assert (
        run_qa_pipeline(*course, output, make_fake_service(tmp_path))
        .filter("answer is null")
        .isEmpty()
    )
    assert len(count_replies_per_prompt(tmp_path)) > 3 and set(
        count_replies_per_prompt(tmp_path).values()
    ) == {1}


def test_job_fails_on_missing_api_key_or_empty_reply(course, output, tmp_path):
    with pytest.raises(PythonException, match="set UNSET_CHAT_KEY"):
        run_qa_pipeline(
            *course, output, make_fake_service(tmp_path, key_variable="UNSET_CHAT_KEY")
        )
    assert not count_replies_per_prompt(tmp_path)
    with pytest.raises(UnansweredPromptsError, match="no message"):
        run_qa_pipeline(
            *course,
            output,
            ChatService(
                "https://chat.invalid", "test", send=lambda _: b'{"choices": []}'
            ),
        )


def test_resumed_hosted_run_sends_only_unanswered_prompts(
    spark, course, output, tmp_path
):
    def simulate_partial_outage(idempotency_key):
        if idempotency_key[0] > "7":
            raise HTTPError("https://chat.invalid", 503, "made-up outage", {}, None)

    with pytest.raises(UnansweredPromptsError, match="503"):
        run_qa_pipeline(
            *course, output, make_fake_service(tmp_path, simulate_partial_outage)
        )
    first_run_count = len(count_replies_per_prompt(tmp_path))
    answers = (
        run_qa_pipeline(*course, output, make_fake_service(tmp_path))
        .filter("passages > 0")
        .collect()
    )
    reply_counts = count_replies_per_prompt(tmp_path)
    assert set(reply_counts.values()) == {1} and 0 < first_run_count < len(
        reply_counts
    ) < len(answers)
    for answer in answers:
        assert (
            answer.invalid_citations == ["[Section: X, Lecture: Y]"]
            and not answer.citations_valid
        )
        assert answer.latency_ms > 0
    invalid_counts = (
        spark.read.parquet(f"{output}/invalid_questions")
        .groupBy("missing_fields")
        .count()
    )
    assert_rows(invalid_counts, [("question_title", 6), ("question_lecture", 6)])


@pytest.mark.parametrize(("status", "calls"), [(429, 3), (500, 3), (400, 1)])
def test_retries_only_transient_failures(monkeypatch, status, calls):
    sent_requests = []

    def send(request):
        sent_requests.append(request)
        raise HTTPError(request.full_url, status, "", {}, None)

    # Dummy API key.
    monkeypatch.setenv("CHAT_KEY", "not-a-key")
    service = ChatService(
        "https://chat.invalid",
        "test",
        "CHAT_KEY",
        attempts=3,
        first_pause_seconds=0,
        send=send,
    )
    with pytest.raises(HTTPError):
        service.ask("key", "Hello")
    assert [request.get_header("Authorization") for request in sent_requests] == [
        "Bearer not-a-key"
    ] * calls
