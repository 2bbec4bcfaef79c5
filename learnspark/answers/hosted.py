"""Batch answer generation with a hosted language model, caching replies so each distinct prompt is billed once.

Replies are cached as JSON Lines, keyed by a hash of the model and messages, and a run sends requests only for cache
misses. Each reply is persisted as it arrives, so an interruption loses only in-flight requests. Each task compacts
its small files into one when it finishes.
"""

from __future__ import annotations

import json
import math
import os
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    format_string,
    lit,
    sha2,
    struct,
    to_json,
)

from learnspark.answers.answering import SYSTEM_PROMPT, build_audited_answers
from learnspark.operators.joins import skew_aware_join
from learnspark.session import materialize
from learnspark.sources import storage

REPLY_CACHE_SCHEMA = "prompt_key string, reply string, latency_ms double"
PROMPTS_PER_TASK = 500
TIMEOUT_SECONDS = 120


class UnansweredPromptsError(RuntimeError):
    """Some requests failed permanently. Successful replies are cached, so a rerun retries only the failures."""


class MalformedReplyError(ValueError):
    """The service returned a response without message text."""


def send_request(request: Request) -> bytes:
    """Send an HTTP request and return the response body. This is the default transport."""
    with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read()


@dataclass(frozen=True)
class ChatService:
    """Client for an endpoint that implements the chat-completions API.

    Attributes:
        key_variable: Name of the environment variable that holds the API key on the executors.
        calls_per_task: Concurrent requests per task. Total load on the service is this times the cluster's core count.
    """

    url: str
    model: str
    key_variable: str | None = None
    calls_per_task: int = 4
    attempts: int = 5
    first_pause_seconds: float = 1.0
    send: Callable[[Request], bytes] = send_request

    def authorization(self) -> dict[str, str]:
        """Return the authorization header, if any. Raises `LookupError` if the API key is required but not set."""
        if not self.key_variable:
            return {}
        if not os.environ.get(self.key_variable):
            raise LookupError(
                f"The access key is missing: set {self.key_variable} on the executors"
            )
        return {"Authorization": f"Bearer {os.environ[self.key_variable]}"}

    def ask(self, prompt_key: str, message: str) -> str:
        """Request a reply, retrying network errors, server errors and rate limits with exponential backoff."""
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": prompt_key,
            **self.authorization(),
        }
        messages = [
            {"role": "system", "content": SYSTEM_PROMPT},
            {"role": "user", "content": message},
        ]
        body = json.dumps(
            {"model": self.model, "temperature": 0, "messages": messages}
        ).encode()
        for attempt in range(1, self.attempts + 1):
            try:
                return _extract_message_text(
                    self.send(Request(self.url, body, headers))
                )
            except (OSError, HTTPException) as error:
                if attempt == self.attempts or not _is_retryable(error):
                    raise
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))


class _TaskReplyCache:
    """A task's directory in the reply cache. A retried task reuses the replies saved by its earlier attempts."""

    def __init__(self, uri: str) -> None:
        self.system, self.folder = FileSystem.from_uri(uri)
        self.system.create_dir(self.folder)

    def files(self) -> list[str]:
        file_infos = self.system.get_file_info(FileSelector(self.folder))
        return [info.path for info in file_infos if info.extension == "json"]

    def entries(self, paths: list[str]) -> Iterator[dict]:
        for path in paths:
            with self.system.open_input_stream(path) as file:
                yield from map(json.loads, file.read().splitlines())

    def add(self, entries: list[dict]) -> None:
        """Write entries to a hidden temporary file and rename it, so Spark never reads a partial file."""
        file_id = uuid.uuid4().hex
        with self.system.open_output_stream(f"{self.folder}/.{file_id}.draft") as file:
            file.write("".join(json.dumps(entry) + "\n" for entry in entries).encode())
        self.system.move(
            f"{self.folder}/.{file_id}.draft", f"{self.folder}/{file_id}.json"
        )

    def merge(self) -> None:
        paths = self.files()
        self.add(list(self.entries(paths)))
        for path in paths:
            self.system.delete_file(path)


def generate_hosted_answers(
    prompts_df: DataFrame, service: ChatService, cache_dir: str
) -> DataFrame:
    """Return an audited answer and request `latency_ms` for every prompt, or raise `UnansweredPromptsError`."""
    spark = prompts_df.sparkSession
    message = format_string(
        "Question:\n%s\n\nPassages:\n%s", "question_text", "context_text"
    )
    prompt_key = sha2(
        to_json(array(lit(service.model), lit(SYSTEM_PROMPT), message)), 256
    )
    keyed_df = materialize(prompts_df.withColumn("prompt_key", prompt_key))
    storage.make_folder(spark, cache_dir)

    def read_cache() -> DataFrame:
        entries_df = (
            spark.read.schema(REPLY_CACHE_SCHEMA)
            .options(recursiveFileLookup=True, mode="FAILFAST")
            .json(cache_dir)
        )
        deduplicated_df = entries_df.groupBy("prompt_key").agg(
            F.min(struct("reply", "latency_ms")).alias("call")
        )
        return deduplicated_df.select("prompt_key", "call.*")

    requests_df = (
        keyed_df.filter("size(sources) > 0")
        .select("prompt_key", message.alias("message"))
        .distinct()
    )
    _fetch_and_cache_replies(
        materialize(requests_df.join(read_cache(), "prompt_key", "left_anti")),
        service,
        cache_dir,
    )
    return build_audited_answers(
        skew_aware_join(keyed_df, read_cache(), "prompt_key", "left").fillna(
            0.0, ["latency_ms"]
        ),
        "latency_ms",
    )


def _fetch_and_cache_replies(
    pending_df: DataFrame, service: ChatService, cache_dir: str
) -> None:
    run_uri = (
        f"{storage.to_arrow_uri(pending_df.sparkSession, cache_dir)}/{uuid.uuid4().hex}"
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        service.authorization()
        task_cache = _TaskReplyCache(f"{run_uri}/{TaskContext.get().partitionId()}")
        cached_keys = {
            entry["prompt_key"] for entry in task_cache.entries(task_cache.files())
        }

        def try_fetch_and_cache(prompt: dict) -> str | None:
            start_time = time.perf_counter()
            try:
                reply = service.ask(**prompt)
            except (OSError, HTTPException, MalformedReplyError) as error:
                return f"{type(error).__name__}: {error}"
            latency_ms = 1000 * (time.perf_counter() - start_time)
            task_cache.add(
                [
                    {
                        "prompt_key": prompt["prompt_key"],
                        "reply": reply,
                        "latency_ms": latency_ms,
                    }
                ]
            )
            return None

        uncached_prompts = [
            prompt
            for batch in batches
            for prompt in batch.to_pylist()
            if prompt["prompt_key"] not in cached_keys
        ]
        with ThreadPoolExecutor(service.calls_per_task) as pool:
            failures = list(
                filter(None, pool.map(try_fetch_and_cache, uncached_prompts))
            )
        task_cache.merge()
        yield pa.record_batch({"failure": pa.array(failures, pa.string())})

    num_partitions = math.ceil(pending_df.count() / PROMPTS_PER_TASK)
    if num_partitions:
        failures_df = pending_df.repartition(num_partitions, "prompt_key").mapInArrow(
            process_partition, "failure string"
        )
        failure_count, sample_error = failures_df.agg(
            count("*"), F.min("failure")
        ).first()
        if failure_count:
            raise UnansweredPromptsError(
                f"{failure_count:,} prompts got no reply, for example: {sample_error}"
            )


def _extract_message_text(response: bytes) -> str:
    try:
        match json.loads(response):
            case {"choices": [{"message": {"content": str(text)}}, *_]}:
                return text
    except ValueError as error:
        raise MalformedReplyError("the response is not JSON") from error
    raise MalformedReplyError("the response holds no message")


def _is_retryable(error: Exception) -> bool:
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code == HTTPStatus.TOO_MANY_REQUESTS
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
