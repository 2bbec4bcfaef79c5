"""Parse and validate JSON prediction requests in batch or streaming jobs.

A request body is a single record or an object with a `records` array. Each record needs a country of 2 to
64 characters and all six measures as finite, non-negative numbers (quoted or unquoted). Exams passed must
not exceed exams started. If any record is invalid, the whole request is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, inline, lit, md5, when

from learnspark.features.engineered import (
    COUNTRY,
    INPUT_COLUMNS,
    MEASURE_TYPES,
    MEASURES,
)
from learnspark.functions.columns import evaluate_once
from learnspark.functions.numbers import is_number_sql
from learnspark.session import materialize
from learnspark.sources.formats import write_table

COUNTRY_LENGTH_BOUNDS = (2, 64)

# Parse measures as strings and the country as a variant, so a type mismatch invalidates only that field.
_RECORD_FIELDS = ", ".join(
    [f"{COUNTRY}: variant", *(f"{name}: string" for name in MEASURES)]
)
_BODY_FIELDS = f"records: array<struct<{_RECORD_FIELDS}>>, {_RECORD_FIELDS}"
_ENVELOPE_SCHEMA = f"parts array<struct<{_BODY_FIELDS}, seal: string>>, flaw string"


def validate_requests(requests_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add `request_accepted` and a `records` array of `record_no`, typed `fields` and `errors`.

    A malformed body yields a single record numbered 0 with the error 'bad_body'. With `strict`, the
    first rejected request fails the job.
    """
    # The parser ignores text after the first JSON value, so wrap the body in an array between two sentinels.
    # A body that closes the array early loses a sentinel and cannot forge one, since it holds the body's own hash.
    sentinel = concat(lit('{"seal":"'), md5("body"), lit('"}'))
    envelope = concat(
        lit('{"parts":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        envelope,
        _ENVELOPE_SCHEMA,
        {"columnNameOfCorruptRecord": "flaw", "allowSingleQuotes": "false"},
    )
    fields_sql = ", ".join(
        [
            f"{_country_sql()} as {COUNTRY}",
            *(f"{_measure_sql(name)} as {name}" for name in MEASURES),
        ]
    )
    records = expr(f"""
        coalesce(
            transform(transform({_raw_records_sql()}, sent -> struct({fields_sql})),
                      (fields, i) -> struct(i + 1 as record_no, fields, {_errors_sql()} as errors)),
            array(struct(0 as record_no, null as fields, 'bad_body' as errors)))
        """)
    validated_df = requests_df.withColumn("parsed", evaluate_once(parsed)).withColumn(
        "records", evaluate_once(records)
    )
    is_accepted = expr("forall(records, record -> record.errors = '')")
    if strict:
        is_accepted = when(is_accepted, True).otherwise(
            expr("raise_error('Rejected request ' || request_id)")
        )
    return validated_df.withColumn("request_accepted", is_accepted).drop("parsed")


def route_requests(requests_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed records of accepted requests and quarantine rejected requests under `output_dir`.

    Returns one row per record with its sorted, comma-separated errors and whether its request was accepted.
    """
    validated_df = materialize(validate_requests(requests_df.distinct()))
    write_table(accepted_records(validated_df), f"{output_dir}/accepted_records")
    write_table(rejected_requests(validated_df), f"{output_dir}/rejected_requests")
    records_df = validated_df.select(
        "request_id", "request_accepted", inline("records")
    )
    return records_df.select("request_id", "record_no", "errors", "request_accepted")


def extract_valid_records(requests_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests and return the typed records of the valid ones."""
    return accepted_records(
        validate_requests(
            requests_df.select("request_id", "received_at", "body").distinct()
        )
    )


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records of accepted requests, with the request ID and arrival time."""
    records_df = validated_df.filter("request_accepted").select(
        "request_id", "received_at", inline("records")
    )
    return records_df.select("request_id", "received_at", "record_no", "fields.*")


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Rejected requests with their body as sent, and the errors of each failing record as `reasons`."""
    reasons_sql = "transform(filter(records, r -> r.errors != ''), r -> struct(r.record_no, r.errors)) as reasons"
    return validated_df.filter("not request_accepted").selectExpr(
        "request_id", "received_at", "body", reasons_sql
    )


def _raw_records_sql() -> str:
    """Build a SQL expression that returns the raw records, or null if the body is malformed."""
    body = "parsed.parts[1]"
    return f"""
        case
            when parsed.flaw is not null or array_size(parsed.parts) is distinct from 3 then null
            when (parsed.parts[0].seal = md5(body) and parsed.parts[2].seal = md5(body)) is not true then null
            when {body} is null then null
            when {body}.records is not null
                then if(size({body}.records) > 0 and forall({body}.records, r -> r is not null), {body}.records, null)
            when contains(body, 'null') and array_contains(json_object_keys(body), 'records') then null
            else array(struct({", ".join(f"{body}.{name}" for name in INPUT_COLUMNS)}))
        end
    """


def _country_sql() -> str:
    raw_country = f"sent.{COUNTRY}"
    has_valid_length = "length(string({})) between {} and {}".format(
        raw_country, *COUNTRY_LENGTH_BOUNDS
    )
    return f"if(schema_of_variant({raw_country}) = 'STRING' and {has_valid_length}, string({raw_country}), null)"


def _measure_sql(name: str) -> str:
    raw_value = f"sent.{name}"
    double_value = f"double(sent.{name})"
    if MEASURE_TYPES[name] == "double":
        typed_value = f"nullif({double_value}, double('infinity'))"
    else:
        integer_value = f"try_cast(try_cast({raw_value} as decimal(19)) as bigint)"
        typed_value = f"if({double_value} % 1 = 0, {integer_value}, null)"
    return (
        f"if({is_number_sql(raw_value)} and {double_value} >= 0, {typed_value}, null)"
    )


def _errors_sql() -> str:
    error_conditions = {name: f"fields.{name} is null" for name in INPUT_COLUMNS}
    error_conditions["passed_exceeds_started"] = (
        "fields.practice_exams_passed > fields.practice_exams_started"
    )
    error_exprs = ", ".join(
        f"if({error_conditions[name]}, '{name}', null)"
        for name in sorted(error_conditions)
    )
    return f"concat_ws(',', {error_exprs})"
