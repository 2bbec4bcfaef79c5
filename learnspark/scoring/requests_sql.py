"""DuckDB reference queries that the tests use to verify the Spark request validation jobs."""

from learnspark.features.engineered import INPUT_COLUMNS, MEASURE_TYPES

_MEASURE_TEMPLATE = """
    CASE WHEN isfinite(try_cast(sent->>'{name}' AS DOUBLE)) AND try_cast(sent->>'{name}' AS DOUBLE) >= 0
              AND try_cast(sent->>'{name}' AS DOUBLE) = try_cast(sent->>'{name}' AS {kind})
         THEN try_cast(sent->>'{name}' AS {kind}) END AS {name}
"""

VALIDATED_RECORDS = f"""
    WITH bodies AS (
        SELECT DISTINCT request_id, received_at, if(json_valid(body), body, 'null')::JSON AS body
        FROM scoring_requests),
    listed AS (
        SELECT *, if(json_exists(body, '$.records'), json_extract(body, '$.records[*]'), [body]) AS records,
               len(records) > 0 AND list_bool_and([json_type(r) = 'OBJECT' IS TRUE FOR r IN records]) AS shaped
        FROM bodies),
    each_record AS (
        SELECT request_id, received_at, unnest(if(shaped, records, [NULL])) AS sent,
               unnest(if(shaped, generate_series(1, len(records)), [0]))::INT AS record_no
        FROM listed),
    typed AS (
        SELECT request_id, received_at, record_no,
               CASE WHEN json_type(sent->'student_country') = 'VARCHAR'
                         AND length(sent->>'student_country') BETWEEN 2 AND 64
                    THEN sent->>'student_country' END AS student_country,
               {", ".join(_MEASURE_TEMPLATE.format(name=name, kind=data_type) for name, data_type in MEASURE_TYPES.items())}
        FROM each_record),
    judged AS (
        SELECT *, if(record_no = 0, 'bad_body', coalesce(array_to_string(list_sort([
                   {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in INPUT_COLUMNS)},
                   if(practice_exams_passed > practice_exams_started, 'passed_exceeds_started', NULL)]), ','), ''))
                   AS errors
        FROM typed)
    SELECT *, bool_and(errors = '') OVER (PARTITION BY request_id) AS request_accepted FROM judged
"""

VALID_RECORDS = f"SELECT * EXCLUDE (errors, request_accepted) FROM ({VALIDATED_RECORDS}) WHERE request_accepted"
