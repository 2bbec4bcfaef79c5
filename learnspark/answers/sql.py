"""DuckDB reference queries for retrieval and citation audits, used by the tests to verify the Spark jobs."""

from learnspark.transcripts.sql import WHITESPACE_PATTERN

_CITATION_PATTERN_SQL = rf"'\[Section:{WHITESPACE_PATTERN}*(.*?),{WHITESPACE_PATTERN}*Lecture:{WHITESPACE_PATTERN}*(.*?)\]'"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def format_citation_sql(source: str) -> str:
    section = strip_sql(f"coalesce({source}.section, 'Unknown Section')")
    lecture = strip_sql(f"coalesce({source}.lecture, 'Unknown Lecture')")
    return f"'[Section: ' || {section} || ', Lecture: ' || {lecture} || ']'"


def audit_replies_sql(replies_sql: str) -> str:
    """Return SQL that adds the four audit columns to a query with `reply` and `sources` columns."""
    return f"""
        SELECT * EXCLUDE (cited, allowed), len(cited)::INT AS citation_count,
               coalesce((len([c FOR c IN cited IF list_contains(allowed, c)]) * 20000 + len(cited))
                            // nullif(2 * len(cited), 0) / 10000, 0) AS retrieval_accuracy,
               citation_count > 0 AND retrieval_accuracy < 1 AS hallucination_flag,
               if(len(sources) > 0, round(0.4 * least(len(sources) / 4, 1) + 0.4 * retrieval_accuracy
                                          + if(length({strip_sql("reply")}) > 20, 0.2, 0), 4), 0.05) AS confidence
        FROM (SELECT *, regexp_extract_all(reply, {_CITATION_PATTERN_SQL}) AS cited, [{format_citation_sql("s")} FOR s IN sources] AS allowed
              FROM ({replies_sql}))
    """


LOGGED_REPLIES = "SELECT DISTINCT question_id, reply, sources, latency_ms FROM course_questions WHERE reply IS NOT NULL"

RETRIEVE_TOP_PASSAGES = """
    SELECT question_id,
           row_number() OVER (PARTITION BY question_id ORDER BY squared_distance, passage_id)::INT AS rank_no,
           passage_id, squared_distance
    FROM (SELECT DISTINCT question_id, passage_id,
                 list_sum([(pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2 FOR pair IN list_zip(q.embedding, p.embedding)])
                     AS squared_distance
          FROM course_questions q JOIN course_passages p USING (collection_id)
          WHERE q.embedding IS NOT NULL AND p.embedding IS NOT NULL)
    QUALIFY rank_no <= 4
"""

GROUNDED_QUESTIONS = f"""
    SELECT DISTINCT question_id, coalesce(found, []) AS sources,
           concat_ws(chr(10), 'Lecture: ' || question_lecture, 'Title: ' || question_title, 'Body: ' || question_body)
               AS question_text
    FROM course_questions
    LEFT JOIN (SELECT question_id, list(struct_pack(rank_no, passage_id, section, lecture, text) ORDER BY rank_no)
                          AS found
               FROM ({RETRIEVE_TOP_PASSAGES}) JOIN course_passages USING (passage_id) GROUP BY 1) USING (question_id)
    WHERE question_lecture != '' AND question_title != '' AND question_body != ''
"""

BUILD_ANSWER_PROMPTS = f"""
    SELECT question_id, question_text, len(sources)::INT AS passages,
           coalesce(array_to_string([
               '[' || s.rank_no || '] Section: ' || coalesce(s.section, 'Unknown Section') || ' | Lecture: '
                   || coalesce(s.lecture, 'Unknown Lecture') || chr(10) || {strip_sql("s.text")}
               FOR s IN sources], chr(10) || chr(10)), '') AS context_text
    FROM ({GROUNDED_QUESTIONS})
"""

EXTRACT_CITATIONS = f"""
    SELECT question_id, citation_no::INT AS citation_no, citation, {strip_sql("section")} AS section,
           {strip_sql("lecture")} AS lecture
    FROM (SELECT question_id, generate_subscripts(regexp_extract_all(reply, {_CITATION_PATTERN_SQL}), 1) AS citation_no,
                 unnest(regexp_extract_all(reply, {_CITATION_PATTERN_SQL})) AS citation,
                 unnest(regexp_extract_all(reply, {_CITATION_PATTERN_SQL}, 1)) AS section,
                 unnest(regexp_extract_all(reply, {_CITATION_PATTERN_SQL}, 2)) AS lecture
          FROM ({LOGGED_REPLIES}))
"""

AUDIT_LOGGED_REPLIES = f"SELECT * EXCLUDE (reply, sources, latency_ms) FROM ({audit_replies_sql(LOGGED_REPLIES)})"

LIST_INVENTED_CITATIONS = f"""
    WITH shown AS (
        SELECT DISTINCT question_id, {strip_sql("coalesce(s.section, 'Unknown Section')")} AS section,
               {strip_sql("coalesce(s.lecture, 'Unknown Lecture')")} AS lecture, 1 AS valid
        FROM (SELECT question_id, unnest(sources) AS s FROM course_questions))
    SELECT question_id, citation_no, section, lecture,
           avg(coalesce(valid, 0)) OVER (PARTITION BY question_id) AS valid_ratio, valid_ratio > 0 AS citations_valid
    FROM ({EXTRACT_CITATIONS}) LEFT JOIN shown USING (question_id, section, lecture)
    QUALIFY valid IS NULL
"""

ANSWER_QUALITY = f"""
    SELECT count(*) AS requests_total,
           round(coalesce(avg(coalesce(if(isnan(latency_ms), NULL, latency_ms), 0)), 0), 4) AS avg_latency_ms,
           round(coalesce(avg(retrieval_accuracy), 0), 4) AS avg_retrieval_accuracy,
           round(coalesce(avg(hallucination_flag::INT), 0), 4) AS hallucination_rate
    FROM ({audit_replies_sql(LOGGED_REPLIES)})
"""
