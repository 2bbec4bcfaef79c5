"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines
), hosts AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS holders FROM trimmed
), judged AS (
    SELECT doc_id, line, line_no, content <> '' AND holders >= 5 AND holders / pages > 0.02 AS lost
    FROM counted JOIN hosts ON counted.source IS NOT DISTINCT FROM hosts.source
)
SELECT doc_id, source,
       CASE WHEN text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT lost), '') END AS text,
       count(line)::INTEGER AS n_lines,
       (count(*) FILTER (lost))::INTEGER AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source, documents.text
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
