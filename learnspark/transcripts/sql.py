"""DuckDB SQL reference implementation of transcript cleaning, used in tests to verify the Spark job."""

WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"

CLEAN_TRANSCRIPT_TEXT = rf"""
    SELECT DISTINCT doc_id, page_no,
           regexp_replace(trim(regexp_replace(text, '{WHITESPACE_PATTERN}+', ' ', 'g'))
                              .replace('tableaux', 'Tableau').replace('tableau', 'Tableau'),
                          ' ([,.!?;:])', '\1', 'g') AS text
    FROM transcript_pages
"""
