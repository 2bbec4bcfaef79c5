"""Clean speech recognition and page extraction artifacts from transcript text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, trim

from learnspark.functions.text import collapse_whitespace

WordFixes = Sequence[tuple[str, str]]

# Transcription errors and their corrections, applied in order.
WORD_FIXES: WordFixes = (("tableaux", "Tableau"), ("tableau", "Tableau"))


def clean_text(text: Column | str, fixes: WordFixes = WORD_FIXES) -> Column:
    """Collapse and trim whitespace, apply literal replacements, and remove spaces before punctuation."""
    return _apply_text_fixes(trim(collapse_whitespace(text)), fixes)


def clean_fragment(text: Column | str, fixes: WordFixes = WORD_FIXES) -> Column:
    """Clean a fragment like `clean_text` but without trimming, since leading whitespace marks a word boundary."""
    return _apply_text_fixes(collapse_whitespace(text), fixes)


def _apply_text_fixes(text: Column, fixes: WordFixes) -> Column:
    for original, replacement in fixes:
        text = replace(text, lit(original), lit(replacement))
    return regexp_replace(text, " (?=[,.!?;:])", "")
