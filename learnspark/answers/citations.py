"""Extract citations from a `reply` and validate them against the `sources` provided to the answerer.

A reply and its sources are in the same row, so validation is row-level and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from learnspark.functions.numbers import ratio_or_zero, rounded_ratio
from learnspark.functions.text import strip

# Citation syntax and placeholders for missing tags. The regex flags make \s match Unicode whitespace and
# make the dot treat only line feeds as line terminators.
CITATION_PATTERN = r"(?Ud)\[Section:\s*(.*?),\s*Lecture:\s*(.*?)\]"
CITATION_FORMAT = "[Section: %s, Lecture: %s]"
UNKNOWN_SECTION = "Unknown Section"
UNKNOWN_LECTURE = "Unknown Lecture"

# Confidence score: weights, source count for full coverage, and the length a reply must exceed to be substantive.
COVERAGE_WEIGHT = 0.4
ACCURACY_WEIGHT = 0.4
SUBSTANCE_WEIGHT = 0.2
FULL_COVERAGE_SOURCES = 4
MIN_SUBSTANTIVE_LENGTH = 20
CONFIDENCE_WITHOUT_SOURCES = 0.05

QUALITY_TOTALS_SCHEMA = (
    "requests_total bigint, latency double, accuracy double, flagged bigint"
)


def get_source_tags(source: Column) -> tuple[Column, Column]:
    """Return a source's section and lecture, replacing nulls with placeholders."""
    return coalesce(source["section"], lit(UNKNOWN_SECTION)), coalesce(
        source["lecture"], lit(UNKNOWN_LECTURE)
    )


def citation_of(source: Column) -> Column:
    """Format the canonical citation string for a source."""
    return format_string(CITATION_FORMAT, *map(strip, get_source_tags(source)))


def extract_citations(replies_df: DataFrame) -> DataFrame:
    """Return one row per citation, including duplicates, with its position, text and trimmed tags."""
    citations_df = replies_df.select(
        "question_id",
        posexplode(_extract_citation_group(0)).alias("position", "citation"),
    )
    section, lecture = (
        strip(regexp_extract("citation", CITATION_PATTERN, group)) for group in (1, 2)
    )
    citation_no = expr("position + 1 as citation_no")
    return citations_df.select(
        "question_id",
        citation_no,
        "citation",
        section.alias("section"),
        lecture.alias("lecture"),
    )


def audit_replies(replies_df: DataFrame, forgive_spacing: bool = False) -> DataFrame:
    """Add `citations`, their count, the fraction that match a source, a hallucination flag and a confidence score.

    `invalid_citations` lists the citations that match no source, and `citations_valid` is true if at least one matches.
    Citations must match exactly, unless `forgive_spacing` is set, in which case only the two trimmed tags are compared.
    """
    cited, allowed = (
        _build_tag_pairs()
        if forgive_spacing
        else (_extract_citation_group(0), transform("sources", citation_of))
    )
    citations_df = replies_df.withColumns(
        {"citations": _extract_citation_group(0), "_named": cited, "_allowed": allowed}
    )
    invalid_citations = expr(
        "filter(citations, (_, i) -> array_contains(_allowed, _named[i]) is not true)"
    )
    valid_count = size("citations") - size("invalid_citations")
    count_cols = {
        "citations_valid": valid_count > 0,
        "citation_count": size("citations"),
        "_valid": valid_count,
    }
    counts_df = citations_df.withColumn(
        "invalid_citations", invalid_citations
    ).withColumns(count_cols)
    accuracy = coalesce(rounded_ratio("_valid", "citation_count", 4), lit(0.0))
    confidence = (
        COVERAGE_WEIGHT * least(size("sources") / FULL_COVERAGE_SOURCES, lit(1.0))
        + ACCURACY_WEIGHT * col("retrieval_accuracy")
        + SUBSTANCE_WEIGHT
        * (length(strip("reply")) > MIN_SUBSTANTIVE_LENGTH).cast("int")
    )
    audit_cols = {
        "hallucination_flag": expr("citation_count > 0 and retrieval_accuracy < 1"),
        "confidence": when(size("sources") > 0, F.round(confidence, 4)).otherwise(
            CONFIDENCE_WITHOUT_SOURCES
        ),
    }
    return (
        counts_df.withColumn("retrieval_accuracy", accuracy)
        .withColumns(audit_cols)
        .drop("_named", "_allowed", "_valid")
    )


def find_hallucinated_citations(replies_df: DataFrame) -> DataFrame:
    """Return one row per citation whose tags match no source, ignoring whitespace around the tags."""
    cited_tags, source_tags = _build_tag_pairs()
    tags_df = replies_df.select(
        "question_id", cited_tags.alias("cited"), source_tags.alias("shown")
    )
    numbered_sql = "transform(cited, (tags, i) -> struct(i + 1 as citation_no, tags))"
    invalid_sql = f"filter({numbered_sql}, citation -> array_contains(shown, citation.tags) is not true)"
    valid_count_sql = "size(filter(cited, tags -> array_contains(shown, tags)))"
    counts_df = tags_df.selectExpr(
        "*", "size(cited) as total", f"{valid_count_sql} as valid"
    )
    return counts_df.selectExpr(
        "question_id", "total", "valid", f"inline({invalid_sql})"
    ).selectExpr(
        "question_id",
        "citation_no",
        "tags.*",
        "valid / total as valid_ratio",
        "valid > 0 as citations_valid",
    )


def select_quality_metrics(questions_df: DataFrame) -> DataFrame:
    """Audit answered questions and select only the columns `answer_quality` needs, to keep deduplication cheap."""
    audited = audit_replies(questions_df.filter("reply is not null"))
    return audited.select(
        "question_id",
        "asked_at",
        "latency_ms",
        "retrieval_accuracy",
        "hallucination_flag",
    )


def quality_sums(audited: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate the `QUALITY_TOTALS_SCHEMA` totals per group. The totals are additive across batches."""
    return audited.groupBy(*by).agg(
        expr("count(*) as requests_total"),
        expr("sum(coalesce(nanvl(latency_ms, 0d), 0d)) as latency"),
        expr("sum(retrieval_accuracy) as accuracy"),
        expr("count_if(hallucination_flag) as flagged"),
    )


def quality_figures(sums: DataFrame) -> DataFrame:
    """Convert quality totals to means, which are 0 when there are no replies."""
    total_col_by_metric = {
        "avg_latency_ms": "latency",
        "avg_retrieval_accuracy": "accuracy",
        "hallucination_rate": "flagged",
    }
    mean_cols = {
        metric: F.round(ratio_or_zero(total, "requests_total"), 4)
        for metric, total in total_col_by_metric.items()
    }
    return sums.withColumns(mean_cols).drop(*total_col_by_metric.values())


def answer_quality(audited: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute the reply count, mean latency, mean accuracy and hallucination rate per group."""
    return quality_figures(quality_sums(audited, by))


def _extract_citation_group(group: int) -> Column:
    return regexp_extract_all("reply", lit(CITATION_PATTERN), group)


def _build_tag_pairs() -> tuple[Column, Column]:
    """Return two arrays of trimmed (section, lecture) structs: one for the citations and one for the sources."""
    source_tags = transform(
        "sources", lambda source: _trimmed_tag_struct(*get_source_tags(source))
    )
    return (
        zip_with(
            _extract_citation_group(1), _extract_citation_group(2), _trimmed_tag_struct
        ),
        source_tags,
    )


def _trimmed_tag_struct(section: Column, lecture: Column) -> Column:
    return struct(strip(section).alias("section"), strip(lecture).alias("lecture"))
