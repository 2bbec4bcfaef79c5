"""Split paginated Markdown transcripts into blocks tagged with section, lecture and topic.

A level 1-3 header starts a block, sets the tag for its level and clears deeper tags; a # inside a
code fence is not a header. Lines are trimmed and empty lines are dropped.

Long documents are never assembled in full. Pages are grouped into spans of bounded length, and each
span is split independently. State carried between spans (open fence, block count, tags) is computed
from small per-span aggregates, and only multi-span documents incur that cost.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

from learnspark.functions.text import strip
from learnspark.operators.bounded import broadcast_if_small
from learnspark.session import materialize

SPAN_PAGES = 64
TAG_COLUMNS = ("section", "lecture", "topic")
BLOCK_COLUMNS = ("doc_id", "block_no", *TAG_COLUMNS)
SPAN_KEYS = ["doc_id", "span"]

# These patterns expect every line, including the first, to start with a newline.
_LINE = r"\n[^\n]*+"
_FENCE = r"\n(```|~~~)"
_HEADER = r"\n(#{1,3})(?![^ \n])([^\n]*+)"
_LINE_OR_CODE = (
    _FENCE + r"[^\n]*+(?:(?!\n\1)" + _LINE + ")*+(?:" + _LINE + ")?+|" + _LINE
)
_BLOCK_FRAGMENT = r"(?:(?:\G|(?!\n#{1,3}(?![^ \n])))(?:" + _LINE_OR_CODE + "))++"

_SPAN_WINDOW = "partition by doc_id order by span"
_PRECEDING_SPANS_WINDOW = (
    f"{_SPAN_WINDOW} rows between unbounded preceding and 1 preceding"
)


class SplitDocuments(NamedTuple):
    """Complete blocks of single-span documents (`whole`) and per-span block fragments of longer ones (`pieces`).

    A fragment with `continues` set keeps the leading newline that joins it to the previous fragment.
    """

    whole: DataFrame
    pieces: DataFrame


def split_blocks(pages: DataFrame, span_pages: int = SPAN_PAGES) -> DataFrame:
    """Return one row per block: `doc_id`, 1-based `block_no`, the three tags and `text` including the header."""
    blocks, fragments = split_documents(pages, span_pages)
    merged_text = expr(
        "array_join(sort_array(collect_list(struct(span, text))).text, '') as text"
    )
    return blocks.unionByName(fragments.groupBy(*BLOCK_COLUMNS).agg(merged_text))


def strip_tag_labels(df: DataFrame) -> DataFrame:
    """Remove a leading 'Section:', 'Lecture:' or 'Topic:' from its tag, so that citations do not repeat it."""
    return df.withColumns(
        {
            tag: regexp_replace(tag, rf"(?U)\A{tag.title()}:\s*", "")
            for tag in TAG_COLUMNS
        }
    )


def split_documents(pages: DataFrame, span_pages: int = SPAN_PAGES) -> SplitDocuments:
    """Split `doc_id, page_no, text` rows into blocks and fragments. Input may be duplicated or out of order."""
    pages = pages.select(
        "doc_id", "page_no", "text", floor(col("page_no") / span_pages).alias("span")
    )
    counts = (
        pages.select(SPAN_KEYS)
        .distinct()
        .withColumn("spans", count("*").over(Window.partitionBy("doc_id")))
    )
    multi_span_keys = broadcast_if_small(counts.filter("spans > 1").select(SPAN_KEYS))

    single_span = _build_span_texts(pages.join(multi_span_keys, SPAN_KEYS, "left_anti"))
    blocks = _split_spans_at_headers(
        single_span.selectExpr("*", "'' as open_fence", "true as is_first")
    )
    multi_span = materialize(
        _build_span_texts(pages.join(multi_span_keys, SPAN_KEYS, "left_semi"))
    )
    fragments = materialize(
        _split_spans_at_headers(
            multi_span.join(_compute_span_start_states(multi_span), SPAN_KEYS)
        )
    )
    return SplitDocuments(
        blocks.selectExpr(
            "doc_id",
            "int(block_no) as block_no",
            *(f"{tag}.title as {tag}" for tag in TAG_COLUMNS),
            "text",
        ),
        fragments.join(_compute_span_carryover(fragments), SPAN_KEYS).selectExpr(
            *SPAN_KEYS,
            "int(block_no + coalesce(earlier_blocks, 0)) as block_no",
            *(f"coalesce({tag}, earlier_{tag}).title as {tag}" for tag in TAG_COLUMNS),
            "continues",
            "text",
        ),
    )


def _build_span_texts(pages: DataFrame) -> DataFrame:
    """Concatenate each span's trimmed, non-empty lines in page order, prefixing each with a newline."""
    merged_text = expr(
        "array_join(sort_array(collect_set(struct(page_no, text))).text, '\\n') as text"
    )
    spans = pages.filter("text is not null").groupBy(SPAN_KEYS).agg(merged_text)
    lines = array_remove(transform(split("text", "\n"), strip), "")
    text = array_join(array_prepend(lines, ""), "\n")
    # Drop blank spans with explode; a filter would make the optimizer compute the text twice.
    return spans.withColumn("text", explode(array_remove(array(text), "")))


def _compute_span_start_states(spans: DataFrame) -> DataFrame:
    """Return whether each span `is_first` in its document, and the marker of any code fence open at its start.

    The states are 0 (no fence), 1 (inside ```) and 2 (inside ~~~). A fence line of type m maps state x
    to (m - x) mod 3, so the state at any position is an alternating sum of the preceding fence types.
    """
    fences = spans.select(
        *SPAN_KEYS, regexp_extract_all("text", lit(_FENCE), 1).alias("marks")
    )
    terms = (
        "transform(marks, (mark, i) -> if(mark = '~~~', 2, 1) * if(i % 2 = 0, -1, 1))"
    )
    totals = fences.selectExpr(
        *SPAN_KEYS,
        "size(marks) as count",
        f"aggregate({terms}, 0, (a, b) -> a + b) as total",
    )
    signed_totals = totals.selectExpr(
        "*", f"if(sum(count) over ({_PRECEDING_SPANS_WINDOW}) % 2 = 1, -1, 1) as sign"
    )
    start_states = signed_totals.selectExpr(
        *SPAN_KEYS,
        f"pmod(sign * sum(sign * total) over ({_PRECEDING_SPANS_WINDOW}), 3) as state",
        f"row_number() over ({_SPAN_WINDOW}) = 1 as is_first",
    )
    return start_states.selectExpr(
        *SPAN_KEYS,
        "is_first",
        "decode(state, 1, '\\n```', 2, '\\n~~~', '') as open_fence",
    )


def _split_spans_at_headers(spans: DataFrame) -> DataFrame:
    """Split each span before its headers, then number blocks and forward-fill tags within the span.

    A tag is null until a header in the span sets it. A cleared tag is a struct with a null `title`.
    """
    matches = regexp_extract_all(concat("open_fence", "text"), lit(_BLOCK_FRAGMENT), 0)
    fragments = spans.select(
        *SPAN_KEYS,
        "open_fence",
        "is_first",
        posexplode(matches).alias("position", "text"),
    )
    pattern = rf"\A{_HEADER}"
    with_headers = fragments.withColumns(
        {
            "level": length(regexp_extract("text", pattern, 1)),
            "title": strip(regexp_extract("text", pattern, 2)),
        }
    ).withColumn("continues", expr("level = 0 and not is_first"))
    running_window = (
        "over (partition by doc_id, span order by position rows unbounded preceding)"
    )
    tag_exprs = (
        f"last(if(level between 1 and {depth}, struct(if(level = {depth}, title, null) as title), null), true) "
        f"{running_window} as {tag}"
        for depth, tag in enumerate(TAG_COLUMNS, 1)
    )
    return with_headers.selectExpr(
        *SPAN_KEYS,
        f"count_if(not continues) {running_window} as block_no",
        *tag_exprs,
        "continues",
        "substring(text, if(continues, length(open_fence) + 1, 2)) as text",
    )


def _compute_span_carryover(fragments: DataFrame) -> DataFrame:
    """For each span, return the cumulative block count and latest tags of the preceding spans."""
    end_states = fragments.groupBy(SPAN_KEYS).agg(
        F.max("block_no").alias("blocks"),
        *(max_by(tag, "block_no").alias(tag) for tag in TAG_COLUMNS),
    )
    return end_states.selectExpr(
        *SPAN_KEYS,
        f"sum(blocks) over ({_PRECEDING_SPANS_WINDOW}) as earlier_blocks",
        *(
            f"last({tag}, true) over ({_PRECEDING_SPANS_WINDOW}) as earlier_{tag}"
            for tag in TAG_COLUMNS
        ),
    )
