"""Split blocks into overlapping token windows.

Multi-span blocks are never assembled in full. Each fragment uses its token offset to compute its part
of each window, so even a document without headers is chunked in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from learnspark.functions.text import WHITE_SPACE
from learnspark.transcripts.blocks import (
    BLOCK_COLUMNS,
    SPAN_PAGES,
    split_documents,
    strip_tag_labels,
)
from learnspark.transcripts.cleaning import WordFixes, clean_fragment
from learnspark.transcripts.tokens import WORDS, Tokenizer


@dataclass(frozen=True)
class Chunking:
    """Settings for sliding windows of `size` tokens, where consecutive windows share `overlap` tokens.

    If `fixes` is set, text is cleaned first. `strip_labels` removes prefixes such as 'Section:' from tags.
    """

    tokenizer: Tokenizer = WORDS
    fixes: WordFixes | None = None
    size: int = 350
    overlap: int = 50
    span_pages: int = SPAN_PAGES
    strip_labels: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError("The overlap must be smaller than the window")
        if any(set(original) & set(WHITE_SPACE) for original, _ in self.fixes or ()):
            raise ValueError(
                "Fixes applied while chunking must each replace a single word"
            )


def chunk_pages(pages: DataFrame, settings: Chunking) -> DataFrame:
    """Return one row per window: the block's ID and tags, 1-based `chunk_no`, `token_count` and `text`.

    Chunking stops at the first window that reaches the end of the block. A character split by a
    window boundary is replaced with U+FFFD.
    """
    blocks, fragments = split_documents(pages, settings.span_pages)
    complete_windows = _split_into_windows(
        _with_tokens(blocks, settings).withColumn("offset", lit(0)), settings
    )
    partial_windows = _split_into_windows(
        _with_offsets(_with_tokens(fragments, settings), settings), settings
    )
    merged_windows = partial_windows.groupBy(*BLOCK_COLUMNS, "window").agg(
        F.max("token_count").alias("token_count"),
        expr(
            "array_join(sort_array(collect_list(struct(span, text))).text, '') as text"
        ),
    )
    windows = merged_windows.unionByName(
        complete_windows.select(merged_windows.columns)
    )
    if settings.strip_labels:
        windows = strip_tag_labels(windows)
    return windows.filter(f"window = 0 or token_count > {settings.overlap}").selectExpr(
        *BLOCK_COLUMNS[:2],
        "int(window + 1) as chunk_no",
        *BLOCK_COLUMNS[2:],
        "int(token_count) as token_count",
        "make_valid_utf8(text) as text",
    )


def _with_tokens(blocks: DataFrame, settings: Chunking) -> DataFrame:
    text = (
        col("text")
        if settings.fixes is None
        else clean_fragment("text", settings.fixes)
    )
    return blocks.withColumn("tokens", settings.tokenizer.split(text)).drop("text")


def _with_offsets(fragments: DataFrame, settings: Chunking) -> DataFrame:
    """Add `offset`, the position of each fragment's first token within its block."""
    # If the tokenizer has a separator (`glue`), text before a fragment's first separator belongs to the previous token.
    shared_tokens = "int(continues)" if settings.tokenizer.glue else "0"
    join_keys = ["doc_id", "block_no", "span"]
    token_counts = fragments.selectExpr(
        *join_keys, "size(tokens) as count", f"{shared_tokens} as shared"
    )
    offset = "sum(count - shared) over (partition by doc_id, block_no order by span) - count as offset"
    return fragments.join(token_counts.selectExpr(*join_keys, offset), join_keys)


def _split_into_windows(fragments: DataFrame, settings: Chunking) -> DataFrame:
    """Return each fragment's slice of every window it overlaps, with `token_count` from window start to slice end."""
    size = settings.size
    stride = settings.size - settings.overlap
    first_window = f"greatest(0, floor((offset - {size}) / {stride}) + 1)"
    last_window = f"greatest({first_window}, (offset + size(tokens) - 1) div {stride})"
    window_start = f"(window * {stride} - offset)"
    start = f"greatest({window_start}, 0)"
    end = f"least({window_start} + {size}, size(tokens))"
    text = f"array_join(slice(tokens, int({start} + 1), int({end} - {start})), glue)"
    slice_expr = (
        f"struct(window, {end} - {window_start} as token_count, {text} as text)"
    )
    slices = expr(
        f"inline(transform(sequence({first_window}, {last_window}), window -> {slice_expr}))"
    )
    return (
        fragments.withColumn("glue", lit(settings.tokenizer.glue))
        .select("*", slices)
        .drop("tokens", "glue")
    )
