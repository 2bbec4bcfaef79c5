"""Line deduplication by per-host frequency, using only DataFrame operations.

A line is boilerplate on a host if it appears on too large a fraction of that host's pages. The same line is kept
on hosts where it is rare. Lines are shuffled as hashes. Pages from the largest hosts are cleaned without a shuffle,
using a bounded broadcast lookup; all other pages are shuffled once to join with the lines to remove. Both paths
produce the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from learnspark.llm.frames import null_safe_key, unpack_row, salted_join, pack_row
from learnspark.session import materialize_and_free_shuffle

MAX_PAGE_RATIO = 0.02
MIN_PAGES = 5
# Maximum hosts and line hashes per host in the broadcast lookup: 16 MiB in total.
LISTED_HOSTS, LISTED_LINES = 4096, 512


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _hash_line(line: Column) -> Column:
    """Hash a line, ignoring leading and trailing spaces, tabs and carriage returns."""
    return xxhash64(btrim(line, lit(" \t\r")))


def _hash_page_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Return the `page` key, `host` and line `hashes` of each document."""
    hashes = transform(_split_lines("text"), _hash_line)
    return docs.select(
        _page_key(host), null_safe_key(host).alias("host"), hashes.alias("hashes")
    )


def _page_key(host: Column) -> Column:
    """Build the page join key. Rows with the same key have the same lines removed."""
    return struct("doc_id", xxhash64(host, lit(0), "text").alias("digest")).alias(
        "page"
    )


def _find_boilerplate_lines(
    pages: DataFrame, host_counts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the `host`, `line` hash and page `count` of each boilerplate line."""
    page_lines = pages.select("host", explode(array_distinct("hashes")).alias("line"))
    non_blank_lines = page_lines.filter(col("line") != _hash_line(lit("")))
    frequent_lines = (
        non_blank_lines.groupBy("host", "line")
        .count()
        .filter(col("count") >= min_pages)
    )
    joined = salted_join(
        frequent_lines,
        host_counts.withColumnRenamed("count", "host_pages"),
        ["host"],
        "line",
        counts=host_counts,
    )
    return joined.filter(col("count") / col("host_pages") > max_ratio).drop(
        "host_pages"
    )


def _collect_boilerplate_by_host(
    host_counts: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Collect boilerplate hashes into `listed` per `host`, for the largest hosts with at most `LISTED_LINES` hashes."""
    oversized_hosts = (
        boilerplate.groupBy("host").count().filter(col("count") > LISTED_LINES)
    )
    top_hosts = (
        host_counts.join(oversized_hosts, "host", "left_anti")
        .orderBy(desc("count"), "host")
        .limit(LISTED_HOSTS)
        .select("host")
    )
    lines = boilerplate.join(broadcast(top_hosts), "host").unionByName(
        top_hosts, allowMissingColumns=True
    )
    return lines.groupBy("host").agg(collect_list("line").alias("listed"))


def _find_removals_by_lookup(rows: DataFrame) -> DataFrame:
    """Return each `row` with the line numbers to remove (`lost`), based on its host's `listed` hashes."""

    def line_no_if_boilerplate(line: Column, line_no: Column) -> Column:
        return when(array_contains("listed", _hash_line(line)), line_no)

    return rows.select(
        "row",
        array_compact(
            transform(_split_lines("row.text"), line_no_if_boilerplate)
        ).alias("lost"),
    )


def _find_removals_by_join(
    rows: DataFrame, pages: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Like `_find_removals_by_lookup`, but scales to any amount of boilerplate. `lost` is null if no lines match."""
    numbered_lines = pages.select(
        "page", "host", posexplode("hashes").alias("line_no", "line")
    )
    non_blank_lines = numbered_lines.filter(col("line") != _hash_line(lit("")))
    matches = salted_join(
        non_blank_lines,
        boilerplate.drop("count"),
        ["host", "line"],
        "page",
        counts=boilerplate,
    )
    removals = matches.groupBy("page").agg(collect_set("line_no").alias("lost"))
    return rows.join(removals, "page", "left").select("row", "lost")


def _find_lines_to_remove(
    docs: DataFrame, host: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each `row` with the line numbers to remove (`lost`)."""
    pages = materialize_and_free_shuffle(_hash_page_lines(docs, host))
    host_counts = materialize_and_free_shuffle(pages.groupBy("host").count())
    boilerplate = materialize_and_free_shuffle(
        _find_boilerplate_lines(pages, host_counts, max_ratio, min_pages)
    )
    lookup = broadcast(
        materialize_and_free_shuffle(
            _collect_boilerplate_by_host(host_counts, boilerplate)
        )
    )
    rows = docs.select(_page_key(host), null_safe_key(host).alias("host"), pack_row())
    other_rows, other_pages, other_boilerplate = (
        df.join(lookup, "host", "left_anti") for df in (rows, pages, boilerplate)
    )
    if other_boilerplate.isEmpty():
        return _find_removals_by_lookup(rows.join(lookup, "host", "left"))
    return _find_removals_by_lookup(rows.join(lookup, "host")).union(
        _find_removals_by_join(other_rows, other_pages, other_boilerplate)
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column,
    max_ratio: float = MAX_PAGE_RATIO,
    min_pages: int = MIN_PAGES,
    count_lines: bool = True,
) -> DataFrame:
    """Remove lines from `docs` (`doc_id`, `text`, ...) that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages; otherwise small hosts would lose all their text. A line
    counts once per page, but all its occurrences are removed. Blank lines are always kept. `count_lines` adds
    `n_lines` and `removed_lines`, overwriting any columns with those names; all other columns are preserved.

    Every row counts as a page, including duplicates and regardless of its ID. Null hosts are grouped as one host.
    Null text stays null and has zero lines; a page containing only boilerplate is kept with empty text. Empty input
    returns an empty DataFrame.
    """
    removals = _find_lines_to_remove(docs, host, max_ratio, min_pages).withColumn(
        "lines", _split_lines("row.text")
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "lost")
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    output_cols = {
        "text": when(array_size("lost") > 0, cleaned_text).otherwise(col("row.text"))
    }
    if count_lines:
        output_cols["n_lines"] = coalesce(array_size("lines"), lit(0))
        output_cols["removed_lines"] = coalesce(array_size("lost"), lit(0))
    return unpack_row(removals, output_cols)
