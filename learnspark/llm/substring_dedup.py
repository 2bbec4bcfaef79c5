"""Substring deduplication: remove passages that also appear in a document with a smaller id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from learnspark.llm.frames import unpack_row, bloom_prefilter, pack_row
from learnspark.llm.passages import (
    PASSAGE_SCHEMA,
    TEXT_KEY,
    PassageSettings,
    find_passages,
    text_key,
)
from learnspark.llm.words import TokenizedTexts, reduce_segments, iter_text_slices
from learnspark.session import materialize_and_free_shuffle


def _find_minimal_cover(passages: pa.ListArray) -> pa.ListArray:
    """Return the fewest passages that cover the same words in each text, in order. Break ties by fewest edits."""
    flat = passages.flatten()
    text_indices = np.repeat(
        np.arange(len(passages)), np.asarray(passages.value_lengths())
    )
    fields = dict(zip(flat.type.names, map(np.asarray, flat.flatten()), strict=True))
    order = np.lexsort(
        [
            text_indices,
            fields["start"],
            -fields["end"],
            fields["edits"],
            *fields.values(),
        ][::-1]
    )
    # Pack the text index into the high bits so that word positions increase across texts.
    starts, ends = (
        (text_indices << 32 | fields[name][order]).tolist() for name in ("start", "end")
    )
    cover: list[int] = []
    for index, end in enumerate(ends):
        if not cover or end > ends[cover[-1]]:
            if len(cover) > 1 and starts[index] <= ends[cover[-2]]:
                cover.pop()
            cover.append(index)
    offsets = np.searchsorted(text_indices[cover], np.arange(len(passages) + 1))
    return pa.ListArray.from_arrays(offsets, flat.take(order[cover]))


def _remove_passages_arrow(texts: pa.Array, passages: pa.ListArray) -> pa.StructArray:
    """Remove each passage and its trailing whitespace."""
    tokens = TokenizedTexts(texts)
    covers = _find_minimal_cover(passages)
    base_offsets = np.repeat(tokens.bounds[:-1], np.asarray(covers.value_lengths()))
    is_removed = np.zeros(len(tokens.starts), bool)
    for start, end in zip(
        *(
            base_offsets + np.asarray(covers.values.field(name))
            for name in ("start", "end")
        ),
        strict=True,
    ):
        is_removed[start:end] = True
    # Each text's leading whitespace is a separate segment and is always preserved.
    segment_bounds = np.insert(tokens.starts, tokens.bounds, tokens.text_bounds)
    sizes = np.diff(segment_bounds)
    keep_mask = np.insert(~is_removed, tokens.bounds[:-1], True)
    offsets = np.append(0, np.cumsum(sizes * keep_mask))[
        tokens.bounds + np.arange(len(tokens.bounds))
    ]
    deduped_texts = [
        chunk.tobytes()
        for chunk in np.split(tokens.data[np.repeat(keep_mask, sizes)], offsets[1:-1])
    ]
    removed_counts = reduce_segments(np.add, is_removed.astype(np.int32), tokens.bounds)
    return pa.StructArray.from_arrays(
        [deduped_texts, removed_counts, covers], ["text", "removed_words", "passages"]
    )


def _remove_passages(text: Column, passages: Column) -> Column:
    """Return a struct of the remaining `text`, `removed_words` and `passages`, or null if `passages` is null."""
    result_schema = StructType.fromDDL(
        f"text binary, removed_words int, passages array<struct<{PASSAGE_SCHEMA}>>"
    )
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def remove_passages_udf(texts: pa.Array, matches: pa.Array) -> pa.Array:
        has_matches = matches.is_valid().to_numpy(zero_copy_only=False)
        texts, matches = texts.filter(has_matches), matches.filter(has_matches)
        chunks = [
            _remove_passages_arrow(texts[rows], matches[rows]).cast(arrow_type)
            for rows in iter_text_slices(texts)
        ]
        results = pa.concat_arrays([pa.array([], arrow_type), *chunks])
        return results.take(pa.array(np.cumsum(has_matches) - 1, mask=~has_matches))

    return remove_passages_udf(when(passages.isNotNull(), text), passages)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Deduplicate passages across `docs` (`doc_id`, `text`, ...), keeping each in the document with the smallest id.

    Adds or overwrites `removed_words` and `passages`, and preserves all rows and all other columns. Each passage
    records its `source_doc_id`, its word range in both documents, and the `edits` between the two.

    Null, empty and short texts are unchanged, long texts are searched in full, and a fully duplicated document is
    kept with empty text. Duplicates within a document, or between rows with the same id, are not removed. Rows with
    a null id are excluded from matching and passed through. Empty input produces empty output.
    """
    matches = find_passages(docs, settings)
    passage = struct(*(name for name in matches.columns if name not in TEXT_KEY))
    matches_by_text = materialize_and_free_shuffle(
        matches.groupBy(struct(*TEXT_KEY).alias("key")).agg(
            collect_list(passage).alias("found")
        )
    )
    keyed_docs = docs.select(struct(*text_key()).alias("key"), pack_row())
    unmatched = bloom_prefilter(keyed_docs, matches_by_text, "key", "anti").withColumn(
        "found", lit(None)
    )
    joined = (
        bloom_prefilter(keyed_docs, matches_by_text, "key")
        .join(matches_by_text, "key", "left")
        .union(unmatched)
    )
    output_columns = {
        "text": coalesce(col("cut.text").cast("string"), "row.text"),
        "removed_words": coalesce("cut.removed_words", lit(0)),
        "passages": coalesce("cut.passages", array()),
    }
    return unpack_row(
        joined.withColumn("cut", _remove_passages(col("row.text"), col("found"))),
        output_columns,
    )
