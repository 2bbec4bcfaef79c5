"""Find exact and near-duplicate passages of documents with smaller ids, using seed-chain-align.

1. Join minimizer seeds and match each one to its first occurrence.
2. Chain the matches of each document-source pair, applying gap penalties.
3. Align each chain with enough seeds against its source excerpt, and keep it if it meets the length and identity
   thresholds.
4. A seed's first occurrence may contain only a fragment of the passage, and an edited passage may share only one seed.
   So compare the context of every matched seed that is still uncovered with all earlier documents containing it.
   Chain and align the resulting matches too, even single ones.
5. Where a span contains only previously seen seeds and step 3 left it uncovered, also join its full-length windows.
   This guarantees that every exact duplicate passage is found.

No group is larger than one document or two blocks of the documents containing a seed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, islice, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from learnspark.llm.alignment import align_chain
from learnspark.llm.chaining import Anchor, best_chains
from learnspark.llm.contexts import ContextMatchCriteria, match_contexts
from learnspark.llm.frames import (
    group_bounds,
    salted_join,
    bloom_prefilter,
    rebatch_by_group,
)
from learnspark.llm.seeds import (
    SeedJoinResult,
    join_minimizers,
    join_seeds,
    find_minimizers,
    lookup_seed_occurrences,
    compute_ngram_hashes,
)
from learnspark.llm.words import TokenizedTexts, make_range_hasher, iter_text_slices
from learnspark.session import spread, materialize_and_free_shuffle

PASSAGE_SCHEMA = "source_doc_id bigint, start int, end int, source_start int, source_end int, edits int"
TEXT_KEY = ["doc_id", "text_hash"]
PAGE_WORDS = 256
_PAGE_KEY_SCHEMA = "source_doc_id bigint, page_no int"
_CHAINED_SCHEMA = (
    "doc_id bigint, position array<int>, seed array<bigint>, scattered boolean, "
    f"sources array<bigint>, sizes array<int>, anchors array<int>, wanted array<struct<{_PAGE_KEY_SCHEMA}>>"
)
_ALIGNED_SCHEMA = (
    f"doc_id bigint, text_hash bigint, passages array<struct<{PASSAGE_SCHEMA}>>, open_seeds array<bigint>, "
    "position array<int>, seed array<bigint>"
)
_CODE_DTYPE = np.dtype("<u4")
_ROWS_PER_BATCH = 512
_MATCHES_PER_STEP = 8_192


@dataclass(frozen=True)
class PassageSettings:
    """Configuration for duplicate passage detection.

    A passage has at least `min_words` words, of which at least the fraction `min_identity` must match without edits.

    One seed of `seed_words` words is selected from every `window` consecutive seeds. Editing every fifth word leaves
    runs of only four, so longer seeds miss such passages; a window of 1 guarantees that every passage shares a seed.
    Chaining applies a penalty of `gap_cost` per skipped word, and alignment extends up to `reach` words beyond a chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    window: int = 4
    gap_cost: float = 0.02
    reach: int = 128

    def __post_init__(self) -> None:
        if self.windows_per_passage < 1:
            raise ValueError("A passage must be long enough to hold a window of seeds")

    @property
    def windows_per_passage(self) -> int:
        """The number of overlapping seed windows in a minimum-length passage."""
        return self.min_words - self.seed_words - self.window + 2


def _map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch, TokenizedTexts], dict], schema: str
) -> DataFrame:
    """Apply `func` to small batches of rows and their tokenized `text`. It must return a dict of output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            yield pa.RecordBatch.from_pydict(
                func(rows, TokenizedTexts(rows["text"])), arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def _flat_map(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    ngram_size: int = 0,
) -> DataFrame:
    """Flat-map `func` over the rows, replacing each row's `text` with its word hashes in `words`.

    If `ngram_size` is set, `runs` holds the hash of the n-gram starting at each word, which may extend past the text.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    column_names = [name for name in df.columns if name != "text"]

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice in iter_text_slices(batch["text"]):
            words = TokenizedTexts(batch["text"][row_slice])
            columns = [np.asarray(batch[name][row_slice]) for name in column_names]
            ngram_hashes = (
                compute_ngram_hashes(words.hashes, ngram_size) if ngram_size else ()
            )
            for word_slice, *values in zip(
                starmap(slice, pairwise(words.bounds.tolist())), *columns, strict=True
            ):
                yield dict(
                    zip(column_names, values, strict=True),
                    words=words.hashes[word_slice],
                    runs=ngram_hashes[word_slice],
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            result
            for batch in batches
            for row in iter_rows(batch)
            for result in func(row)
        )
        for results in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _map_document_matches(
    matches: DataFrame, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `func` to all `matches` of a few documents at a time. It must return a dict of output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, ["doc_id"], _MATCHES_PER_STEP):
            yield pa.RecordBatch.from_pydict(func(rows), arrow_schema)

    return (
        spread(matches, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(map_partition, schema)
    )


def _build_anchors(
    matches: pa.Table, keys: list[str], match_length: int, max_step: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Merge nearby matches on the same diagonal into anchors.

    Returns the sorted `keys` columns and an array of `Anchor` fields, each with one row per anchor.
    """
    positions, source_positions, *key_columns = map(
        np.asarray, matches.select(["position", "source_position", *keys])
    )
    order = np.lexsort([positions, source_positions - positions, *key_columns[::-1]])
    positions, source_positions, *key_columns = (
        values[order] for values in (positions, source_positions, *key_columns)
    )
    run_ids = np.cumsum(np.diff(positions, prepend=0) > max_step)
    bounds = group_bounds(*key_columns, source_positions - positions, run_ids)
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    fields = (
        positions[first_idx],
        source_positions[first_idx],
        positions[last_idx] + match_length - positions[first_idx],
    )
    return [values[first_idx] for values in key_columns], np.column_stack(fields)


def _get_required_pages(chain: list[Anchor], max_extension: int) -> range:
    """Return the source page numbers needed to align a chain."""
    return range(
        max(0, chain[0].source_start - max_extension) // PAGE_WORDS,
        (chain[-1].source_end + max_extension) // PAGE_WORDS + 1,
    )


def _anchored_words_upper_bound(anchors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an upper bound on a chain's anchored word count for each group of anchors.

    The bound holds because a chain uses at most one anchor per source start position.
    """
    _, source_starts, lengths = anchors.T
    packed_keys = (
        np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds)) | source_starts
    )
    order = np.argsort(packed_keys)
    group_starts = group_bounds(packed_keys[order])[:-1]
    return np.bincount(
        packed_keys[order[group_starts]] >> 32,
        np.maximum.reduceat(lengths[order], group_starts),
    )


def _generate_chains(
    matches: pa.Table, settings: PassageSettings, min_anchored: int
) -> Iterator[tuple[int, int, list[Anchor]]]:
    """Yield the document id, source id and anchors of each chain with at least `min_anchored` anchored words."""
    (doc_ids, source_ids), anchors = _build_anchors(
        matches, ["doc_id", "source_doc_id"], settings.seed_words, settings.window
    )
    bounds = group_bounds(doc_ids, source_ids)
    is_candidate = _anchored_words_upper_bound(anchors, bounds) >= min_anchored
    for start, end in zip(
        bounds[:-1][is_candidate], bounds[1:][is_candidate], strict=True
    ):
        for chain in best_chains(
            list(map(Anchor._make, anchors[start:end].tolist())), settings.gap_cost
        ):
            if (
                chain[0].length >= min_anchored
                or sum(anchor.length for anchor in chain) >= min_anchored
            ):
                yield int(doc_ids[start]), int(source_ids[start]), chain


def _chain_batch(
    settings: PassageSettings, min_anchored: int, matches: pa.Table
) -> dict:
    source_ids = defaultdict(list)
    chain_sizes = defaultdict(list)
    anchors = defaultdict(list)
    page_ranges = defaultdict(set)
    for doc_id, source_id, chain in _generate_chains(matches, settings, min_anchored):
        source_ids[doc_id].append(source_id)
        chain_sizes[doc_id].append(len(chain))
        anchors[doc_id] += [field for anchor in chain for field in anchor]
        page_ranges[doc_id].add((source_id, _get_required_pages(chain, settings.reach)))
    order = np.lexsort([np.asarray(matches["position"]), np.asarray(matches["doc_id"])])
    match_doc_ids, positions, seeds = (
        np.asarray(matches[name])[order] for name in ("doc_id", "position", "seed")
    )
    # A passage made of previously seen seeds has a match in every window.
    run_bounds = group_bounds(
        match_doc_ids, np.cumsum(np.diff(positions, prepend=0) > settings.window)
    )
    is_long_run = (
        positions[run_bounds[1:] - 1] - positions[run_bounds[:-1]]
        >= settings.windows_per_passage - settings.window
    )
    bounds = group_bounds(match_doc_ids)
    dense_doc_ids = {*source_ids, *match_doc_ids[run_bounds[:-1][is_long_run]].tolist()}
    doc_ids = match_doc_ids[bounds[:-1]].tolist()
    return {
        "doc_id": doc_ids,
        "position": pa.ListArray.from_arrays(bounds, positions),
        "seed": pa.ListArray.from_arrays(bounds, seeds),
        "scattered": [doc_id not in dense_doc_ids for doc_id in doc_ids],
        "sources": [source_ids[doc_id] for doc_id in doc_ids],
        "sizes": [chain_sizes[doc_id] for doc_id in doc_ids],
        "anchors": [anchors[doc_id] for doc_id in doc_ids],
        "wanted": [
            sorted(
                {
                    (source_id, page)
                    for source_id, pages in page_ranges[doc_id]
                    for page in pages
                }
            )
            for doc_id in doc_ids
        ],
    }


def _chain_matches(
    matches: DataFrame, settings: PassageSettings, min_anchored: int
) -> DataFrame:
    """Return each document's matches (`position`, `seed`), chains, and pages needed for alignment (`wanted`).

    `sources` and `sizes` hold each chain's source id and anchor count; `anchors` holds the flattened anchor fields.
    `scattered` is true if the matches form no chain and are too sparse for an exact duplicate passage.
    """
    matches = matches.select(
        "doc_id", "position", "seed", "source_doc_id", "source_position"
    )
    return _map_document_matches(
        matches, partial(_chain_batch, settings, min_anchored), _CHAINED_SCHEMA
    )


def _join_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `rows` to `texts` on `doc_id` using a Bloom prefilter. `rows` is evaluated twice."""
    return bloom_prefilter(texts, rows, "doc_id").join(rows, "doc_id")


def _split_into_pages(row: dict) -> Iterator[dict]:
    for page_no, start in enumerate(range(0, len(row["words"]), PAGE_WORDS)):
        packed_hashes = (
            row["words"][start : start + PAGE_WORDS].astype(_CODE_DTYPE).tobytes()
        )
        yield {
            "source_doc_id": row["doc_id"],
            "page_no": page_no,
            "codes": packed_hashes,
        }


def _fetch_source_pages(chained: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the source `pages` of word hashes that each document needs for alignment.

    Each source is read once and shuffled as pages rather than as a whole document.
    """
    required_pages = chained.select("doc_id", inline("wanted"))
    source_texts = _join_texts(
        required_pages.selectExpr("source_doc_id as doc_id").distinct(), texts
    )
    pages = _flat_map(
        source_texts, _split_into_pages, f"{_PAGE_KEY_SCHEMA}, codes binary"
    )
    joined = salted_join(required_pages, pages, ["source_doc_id", "page_no"], "doc_id")
    return joined.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*pages.columns))).alias("pages")
    )


def _rolling_any(flags: np.ndarray, width: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of size `width`."""
    totals = np.append(0, np.cumsum(flags))
    return totals[width:] > totals[:-width]


def _find_uncovered_seeds(
    hashes: np.ndarray,
    matched: np.ndarray,
    covered: np.ndarray,
    settings: PassageSettings,
) -> np.ndarray:
    """Return the first seed of each `min_words` window that has only previously seen seeds but is not fully covered."""
    minimizers = find_minimizers(hashes, settings.window)
    has_new_seed = _rolling_any(~matched[minimizers], settings.windows_per_passage)
    return np.unique(
        hashes[
            minimizers[
                np.flatnonzero(
                    _rolling_any(~covered, settings.min_words) & ~has_new_seed
                )
            ]
        ]
    )


def _find_unresolved_seeds(
    ngram_hashes: np.ndarray,
    positions: np.ndarray,
    covered: np.ndarray,
    settings: PassageSettings,
) -> dict:
    """Return `open_seeds`, plus the `position` and `seed` of each matched seed that contains an uncovered word."""
    if len(covered) < settings.min_words or covered.all():
        return {"open_seeds": [], "position": [], "seed": []}
    hashes = ngram_hashes[: len(covered) - settings.seed_words + 1]
    matched = np.zeros(len(hashes), bool)
    # A position may be out of bounds if it comes from another text with the same id.
    matched[positions[positions < len(hashes)]] = True
    unresolved_positions = np.flatnonzero(
        matched & _rolling_any(~covered, settings.seed_words)
    ).astype(np.int32)
    uncovered_seeds = _find_uncovered_seeds(hashes, matched, covered, settings)
    return {
        "open_seeds": uncovered_seeds,
        "position": unresolved_positions,
        "seed": hashes[unresolved_positions],
    }


def _align_document(settings: PassageSettings, row: dict) -> Iterator[dict]:
    words = row["words"].astype(_CODE_DTYPE).tolist()
    covered, passages = np.zeros(len(words), bool), []
    pages = {
        (page["source_doc_id"], page["page_no"]): page["codes"] for page in row["pages"]
    }
    all_anchors = map(
        Anchor._make, batched(row["anchors"].tolist(), len(Anchor._fields))
    )
    for source_id, chain_size in zip(
        row["sources"].tolist(), row["sizes"].tolist(), strict=True
    ):
        anchors = list(islice(all_anchors, chain_size))
        chain_coverage = covered[anchors[0].start : anchors[-1].end]
        if (
            len(chain_coverage) < settings.min_words
            and 0 not in chain_coverage.tobytes()
        ):
            continue
        page_numbers = _get_required_pages(anchors, settings.reach)
        excerpt = np.frombuffer(
            b"".join(pages.get((source_id, page_no), b"") for page_no in page_numbers),
            _CODE_DTYPE,
        ).tolist()
        excerpt_offset = page_numbers.start * PAGE_WORDS
        chain = [
            Anchor(start, source_start - excerpt_offset, length)
            for start, source_start, length in anchors
        ]
        for alignment in align_chain(
            words,
            excerpt,
            chain,
            settings.min_words,
            settings.min_identity,
            settings.reach,
        ):
            covered[alignment.start : alignment.end] = True
            source_range = (
                excerpt_offset + alignment.source_start,
                excerpt_offset + alignment.source_end,
            )
            passages.append(
                (
                    source_id,
                    alignment.start,
                    alignment.end,
                    *source_range,
                    alignment.edits,
                )
            )
    unresolved_seeds = _find_unresolved_seeds(
        row["runs"], row["position"], covered, settings
    )
    yield {key: row[key] for key in TEXT_KEY} | {
        "passages": passages,
        **unresolved_seeds,
    }


def _align_documents(
    texts: DataFrame, chained: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Align each text's chains and return its `passages`, along with the remaining `open_seeds` and unresolved seeds."""
    alignment_input = _join_texts(
        chained.select("doc_id", "position", "sources", "sizes", "anchors"), texts
    )
    alignment_input = alignment_input.join(
        _fetch_source_pages(chained, texts), "doc_id", "left"
    )
    alignment_input = alignment_input.withColumn("pages", coalesce("pages", array()))
    return materialize_and_free_shuffle(
        _flat_map(
            alignment_input,
            partial(_align_document, settings),
            _ALIGNED_SCHEMA,
            settings.seed_words,
        )
    )


def _extract_windows(
    settings: PassageSettings, rows: pa.RecordBatch, words: TokenizedTexts
) -> dict:
    """Return, per text, the position and hash of each `min_words` window whose first seed is at an `open` position."""
    row_idx = np.repeat(np.arange(len(rows)), np.asarray(rows["open"].value_lengths()))
    text_starts = words.bounds[row_idx, None]
    text_ends = words.bounds[row_idx + 1, None]
    seed_positions = text_starts + np.asarray(rows["open"].flatten())[:, None]
    offsets = np.arange(settings.window)
    starts = seed_positions - offsets
    starts = np.unique(
        starts[(starts >= text_starts) & (starts + settings.min_words <= text_ends)]
    )
    hash_ranges = make_range_hasher(words.hashes)
    ngram_starts = starts[:, None] + offsets
    minimizers = starts + hash_ranges(
        ngram_starts, ngram_starts + settings.seed_words
    ).view(np.int64).argmin(axis=1)
    # A position may be out of bounds if it comes from another text with the same id.
    starts = starts[
        np.isin(minimizers, seed_positions[seed_positions < text_ends], kind="table")
    ]
    bounds = np.searchsorted(starts, words.bounds)
    positions = (starts - np.repeat(words.bounds[:-1], np.diff(bounds))).astype(
        np.int32
    )
    return {key: rows[key] for key in TEXT_KEY} | {
        "position": pa.ListArray.from_arrays(bounds, positions),
        "seed": pa.ListArray.from_arrays(
            bounds, hash_ranges(starts, starts + settings.min_words).view(np.int64)
        ),
    }


def _merge_windows(settings: PassageSettings, matches: pa.Table) -> dict:
    keys = [*TEXT_KEY, "source_doc_id"]
    key_columns, anchors = _build_anchors(
        matches, keys, settings.min_words, settings.min_words
    )
    start, source_start, length = anchors.T
    ranges = {
        "start": start,
        "end": start + length,
        "source_start": source_start,
        "source_end": source_start + length,
    }
    return (
        dict(zip(keys, key_columns, strict=True))
        | ranges
        | {"edits": np.zeros_like(length)}
    )


def _find_remaining_exact_passages(
    texts: DataFrame,
    seeds: SeedJoinResult,
    aligned: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Find exact duplicate passages around every occurrence of a seed in `open_seeds`."""
    uncovered_seeds = aligned.select(explode("open_seeds").alias("seed")).distinct()
    occurrences = lookup_seed_occurrences(seeds.shared, uncovered_seeds)
    candidate_texts = _join_texts(
        materialize_and_free_shuffle(
            occurrences.groupBy("doc_id").agg(collect_set("position").alias("open"))
        ),
        texts,
    )
    schema = "doc_id bigint, text_hash bigint, position array<int>, seed array<bigint>"
    windows = _map_texts(candidate_texts, partial(_extract_windows, settings), schema)
    matches = join_seeds(
        windows.select(*TEXT_KEY, inline(arrays_zip("position", "seed")))
    ).matches
    merge = partial(_merge_windows, settings)
    return _map_document_matches(
        matches.drop("seed", "count"),
        merge,
        f"doc_id bigint, text_hash bigint, {PASSAGE_SCHEMA}",
    )


def _compute_text_sizes(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each id's total `bytes`, and flag it `ordinary` if it has a single text with at least `min_words` words."""
    has_min_words = col("text").rlike(rf"\A\s*+(?:\S++\s++){{{min_words - 1}}}+\S")
    is_single_long_text = (count("*") == 1) & (count_if(has_min_words) == 1)
    return texts.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("bytes"),
        is_single_long_text.alias("ordinary"),
    )


def text_key() -> list[Column]:
    """Return the id and text hash key columns, so passages are never applied to another text with the same id."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def find_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per duplicate passage: the `text_key` columns, then the fields of `PASSAGE_SCHEMA`.

    Passages may overlap. Positions are zero-based, end-exclusive word offsets, with words split on ASCII whitespace.
    Matching is sensitive to case and punctuation.
    """
    texts = docs.where("doc_id is not null").select(*text_key(), "text")
    text_sizes = materialize_and_free_shuffle(
        _compute_text_sizes(texts, settings.min_words)
    )
    seeds = join_minimizers(
        texts,
        settings.seed_words,
        settings.window,
        text_sizes.agg(F.sum("bytes")).first()[0] or 0,
    )
    chained = _chain_matches(
        seeds.matches, settings, min_anchored=settings.min_words // 2
    ).join(text_sizes, "doc_id")
    # Most texts have only coincidental matches. These are all unresolved, so there is no need to reread the text.
    skip_alignment = col("scattered") & col("ordinary")
    chained = materialize_and_free_shuffle(
        chained.withColumn("seed", when(skip_alignment, col("seed")))
    )
    aligned = _align_documents(texts, chained.where(~skip_alignment), settings)
    seed_columns = "doc_id", inline(arrays_zip("position", "seed"))
    unresolved_seeds = aligned.select(*seed_columns).unionByName(
        chained.where(skip_alignment).select(*seed_columns)
    )
    criteria = ContextMatchCriteria(
        settings.min_words, settings.min_identity, settings.seed_words
    )
    rechained = materialize_and_free_shuffle(
        _chain_matches(
            match_contexts(texts, seeds.shared, unresolved_seeds, criteria),
            settings,
            min_anchored=0,
        )
    )
    realigned = _align_documents(texts, rechained, settings)
    passages = aligned.unionByName(realigned).select(*TEXT_KEY, inline("passages"))
    return passages.unionByName(
        _find_remaining_exact_passages(texts, seeds, aligned, settings)
    )
