import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from learnspark.operators.bounded import create_local_df
from learnspark.sources.tables import SCHEMAS
from learnspark.transcripts import queries, sql
from learnspark.transcripts.blocks import split_blocks
from learnspark.transcripts.chunks import Chunking, chunk_pages
from learnspark.transcripts.cleaning import WORD_FIXES
from learnspark.transcripts.embedding import hashed_bag_of_words
from learnspark.transcripts.extraction import (
    extract_pages,
    python_extractor,
    unreadable_files,
)
from learnspark.transcripts.index import ChunkIndex
from learnspark.transcripts.tokens import WORDS, byte_pair_tokenizer
from tests import plain_transcripts as plain
from tests.support import assert_matches_sql, assert_rows, read_table_rows, write_source

MARKUP = ["# A", "## b  c", "###", "#### d", "#x", "```", "```py", "~~~"]
LINES = [*MARKUP, " ", ", then", ".", "é📈 tableau", "<|endoftext|>"]


def read_pages(source):
    return [
        tuple(page.values()) for page in read_table_rows(source, "transcript_pages")
    ]


def make_pages_df(spark, pages):
    return create_local_df(spark, pages, SCHEMAS["transcript_pages"])


@pytest.fixture(scope="module")
def random_pages():
    """Generate synthetic pages with varied combinations of code fences, headers and punctuation at page boundaries."""
    rng = random.Random(11)
    pages = [
        (doc_id, page_no, "\n".join(rng.choices(LINES, k=rng.randrange(5))) or None)
        for doc_id in range(150)
        for page_no in rng.sample(range(-3, 14), rng.randrange(1, 12))
    ]
    return pages + pages[::7]


def test_blocks_match_reference(spark, source):
    assert_rows(
        queries.split_transcript_blocks(spark, source), plain.blocks(read_pages(source))
    )


def test_cleaning_matches_sql(spark, source):
    assert_matches_sql(
        queries.clean_transcript_text(spark, source), source, sql.CLEAN_TRANSCRIPT_TEXT
    )


def test_word_chunks_match_reference(spark, source):
    assert_rows(
        queries.chunk_cleaned_blocks(spark, source),
        plain.word_chunks(read_pages(source)),
    )


def test_index_token_chunks_and_embeddings_match_reference(spark, source):
    index_df = queries.build_transcript_index(spark, source)
    assert_rows(index_df.drop("embedding"), plain.token_chunks(read_pages(source)))
    texts, vectors = zip(*index_df.select("text", "embedding").collect(), strict=True)
    np.testing.assert_allclose(vectors, hashed_bag_of_words(texts), atol=1e-7)


def test_multi_span_blocks_and_chunks_match_reference(spark, random_pages):
    df = make_pages_df(spark, random_pages)
    assert_rows(split_blocks(df, span_pages=1), plain.blocks(random_pages))
    assert_rows(
        chunk_pages(df, Chunking(WORDS, WORD_FIXES, 5, 2, 2)),
        plain.word_chunks(random_pages, 5, 2),
    )
    token_settings = Chunking(byte_pair_tokenizer(spark), None, 7, 5, 3)
    assert_rows(chunk_pages(df, token_settings), plain.token_chunks(random_pages, 7, 5))


def test_chunking_stops_when_window_reaches_end_of_text(spark):
    df = make_pages_df(
        spark,
        [
            (num_words, 1, "w\n" * num_words)
            for num_words in (0, 350, 351, 650, 651, 60_050)
        ],
    )
    counts_df = chunk_pages(df, Chunking()).groupBy("doc_id").count()
    assert_rows(counts_df, [(350, 1), (351, 2), (650, 2), (651, 3), (60_050, 200)])


def test_strip_labels_removes_only_prefix_matching_header_level(spark):
    df = make_pages_df(spark, [(1, 1, "# Section:\xa0A\n## Section: B\n### Topic: C")])
    last_chunk_df = chunk_pages(df, Chunking(strip_labels=True)).filter("block_no = 3")
    assert_rows(
        last_chunk_df.select("section", "lecture", "topic", "text"),
        [("A", "Section: B", "C", "### Topic: C")],
    )


def test_reindexing_document_replaces_only_its_chunks(spark, output):
    index = ChunkIndex(
        spark,
        output,
        Chunking(),
        lambda texts: [[len(text)] for text in texts],
        shards=2,
    )
    index.replace_documents(
        make_pages_df(spark, [(doc_id, 1, "# a\n# b") for doc_id in range(4)])
    )
    index.replace_documents(
        make_pages_df(spark, [(0, 1, "# a\n# b"), (1, 1, "shorter"), (2, 1, " ")])
    )
    unchanged_rows = [
        (doc_id, text, [3.0]) for doc_id in (0, 3) for text in ("# a", "# b")
    ]
    assert_rows(
        index.chunks().select("doc_id", "text", "embedding"),
        [*unchanged_rows, (1, "shorter", [7.0])],
    )
    with pytest.raises(ValueError, match="has 2 shards"):
        ChunkIndex(spark, output, Chunking()).replace_documents(
            make_pages_df(spark, [])
        )


def test_embeddings_ignore_case_whitespace_and_word_order(spark, tmp_path):
    texts = ["Bar chart, bar", "\xa0bar\tBAR chart,\n", "bar chart", "  ", ""]
    source = write_source(
        tmp_path,
        course_passages=[
            (n, 1, None, None, None, t, None) for n, t in enumerate(texts)
        ],
    )
    _, counts, vectors = zip(
        *sorted(queries.embed_passages(spark, source).collect()), strict=True
    )
    assert counts == (3, 3, 2, 0, 0) and vectors[0] == vectors[1] != vectors[2]
    np.testing.assert_allclose(
        np.linalg.norm(vectors, axis=1), [1, 1, 1, 0, 0], atol=1e-6
    )
    assert (
        len(np.unique(hashed_bag_of_words([f"word{n}" for n in range(500)]), axis=0))
        > 490
    )


def test_extract_pages_splits_on_form_feeds_and_quarantines_invalid_files(
    spark, tmp_path, output
):
    # The last file is deliberately not UTF-8.
    files = {"7.txt": " é\r\n\f\fend".encode(), "-8.txt": b"", "notes.txt": b"\xff"}
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    meta, empty_meta = (
        (len(files[name]), hashlib.sha256(files[name]).hexdigest())
        for name in ("7.txt", "-8.txt")
    )
    df = extract_pages(spark, str(tmp_path / "in"), output)
    assert_rows(
        df,
        [
            (7, 1, " é\r\n", *meta),
            (7, 2, "", *meta),
            (7, 3, "end", *meta),
            (-8, 1, "", *empty_meta),
        ],
    )
    assert_rows(
        unreadable_files(spark, output).select("name", "error"),
        [("notes.txt", "not UTF-8")],
    )


def test_file_is_quarantined_when_extractor_raises(spark, tmp_path, output):
    # The format is synthetic, and the second file is deliberately truncated.
    compressed = zlib.compress("Café|📈|".encode())
    (tmp_path / "in").mkdir()
    for name, content in {"1.z": compressed, "2.z": compressed[:9]}.items():
        (tmp_path / "in" / name).write_bytes(content)
    extractor = python_extractor(
        lambda content: zlib.decompress(content).decode().split("|")
    )
    df = extract_pages(spark, str(tmp_path / "in"), output, extractor)
    assert_rows(
        df.select("doc_id", "page_position", "text"),
        [(1, 1, "Café"), (1, 2, "📈"), (1, 3, "")],
    )
    assert_rows(unreadable_files(spark, output).select("doc_id"), [(2,)])


def test_small_refresh_does_not_rewrite_data_files_until_compaction(spark, output):
    index = ChunkIndex(
        spark, output, Chunking(), lambda texts: [[len(text)] for text in texts]
    )

    def refresh(doc_ids, text):
        index.replace_documents(
            make_pages_df(spark, [(doc_id, 1, text) for doc_id in doc_ids])
        )
        return set(Path(output, "chunks").rglob("*.parquet")), dict(
            index.chunks().groupBy("text").count().collect()
        )

    initial_files, _ = refresh(range(600), "first")
    assert refresh(range(40), "second") == (initial_files, {"first": 560, "second": 40})
    assert refresh(range(30, 50), " ") == (initial_files, {"first": 550, "second": 30})
    compacted_files, text_counts = refresh(range(500, 600), "third")
    assert compacted_files != initial_files and text_counts == {
        "first": 450,
        "second": 30,
        "third": 100,
    }
    assert refresh([35], "back") == (compacted_files, text_counts | {"back": 1})
