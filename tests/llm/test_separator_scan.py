import numpy as np
import pytest

from learnspark.llm.separator_scan import scan_token_files
from learnspark.llm.tokenizer import Vocabulary
from tests.support import assert_rows, read_table_rows

SEPARATOR_ID = 50256


def reference_scan(file_name, token_ids, separator_id):
    rows, start = [], 0
    for position, token_id in enumerate(token_ids):
        if token_id == separator_id:
            rows.append((file_name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(file_name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (7, "<u2"), (64, ">u4")]
)
def test_handles_documents_spanning_block_boundaries(
    spark, tmp_path, block_tokens, dtype
):
    files = {
        "mixed.bin": np.random.default_rng(0)
        .choice([SEPARATOR_ID, 1, 2, 3, 4, 5], 500)
        .tolist(),
        "one long document.bin": [9] * 700 + [SEPARATOR_ID],
        "more/empty%20documents.bin": [SEPARATOR_ID] * 20,
        "unterminated.bin": [3] * 150,
        # The separator's byte pattern spans the first two token IDs at an unaligned offset.
        "lookalike.bin": [(SEPARATOR_ID & 0xFF) << 8, SEPARATOR_ID >> 8, SEPARATOR_ID],
        "empty.bin": [],
    }
    (tmp_path / "more").mkdir()
    for name, token_ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes()
            + b"\x01" * (name == "unterminated.bin")
        )
    scanned = scan_token_files(
        spark, str(tmp_path), SEPARATOR_ID, dtype, block_tokens, section_blocks=4
    )
    assert_rows(
        scanned,
        [
            row
            for name, token_ids in files.items()
            for row in reference_scan(name, token_ids, SEPARATOR_ID)
        ],
    )


def test_empty_and_missing_directories(spark, tmp_path):
    assert scan_token_files(spark, str(tmp_path), SEPARATOR_ID).count() == 0
    with pytest.raises(FileNotFoundError):
        scan_token_files(spark, str(tmp_path / "absent"), SEPARATOR_ID)


def test_token_ranges_decode_to_original_texts(spark, small_sample, tmp_path):
    vocabulary = Vocabulary.load(spark)
    texts = [row["text"] for row in read_table_rows(small_sample, "documents")]
    encode = vocabulary.encoder()
    id_to_bytes = {rank: token for token, rank in vocabulary.ranks.items()}
    token_ids = np.concatenate(
        [np.append(encode(text), vocabulary.end_of_document) for text in texts]
    ).astype("<u2")
    token_ids.tofile(tmp_path / "corpus.bin")
    rows = (
        scan_token_files(
            spark, str(tmp_path / "corpus.bin"), SEPARATOR_ID, block_tokens=5000
        )
        .sort("document_no")
        .collect()
    )
    assert [
        b"".join(
            map(id_to_bytes.get, token_ids[r.token_offset :][: r.n_tokens])
        ).decode()
        for r in rows
    ] == texts
