import numpy as np
import pyarrow as pa

from learnspark.functions.text import TEXT_BATCH_BYTES
from learnspark.transcripts.tokens import tokenize_batches


def test_large_batch_is_tokenized_in_bounded_sub_batches():
    texts = [f"{n:04} é " * 250 for n in range(600)] + [""]
    batches = list(
        tokenize_batches(
            iter([pa.array(texts)]), lambda text: np.full(len(text.encode()) // 8, 8)
        )
    )
    assert [
        b"".join(tokens).decode() for batch in batches for tokens in batch.to_pylist()
    ] == texts
    assert max(batch.nbytes for batch in batches) < 2 * TEXT_BATCH_BYTES
