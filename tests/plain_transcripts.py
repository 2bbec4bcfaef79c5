"""Sequential reference implementation of transcript splitting and chunking, used to verify Spark results."""

import os
import re
from collections import defaultdict
from functools import cache

from tokenizers import Tokenizer

from learnspark.functions.text import WHITE_SPACE


def blocks(pages):
    """Split documents at Markdown headers, yielding tuples of document ID, block number, three headers and text."""
    pages_by_doc = defaultdict(dict)
    for doc_id, page_no, text in pages:
        pages_by_doc[doc_id][page_no] = text or ""
    for doc_id, page_texts in pages_by_doc.items():
        doc_blocks, headers, open_fence = [], [None] * 3, None
        lines = (
            line.strip(WHITE_SPACE)
            for _, text in sorted(page_texts.items())
            for line in text.split("\n")
        )
        for line in filter(None, lines):
            prefix, _, title = line.partition(" ")
            is_header = open_fence is None and prefix in ("#", "##", "###")
            if is_header:
                headers = [
                    *headers[: len(prefix) - 1],
                    title.strip(WHITE_SPACE),
                    None,
                    None,
                ][:3]
            if is_header or not doc_blocks:
                doc_blocks.append((headers, []))
            doc_blocks[-1][1].append(line)
            if line[:3] in ("```", "~~~") and open_fence in (None, line[:3]):
                open_fence = None if open_fence else line[:3]
        yield from (
            (doc_id, block_no, *headers, "\n".join(lines))
            for block_no, (headers, lines) in enumerate(doc_blocks, 1)
        )


def word_chunks(pages, size=350, overlap=50):
    return list(
        _generate_chunks(
            pages, True, lambda text: text.split(" "), " ".join, size, overlap
        )
    )


def token_chunks(pages, size=350, overlap=50, clean=False):
    """Chunk by tokens with the same vocabulary as the code under test, but a different library and vocabulary file."""
    tokenizer = _load_tokenizer()
    return list(
        _generate_chunks(
            pages,
            clean,
            lambda text: tokenizer.encode(text).ids,
            tokenizer.decode,
            size,
            overlap,
        )
    )


def _clean_text(text):
    normalized = (
        re.sub(f"[{WHITE_SPACE}]+", " ", text)
        .replace("tableaux", "Tableau")
        .replace("tableau", "Tableau")
    )
    return re.sub(" ([,.!?;:])", r"\1", normalized)


def _generate_chunks(pages, clean, encode, decode, size, overlap):
    for doc_id, block_no, *headers, text in blocks(pages):
        tokens = encode(_clean_text(text) if clean else text)
        for chunk_no, start in enumerate(range(0, len(tokens), size - overlap), 1):
            window = tokens[start : start + size]
            yield doc_id, block_no, chunk_no, *headers, len(window), decode(window)
            if start + size >= len(tokens):
                break


@cache
def _load_tokenizer():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer
