"""Count the tokens of texts of any length by encoding overlapping chunks.

A cut through a text changes the tokens next to it. Neighbouring chunks
therefore overlap, and their counts are joined at a place where both must have
the same tokens from there on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pagepulse.llm.encoding import PieceEncoder, piece_encoder, slices

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
#: Characters at a chunk's end that a longer text could tokenize otherwise; no added token is longer.
UNSURE_CHARS = 32
#: The vocabulary's words are runs of letters, so one always ends between a letter and a non-letter.
WORD_END = re.compile(r"(?<=[^\W\d_])(?=[\W\d_])")


def _starts(encoder: PieceEncoder, ids: bytes) -> np.ndarray:
    """The byte offsets at which tokens start, then the chunk's length in bytes."""
    return np.concatenate([[0], np.cumsum(encoder.token_bytes[np.frombuffer(ids, "<u4")])])


def _common_start(left: np.ndarray, right: np.ndarray, shared: str) -> tuple[int, int] | None:
    """The tokens before the first proven boundary in the text both chunks share, in each chunk.

    Proven is a word end at which both chunks start a token: the tokens behind
    it depend only on the text behind it.
    """
    shared_bytes = len(shared.encode())
    for end in WORD_END.finditer(shared, 0, len(shared) - UNSURE_CHARS):
        at = len(shared[: end.start()].encode())
        i, j = np.searchsorted(left, left[-1] - shared_bytes + at), np.searchsorted(right, at)
        if left[i] == left[-1] - shared_bytes + at and right[j] == at:
            return int(i), int(j)
    return None


def count_long(encoder: PieceEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text that is encoded in chunks.

    If two chunks share no proven boundary, the overlap doubles. Once it fills
    the chunk, the chunk grows with it, in the end to the whole text.
    """
    total = skip = start = 0
    end = chunk
    left = _starts(encoder, encoder.encode([text[:end]])[0])
    while end < len(text):
        width = overlap
        while True:
            if width >= end - start:
                # Nothing in this chunk settles where it may end: encode it again with more text.
                end = start + 2 * (end - start)
                left = _starts(encoder, encoder.encode([text[start:end]])[0])
                if end >= len(text):
                    return total + len(left) - 1 - skip
            begin, stop = end - width, end - width + max(chunk, 2 * width)
            right = _starts(encoder, encoder.encode([text[begin:stop]])[0])
            common = _common_start(left, right, text[begin:end])
            if common and common[0] >= skip:
                break
            width *= 2
        total += common[0] - skip
        left, skip, start, end = right, common[1], begin, stop
    return total + len(left) - 1 - skip


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Count the tokens of each whole text (``doc_id``, ``text``) for a byte-level BPE vocabulary.

    Returns doc_id, n_bytes, n_tokens and over_limit, one row per row of
    ``docs``; a null text is empty. Texts never leave the task that reads them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(vocabulary)
        for batch in slices(batches):
            texts = [text or "" for text in batch["text"]]
            short = iter(encoder.encode([text for text in texts if len(text) <= CHUNK_CHARS]))
            tokens = [len(next(short)) // 4 if len(text) <= CHUNK_CHARS else count_long(encoder, text) for text in texts]
            counts = {"n_bytes": [len(text.encode()) for text in texts], "n_tokens": tokens}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **counts, "over_limit": [n > limit for n in tokens]})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
