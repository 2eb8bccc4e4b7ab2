"""Exact token ids of whole texts from a byte-level BPE vocabulary file, at corpus speed."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken

#: Pieces remembered per worker, and their longest length; others are encoded each time.
CACHE_PIECES = 600_000
CACHE_CHARS = 64
#: Texts held in coded form at a time.
SLICE_ROWS = 500
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: How byte-level vocabularies with built-in rules split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut small, so that few texts are held in coded form at once."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[start : start + SLICE_ROWS]


def character_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the others are numbered from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PieceEncoder:
    """Encode texts piece by piece, remembering the ids of pieces seen before.

    The vocabulary's split pattern always starts a token at a space that follows
    a non-blank, and no token spans such a place. So pieces cut there have the
    ids that they have within the text.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            settings = json.load(file)
        ids, of = settings["model"]["vocab"], character_bytes()
        merged = [ids["".join(pair)] for pair in settings["model"]["merges"]]
        if settings["normalizer"] or settings["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{vocabulary} is not a plain byte-level vocabulary with ids in the order of its merges")
        ranks = {bytes([of[c] for c in token]): i for token, i in ids.items()}
        added = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self._tokenizer = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        #: Ids of a space and the piece, for pieces without blanks at their ends.
        self._after_space: dict[str, bytes] = {}
        #: UTF-8 bytes of each token.
        self.token_bytes = np.zeros(self._tokenizer.n_vocab, np.int64)
        for token, i in [*ranks.items(), *((text.encode(), i) for text, i in added.items())]:
            self.token_bytes[i] = len(token)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [array("I", encode(piece, allowed_special="all")).tobytes() for piece in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        known, new, waiting = self._after_space, set(), []
        coded: list[bytes] = [b""] * len(texts)
        for i, first in enumerate(self._encode([text.partition(" ")[0] for text in texts])):
            _, *pieces = texts[i].split(" ")
            ids = [first, *map(known.get, pieces)]
            if None in ids or texts[i][:1] == " ":
                new.update([piece for piece, x in zip(pieces, ids[1:]) if x is None])
                waiting.append((i, pieces, ids))
            else:
                coded[i] = b"".join(ids)
        # Cuts next to blanks are no token boundaries; such texts are cut elsewhere.
        added = [piece for piece in new if piece and piece == piece.strip()]
        added = dict(zip(added, self._encode([" " + piece for piece in added])))
        known.update((piece, ids) for piece, ids in added.items() if len(piece) <= CACHE_CHARS and len(known) < CACHE_PIECES)
        for i, pieces, ids in waiting:
            ids[1:] = [added.get(piece) if x is None else x for piece, x in zip(pieces, ids[1:])]
            coded[i] = self._join(texts[i], added) if None in ids or texts[i][:1] == " " else b"".join(ids)
        return coded

    def _join(self, text: str, added: dict[str, bytes]) -> bytes:
        pieces = BEFORE_SPACE.split(text)
        ids = [self._after_space.get(x[1:]) or added.get(x[1:]) if x[:1] == " " else None for x in pieces]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(rest, self._encode([pieces[i] for i in rest])):
            ids[i] = x
        return b"".join(ids)


@lru_cache(maxsize=2)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return PieceEncoder(vocabulary)
