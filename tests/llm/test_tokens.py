"""Token counts, ids and packed pieces against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pagepulse.llm import packing
from pagepulse.llm.bpe import PrefixEncoder, encode_and_decode
from pagepulse.llm.encoding import PieceEncoder
from pagepulse.llm.packing import best_fit_decreasing, pack_documents
from pagepulse.llm.token_counts import count_long, count_tokens
from tests.llm.odd_rows import document_rows, documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up fragments on which splitting, letter case or merging can go wrong.
FRAGMENTS = [*"aab tth  ei's  .,'1230\n\n\t \r_", "'re", "'S", "é", "é", "İ", "Σ", "ς", "你好", " ", "　", "\x1c", "\x85", "😀"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "</w>", "the ", " and", "￿", "Ⅷ", "½", "٣", "aaaaaaaa", "zzz"]


def random_texts(count):
    pick = random.Random(5)
    return ["".join(pick.choices(FRAGMENTS, k=pick.randint(0, 40))) for _ in range(count)]


def test_piecewise_ids_equal_those_of_whole_texts():
    whole, pieces, texts = Tokenizer.from_file(BYTES), PieceEncoder(BYTES), random_texts(3000)
    assert pieces.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("text", ["a" * 5000, "ab1 " * 999, " " * 3000, "it's." * 700, "é" * 2000 + " x", "<|endoftext|>" * 300, "你好" * 900, "x"])
def test_chunks_count_like_whole_texts(text):
    whole, pieces = Tokenizer.from_file(BYTES), PieceEncoder(BYTES)
    assert count_long(pieces, text, chunk=200, overlap=40) == len(whole.encode(text, add_special_tokens=False).ids)


def test_random_chunks_count_like_whole_texts():
    whole, pieces = Tokenizer.from_file(BYTES), PieceEncoder(BYTES)
    for text in random_texts(1000):
        assert count_long(pieces, text * 5, chunk=60, overlap=34) == len(whole.encode(text * 5, add_special_tokens=False).ids)


def test_counts_of_odd_documents(spark):
    whole = Tokenizer.from_file(BYTES)
    tokens = lambda text: len(whole.encode(text or "", add_special_tokens=False).ids)
    expected = [(i, len((t or "").encode()), tokens(t), tokens(t) > 512) for i, t, *_ in document_rows()]
    assert sorted(map(tuple, count_tokens(documents(spark), BYTES).collect()), key=repr) == sorted(expected, key=repr)
    assert count_tokens(documents(spark, []), BYTES).collect() == []


def test_prefix_encoding_equals_merging():
    whole, prefixes = Tokenizer.from_file(WORDS), PrefixEncoder(WORDS)
    for text in random_texts(3000) + ["aab" * 3000]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert prefixes.encode(text) == (" ".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False))


def test_ids_of_odd_documents(spark):
    whole, expected = Tokenizer.from_file(WORDS), []
    for doc_id, text, *_ in document_rows():
        ids = whole.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), " ".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, encode_and_decode(documents(spark), WORDS).collect()), key=repr) == sorted(expected, key=repr)
    assert encode_and_decode(documents(spark, []), WORDS).collect() == []


def test_tightest_sequence_is_found():
    """The segment tree chooses as a search through all open sequences does."""
    lengths = np.random.default_rng(2).integers(1, 100, 700)
    sequences, offsets = best_fit_decreasing(lengths, 100)
    room, fill = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        left = min(fits, default=100)
        if fits:
            room.remove(left)
        room.append(left - lengths[i])
        assert offsets[i] == 100 - left == fill.get(sequences[i], 0)
        fill[sequences[i]] = offsets[i] + lengths[i]
    assert len(set(sequences)) == len(room)


@pytest.mark.parametrize("task_pieces", [200_000, 4])
def test_packed_pieces_cover_all_documents(spark, monkeypatch, task_pieces):
    monkeypatch.setattr(packing, "TASK_PIECES", task_pieces)
    whole, documents_pieces, sequences = Tokenizer.from_file(BYTES), defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(spark), BYTES, capacity=64).collect():
        documents_pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = defaultdict(list)
    for doc_id, text, *_ in document_rows():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 64 or 64
        for k, start in enumerate([0, *range(first, len(ids), 64)]):
            part = ids[start : first + 64 * k]
            expected[doc_id].append((k, start, len(part), zlib.crc32(part.tobytes())))
    assert {k: sorted(v) for k, v in documents_pieces.items()} == {k: sorted(v) for k, v in expected.items()}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_no_documents_to_pack(spark):
    assert pack_documents(documents(spark, []), BYTES).collect() == []
