from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from pagepulse.llm import batches
from pagepulse.llm.resampling import importance_sample
from tests.llm.odd_rows import document_rows, documents

#: Made-up texts of the target; one word runs over from text to text if they are joined badly.
TARGET = ["word first text last", None, "", "has more than forty", "NAÏVE café 你好 x0", "one"]


def features(text, longest, buckets):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(run.encode()) % buckets for run in runs)


def expected(rows, percent, longest, buckets, min_words):
    parts = {i: features(text, longest, buckets) for i, (_, text, *_) in enumerate(rows)}
    source, target = Counter(), Counter()
    for _, counts in parts.values():
        source += counts
    for text in TARGET:
        target += features(text, longest, buckets)[1]
    S, T = source.total(), target.total()
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (S + buckets) / ((source[b] + 1) * (T + buckets))))
    out = []
    for i, (doc_id, *_) in enumerate(rows):
        n_words, counts = parts[i]
        weight = sum(gain(b) * n for b, n in counts.items())
        score = None
        if doc_id is not None:
            h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, counts.total(), weight, score, None, n_words])
    able = sorted((r for r in out if r[0] is not None and r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in out)


@pytest.mark.parametrize(("longest", "part"), [(1, 4 << 20), (3, 4 << 20), (2, 30)])
def test_same_scores_and_ranks_as_one_by_one(spark, monkeypatch, longest, part):
    monkeypatch.setattr(batches, "PART_CHARS", part)
    rows = [*document_rows(), *((100 + i, f"first text \x00 A{i} z" * (i % 7), None, None, None) for i in range(60))]
    options = {"percent": 40, "longest": longest, "buckets": 50, "min_words": 3}
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    found = importance_sample(documents(spark, rows), target, **options).collect()
    assert Counter(map(tuple, found)) == expected(rows, **options)


def test_no_documents_and_no_target(spark):
    target = spark.createDataFrame([], "text string")
    assert importance_sample(documents(spark, []), target).collect() == []
    assert importance_sample(documents(spark), target).count() == len(document_rows())


def test_drawn_documents_resemble_the_target(spark):
    rows = [(i, ("river stone " if i % 10 == 0 else "market price ") * 15, None, None, None) for i in range(200)]
    target = spark.createDataFrame([("river and stone",)], "text string")
    drawn = importance_sample(documents(spark, rows), target).where("rank IS NOT NULL").collect()
    assert len(drawn) == 20 and all(r.doc_id % 10 == 0 for r in drawn)
