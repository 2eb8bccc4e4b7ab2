from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagepulse.llm import minhash
from pagepulse.llm.minhash import band_keys, near_duplicates, shingles, similar_groups
from tests.llm.odd_rows import document_rows, documents
from tests.llm.plain import components


def words(pick, count):
    return [f"{pick.choice('abcdefgh')}{pick.randrange(5000)}" for _ in range(count)]


def edited(pick, base, changes):
    base = list(base)
    for _ in range(changes):
        base[pick.randrange(len(base))] = f"new{pick.randrange(10**6)}"
    return base


def plain_groups(texts):
    """Components of all pairs with a weighted Jaccard similarity of 0.8, each pair compared run by run."""
    runs = {}
    for i, text in texts:
        words = text.lower().split()
        runs[i] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)) if words)
    held = Counter(run for counts in runs.values() for run in counts)
    weight = lambda run: 0.75 + 0.25 * math.log(len(texts) / held[run]) / math.log(len(texts))
    weights = {i: {run: (1 + math.log(n)) * weight(run) for run, n in counts.items()} for i, counts in runs.items()}
    totals = {i: sum(x.values()) for i, x in weights.items()}

    def alike(i, j):
        shared = sum(min(weights[i][run], weights[j][run]) for run in weights[i].keys() & weights[j].keys())
        return shared > 0 and shared >= 0.8 * (totals[i] + totals[j] - shared)

    return components(runs, [(i, j) for i in runs for j in runs if i < j and alike(i, j)])


def corpus():
    """Made-up texts: groups of close copies, texts that share one passage, and texts alone."""
    pick, texts = random.Random(4), []
    passage = words(pick, 40)
    for size in (1, 2, 3, 60):
        for _ in range(4):
            base = words(pick, 200)
            texts += [base, *(edited(pick, base, pick.choice([0, 1, 2, 3])) for _ in range(size - 1))]
    texts += [words(pick, 60) + passage + words(pick, 60) for _ in range(60)]
    return list(enumerate(" ".join(t) for t in texts))


@pytest.mark.parametrize("block", [1000, 12])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    """Also when buckets are cut into small blocks."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = corpus()
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == plain_groups(texts)
    assert all(r.kept == (r.doc_id == r.class_id) for r in found) and len(found) == len(texts)


def test_loose_texts_meet_all_blocks(spark, monkeypatch):
    """Texts whose only link crosses two blocks of a bucket are still linked."""
    monkeypatch.setattr(minhash, "BLOCK", 3)
    pick = random.Random(7)
    bases = [words(pick, 50) for _ in range(20)]
    texts = [(i, " ".join(bases[i % 20])) for i in range(40)]
    rows = [(i, *(x.tobytes() for x in (shingles(t)[0], np.ones(len(shingles(t)[0]), np.float32)))) for i, t in texts]
    table = spark.createDataFrame(rows, "doc_id long, hashes binary, weights binary")
    members = table.select(F.lit(1).cast("long").alias("bucket"), "doc_id", F.lit(40).alias("size"), F.lit(0).alias("hub"))
    links = minhash.similar_links(members, table).collect()
    assert components(range(40), [(r.doc_id, r.root) for r in links]) == {i: i % 20 for i in range(40)}


def test_draws_agree_as_often_as_texts_are_alike():
    pick, shared, total = random.Random(3), 0, 0
    for _ in range(60):
        base = words(pick, 300)
        keys = [band_keys(h, np.ones(len(h), np.float32)) for h, _ in (shingles(" ".join(t)) for t in (base, base[:270] + words(pick, 30)))]
        shared += (keys[0] == keys[1]).sum()
        total += len(keys[0])
    similarity = 266 / (2 * 296 - 266)
    assert abs(shared / total - similarity**4) < 0.05


def test_similar_groups_of_one_text():
    assert similar_groups([(np.array([1], np.uint64), np.ones(1, np.float32))], 0.8).tolist() == [0]


def test_odd_documents(spark):
    rows = near_duplicates(documents(spark)).collect()
    assert len(rows) == len(document_rows())
    classes = {r.doc_id: r.class_id for r in rows}
    # Equal texts group, those without words don't, nor do rows without an id.
    assert classes[2] == classes[14] == 1 and classes[3] == 3 and classes[4] == 4 and classes[5] == 5
    assert [(r.class_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)] * 2
    assert near_duplicates(documents(spark, [])).collect() == []
