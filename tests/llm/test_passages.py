from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pagepulse.llm import passages
from pagepulse.llm.passages import drop_repeated_passages
from tests.llm.odd_rows import document_rows, documents


def expected(rows, window):
    """Every run of words looked up in a dictionary of all runs."""
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    runs = lambda words: [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    seen = Counter(run for _, words in texts for run in runs(words))
    for doc_id, words in texts:
        gone = {i + j for i, run in enumerate(runs(words)) if seen[run] > 1 for j in range(window)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        yield doc_id, kept.decode(), len(words), len(gone)


def made_up_texts(seed: int) -> list[tuple]:
    """Random words with shared passages, some of them with one word changed or cut short."""
    random = np.random.default_rng(seed)
    words = lambda n, of=300: [f"w{x}" for x in random.integers(0, of, n)]
    shared = [words(n) for n in (34, 35, 36, 60, 200)] + [["la"] * 50]
    for doc_id in range(60):
        text = words(random.integers(0, 90), random.choice([3, 300]))
        for _ in range(random.integers(0, 3)):
            passage = list(shared[random.integers(0, len(shared))])
            if random.random() < 0.3:
                passage[random.integers(0, len(passage))] = "changed"
            text += passage[random.integers(0, 4) :] + words(random.integers(0, 3))
        yield doc_id + 100, random.choice([" ", "\n\t ", "\x0b"]).join(text), None, None, None


@pytest.mark.parametrize(("window", "part"), [(35, 4 << 20), (35, 500), (3, 4 << 20), (100, 4 << 20)])
def test_same_words_go_as_by_a_dictionary_of_all_runs(spark, monkeypatch, window, part):
    monkeypatch.setattr(passages, "PART_CHARS", part)
    rows = [*document_rows(), *made_up_texts(window)]
    found = drop_repeated_passages(documents(spark, rows), window).collect()
    assert Counter(map(tuple, found)) == Counter(expected(rows, window))


def test_no_documents_and_only_short_ones(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
    rows = [(1, "a b", None, None, None), (2, None, None, None, None)]
    assert set(map(tuple, drop_repeated_passages(documents(spark, rows)).collect())) == {(1, "a b", 2, 0), (2, "", 0, 0)}
