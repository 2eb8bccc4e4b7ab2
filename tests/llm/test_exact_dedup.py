from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pagepulse.llm import exact_dedup
from pagepulse.llm.exact_dedup import exact_duplicates, rice_decode, rice_encode
from tests.llm.odd_rows import document_rows, documents


def expected(rows):
    """Groups by a dictionary of whole texts."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    for doc_id, text, *_ in rows:
        members = groups[text or ""]
        keep = max((i for i in members if i is not None), default=None)
        yield doc_id, keep, len(members), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("source_rows, owner_rows", [(8_000_000, 2_000_000), (8_000_000, 3), (1, 3), (1, 2_000_000)])
def test_groups_equal_those_of_a_dictionary(spark, monkeypatch, source_rows, owner_rows):
    monkeypatch.setattr(exact_dedup, "SOURCE_ROWS", source_rows)
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", owner_rows)
    found = [tuple(r) for r in exact_duplicates(documents(spark)).collect()]
    assert sorted(found, key=repr) == sorted(expected(document_rows()), key=repr)


def test_large_sides_are_shuffled_with_the_same_result(spark, monkeypatch):
    monkeypatch.setattr("pagepulse.llm.storage.BROADCAST_BYTES", 0)
    found = [tuple(r) for r in exact_duplicates(documents(spark)).collect()]
    assert sorted(found, key=repr) == sorted(expected(document_rows()), key=repr)


def test_repeats_are_found_within_and_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", 700)
    values = [int(x) for x in np.random.default_rng(2).integers(-(2**63), 2**63, 4000)]
    values += values[:50] + values[3990:] + [values[7]] * 3000 + [-1, -1, 0, 2**63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(7)
    found = [r.fingerprint for r in exact_dedup.repeated_fingerprints(rows).collect()]
    assert sorted(found) == sorted(v for v, n in Counter(values).items() if n > 1)


def test_no_documents(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("values", [[0], [2**64 - 1], [0, 1, 2**63, 2**64 - 1], [5, 6, 7, 8]])
def test_coded_lists_decode_to_themselves(values):
    values = np.array(values, np.uint64)
    width, data = rice_encode(values)
    assert (rice_decode(width, len(values), data) == values).all()


def test_code_is_smaller_than_the_hashes():
    values = np.unique(np.random.default_rng(1).integers(0, 2**48, 10_000, np.uint64))
    width, data = rice_encode(values)
    assert (rice_decode(width, len(values), data) == values).all()
    assert len(data) < 5 * len(values)
