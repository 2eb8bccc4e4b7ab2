from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pagepulse.llm import line_dedup
from pagepulse.llm.line_dedup import drop_recurring_lines
from tests.llm.odd_rows import LONG, document_rows, documents

BLANKS = " \t\n\x0b\x0c\r"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_docs=5):
    """Lines dropped by looking every key's documents up in a dictionary; ids of None come last."""
    key = lambda line: line.strip(BLANKS).translate(ASCII_LOWER)
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        keeper = lambda line: max((i for i in holders[key(line)] if i is not None), default=None)
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < min_docs or doc_id == keeper(x)]
        yield doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)


def found(docs, **options):
    rows = drop_recurring_lines(docs, **options).select("doc_id", "text", "n_lines", "n_dropped").collect()
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("hot_lines", [5000, 10])
def test_same_lines_go_as_by_a_dictionary(spark, monkeypatch, hot_lines):
    monkeypatch.setattr(line_dedup, "HOT_LINES", hot_lines)
    rows = [*document_rows(), *((100 + i, f"{i}\n{LONG * 2}\n{'other ' * 9}{i % 4}", None, None, None) for i in range(40))]
    assert found(documents(spark, rows)) == Counter(expected(rows))


def test_a_line_with_half_of_all_rows_is_counted_apart(spark):
    texts = F.when(F.col("id") % 2 == 0, F.lit(LONG)).otherwise(F.concat(F.lit(LONG), F.col("id")))
    lines = line_dedup._long_lines(spark.range(40_000).select(F.col("id").alias("doc_id"), texts.alias("text")), 40)
    common = spark.range(1).select(F.xxhash64(F.lit(LONG.lower()))).first()[0]
    assert [r.hash for r in line_dedup._hot_hashes(lines).collect()] == [common]


def test_rows_that_repeat_an_id_with_other_texts_are_cut_apart(spark):
    rows = [(i, f"{LONG}\n{i}", None, None, None) for i in range(6)] + [(0, f"own first line\n{LONG}", None, None, None)]
    assert found(documents(spark, rows)) == Counter(expected(rows))


def test_other_columns_stay(spark):
    docs = documents(spark).withColumns({"_id": F.lit(7), "runs": F.struct("doc_id"), "keep_runs": F.lit(8)})
    cut = drop_recurring_lines(docs)
    assert set(cut.columns) == {*docs.columns, "n_dropped"}
    assert set(map(tuple, cut.select("_id", "keep_runs").collect())) == {(7, 8)}


def test_no_documents(spark):
    assert not found(documents(spark, []))


def test_only_hashes_of_lines_are_shuffled(spark):
    plan = line_dedup._long_lines(documents(spark), 40).schema
    assert {f.dataType.typeName() for f in plan} == {"long", "integer"}
