from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from pagepulse.llm.filter_audit import audit_filters, document_filters, possible_repeats
from tests.llm.odd_rows import document_rows, documents

#: Made up for the test: texts that fail few of the filters.
GOOD = " ".join(f"good{i}" for i in range(210))
LOUD = " ".join(f"LOUD{i}" for i in range(210))


def fails(text, doc_id, rows):
    words = text.encode().split()
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": any(i is not None and (doc_id is None or i < doc_id) and (t or "") == text for i, t, *_ in rows),
    }
    return {name for name, failed in found.items() if failed}


def expected(rows, labels):
    """Every order of the filters applied to every document."""
    orders = ["".join(x) for x in permutations("ABCDE")]
    out = {(r[3] or "", order, step): [0] * 6 for r in rows for order in orders for step in range(1, 6)}
    shapley = {}
    for doc_id, text, _, source, _ in rows:
        failed, part = fails(text or "", doc_id, rows), source or ""
        quality, toxic = labels.get(doc_id, (None, None))
        for order in orders:
            removed = False
            for step, name in enumerate(order, 1):
                sums = out[part, order, step]
                here = name in failed and not removed
                sums[2] += name in failed and removed
                sums[3] += failed == {name}
                removed |= here
                sums[0] += not removed
                sums[1] += here
                sums[4] += here and quality == 1
                sums[5] += here and toxic == 1
                shapley[part, name] = shapley.get((part, name), 0) + here
    return {(*key, *sums, shapley[key[0], key[1][key[2] - 1]]) for key, sums in out.items()}


def test_same_sums_as_filtering_in_every_order(spark):
    rows = [*document_rows(), (30, GOOD, None, "a", None), (31, GOOD, None, "b", None), (32, LOUD, None, "b", None)]
    rows += [(33, GOOD + " |", None, "b", None), (34, LOUD, None, "", None), (29, GOOD + "\x0b ", None, "a", None)]
    labels = {1: (1, 0), 2: (0, 1), 31: (1, 1), 34: (1, None), 77: (1, 1)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(documents(spark, rows), table, document_filters(F.col("text"))).collect()
    assert len(found) == 120 * 5 * 4
    assert set(map(tuple, found)) == expected(rows, labels)


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents(spark, []), labels, document_filters(F.col("text"))).collect() == []


def test_bloom_filter_keeps_all_repeats_and_clears_most_others(spark):
    rows = spark.range(20_000).select(F.xxhash64(F.when(F.col("id") < 500, F.col("id") % 250).otherwise(F.col("id"))).alias("fingerprint"))
    kept = possible_repeats(rows)
    repeated = rows.groupBy("fingerprint").count().where("count > 1")
    assert repeated.join(kept, "fingerprint").count() == 250
    assert kept.count() < 1000
