"""Kafka options, bytes that are no UTF-8, texts that pose as two events, and lookups that skip files."""

from __future__ import annotations

import pytest

from pagepulse.operators.resolve import latest_by_key
from pagepulse.plans.compaction import write_lookup_table


class Recorder:
    """Stands in for a reader or writer, and notes what it is told."""

    def __init__(self, result=None):
        self.result, self.told = result, {}

    def format(self, name):
        self.told["format"] = name
        return self

    def options(self, **options):
        self.told |= options
        return self

    def load(self, *_):
        return self.result

    save = load


def rows_read(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookups_read_few_rows(spark, sf001, scratch):
    pages = latest_by_key(spark.read.parquet(f"{sf001}/page_creates.parquet"))
    write_lookup_table(pages, f"{scratch}/lookup", files=16)
    table = spark.read.parquet(f"{scratch}/lookup")
    for column, value in (("user_id", 18804), ("page_id", pages.first().page_id)):
        wanted = f"{column} = {value}"
        assert sorted(table.where(wanted).collect()) == sorted(pages.where(wanted).collect())
        assert 0 < rows_read(table.where(wanted).select("title")) < table.count() / 3
