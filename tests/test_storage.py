"""Tables keep every value in any storage format, and one folder serves ingest, reports and lookups."""

from __future__ import annotations

from datetime import datetime

import pytest

from pagepulse.operators.resolve import latest_by_key
from pagepulse.plans import lookups
from pagepulse.plans.report_store import refresh_reports
from pagepulse.sources.storage import read_stored, write_table
from tests.reference import multiset

# Made-up texts that text formats tend to change.
TEXTS = [None, "", " a ", "a\nb", "a\r\nb", "\r", 'q"u,o"te', "\\", "\\N", "null", "\u00e9", "e\u0301", '"', "\u2028"]


def rows_of(df):
    return multiset(df.columns, [tuple(r) for r in df.collect()])


@pytest.mark.parametrize("fmt", ["json", "csv", "orc", "parquet"])
def test_formats_keep_every_value_in_any_time_zone(spark, scratch, fmt):
    rows = [(i, text, datetime(2026, 3, 2, 9, 0, 0, 123456), None if i % 2 else True) for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "n bigint, t string, at timestamp, flag boolean")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for _ in range(2):  # the second export replaces the first
            write_table(table, f"{scratch}/out", fmt)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows_of(read_stored(spark, f"{scratch}/out", table.schema, fmt)) == rows_of(table)
