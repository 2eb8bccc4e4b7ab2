"""Incremental loads, erasure and interrupted corrections leave the reports that a full recomputation gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagepulse.operators.resolve import latest_by_key
from pagepulse.plans import report_changes
from pagepulse.plans.report_store import ReportStore, backfill_reports
from tests import random_log
from tests.reference import multiset

#: The random rows, moved so that they were created and arrived on both sides of midnight.
SHIFT = "INTERVAL 16 HOURS"
FIRST, LAST = "2025-03-01 12:00:00", "2025-03-02 06:00:00"


def page_log(spark, seed):
    log = spark.createDataFrame(random_log.page_rows(seed, 200), random_log.LOG_SCHEMA)
    return log.withColumns({c: F.col(c) + F.expr(SHIFT) for c in ("created_at", "event_hour", "ingested_at")})


def rows_of(df):
    return multiset(df.columns, [tuple(r) for r in df.collect()])


def recomputed(spark, log, path):
    store = ReportStore(spark, path)
    backfill_reports(store, latest_by_key(log), "2025-03-01 19:30:00", "2025-03-02 13:30:00")
    return rows_of(store.long_table())


def apply_changes(reports: dict, changes) -> dict:
    for row in changes.collect():
        key = tuple(row[c] for c in report_changes.REPORT_IDENTITY)
        assert reports.pop(key, (None,))[0] == row.old_count
        if row.new_count is not None:
            reports[key] = row.new_count, row.page_titles
    return reports


def test_each_load_leaves_what_a_backfill_gives(spark, scratch):
    log = page_log(spark, 3)
    store, followed = ReportStore(spark, f"{scratch}/reports"), {}
    days = report_changes.load_dates(log)
    assert len(days) == 2
    load = lambda day, path: report_changes.load_arrivals(
        store, f"{scratch}/pages", log.where(F.to_date("ingested_at") == F.lit(day)), path, FIRST, LAST
    )
    for day in days:
        followed = apply_changes(followed, load(day, f"{scratch}/{day}"))
        expected = recomputed(spark, log.where(F.to_date("ingested_at") <= F.lit(day)), f"{scratch}/full-{day}")
        assert rows_of(store.long_table()) == expected
    stored = {tuple(r[c] for c in report_changes.REPORT_IDENTITY): (r.page_count, r.page_titles) for r in store.long_table().collect()}
    assert followed == stored
    assert load(days[0], f"{scratch}/{days[0]}").count() == 0
    assert rows_of(store.long_table()) == expected


def test_an_erased_creator_is_in_no_file(spark, scratch):
    log = page_log(spark, 4).where("user_id > 0 OR user_name IS NULL")
    store = ReportStore(spark, f"{scratch}/reports")
    report_changes.store_log(log, f"{scratch}/log")
    backfill_reports(store, latest_by_key(log), "2025-03-01 19:30:00", "2025-03-02 13:30:00")
    erase = lambda name, path: report_changes.erase_creator(store, f"{scratch}/log", name, f"{scratch}/{path}", FIRST, LAST)
    assert erase("nobody", "unknown").count() == 0
    assert erase("ann", "first").count() > 0
    accounts = {(r.domain, r.user_id) for r in log.where("user_name = 'ann'").collect()}
    left = [r for r in log.collect() if (r.domain, r.user_id) not in accounts]
    kept = report_changes.read_log(spark, f"{scratch}/log").drop("event_date")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(map(tuple, left), key=repr)
    remaining = spark.createDataFrame(left, log.schema)
    assert rows_of(store.long_table()) == recomputed(spark, remaining, f"{scratch}/full")
    assert erase("ann", "again").count() == 0


def test_a_correction_that_stopped_is_finished_with_its_list(spark, scratch, monkeypatch):
    log = page_log(spark, 5)
    store = ReportStore(spark, f"{scratch}/reports")
    replace, calls = ReportStore.replace_table, []

    def stops(self, name, *args):
        calls.append(name)
        if len(calls) == 2:
            raise OSError("made up: the store went away")
        replace(self, name, *args)

    monkeypatch.setattr(ReportStore, "replace_table", stops)
    load = lambda: report_changes.load_arrivals(store, f"{scratch}/pages", log, f"{scratch}/load", FIRST, LAST)
    with pytest.raises(OSError):
        load()
    changes = apply_changes({}, load())
    assert rows_of(store.long_table()) == recomputed(spark, log, f"{scratch}/full")
    assert len(changes) == store.long_table().count()


def test_changed_titles_are_found_by_digest(spark):
    schema = "report string, time_start timestamp, time_end timestamp, domain string, user_id long, user_name string, page_count long, page_titles array<string>"
    table = lambda *rows: spark.createDataFrame([("top_users", None, None, None, user, None, n, titles) for user, n, titles in rows], schema)
    found = report_changes.report_changes(table((1, 2, ["a", "b"]), (2, 1, ["c"]), (3, 1, [])), table((1, 2, ["a", "c"]), (2, 1, ["c"]), (3, 1, [""])))
    assert found.columns == [*report_changes.REPORT_IDENTITY, "old_count", "new_count"]
    assert sorted((r.user_id, r.old_count, r.new_count) for r in found.collect()) == [(1, 2, 2), (3, 1, 1)]
