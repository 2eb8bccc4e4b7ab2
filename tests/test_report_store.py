"""Stored reports: replacement, reruns, empty windows and the existence probe."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tests.reference import multiset

from pagepulse.operators.resolve import latest_by_key
from pagepulse.plans import report_store
from pagepulse.plans.report_store import ReportStore, refresh_reports


def stored(store):
    df = store.long_table()
    return multiset(df.columns, [tuple(r) for r in df.collect()])


def test_window_across_midnight_reads_both_days(spark, scratch):
    from tests import random_log

    shifted = F.expr("INTERVAL 20 HOURS")
    log = spark.createDataFrame(random_log.page_rows(5), random_log.LOG_SCHEMA)
    log = (
        log.withColumn("created_at", F.col("created_at") + shifted)
        .withColumn("event_hour", F.col("event_hour") + shifted)
        .withColumn("ingested_at", F.col("ingested_at") + shifted)
    )
    resolved = latest_by_key(log)
    as_of = "2025-03-02 04:30:00"  # window 2025-03-01 21:00 to 2025-03-02 03:00
    store = ReportStore(spark, scratch)
    refresh_reports(store, resolved, as_of)
    from pagepulse.operators import reports

    hourly = store.hourly_for(as_of)
    assert {r.hour_bucket.day for r in hourly.collect()} == {1, 2}
    assert multiset(hourly.columns, [tuple(r) for r in hourly.collect()]) == multiset(
        hourly.columns, [tuple(r) for r in reports.domain_hourly_stats(resolved, as_of).collect()]
    )
    top = store.top_for(as_of)
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in reports.top_users(resolved, as_of).collect()]


def test_creators_of_replayed_windows_are_ranked_once(spark):
    nine, ten = datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 10)
    rows = [(nine, 1, 2, 7, "A", "x", nine, 1), (nine, 1, 2, 7, "A", None, nine, 2), (nine, 1, 2, 8, None, None, nine, 3)]
    segments = spark.createDataFrame(
        rows, "event_hour timestamp, from_index int, to_index int, user_id long, user_name string, title string, created_at timestamp, page_id long"
    )
    cuts = spark.createDataFrame([(nine, ten, nine, 1)], "time_start timestamp, time_end timestamp, event_hour timestamp, cut_index int")
    top = report_store._segment_top_users(segments, cuts, 2)
    assert "row_number" not in top._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.user_rank, r.user_id, r.page_count, r.page_titles) for r in top.collect()) == [(1, 7, 2, ["x"]), (2, 8, 1, [])]
