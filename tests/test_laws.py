"""Relations between queries that must hold on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagepulse.functions.time import report_window
from pagepulse.operators import reports, rolling
from pagepulse.operators.resolve import latest_by_key
from pagepulse.plans import common, ingest
from pagepulse.sources.tables import read_table
from tests.reference import multiset

AS_OF = "2026-03-09 18:30:00"


def rows(df):
    return multiset(df.columns, [tuple(r) for r in df.collect()])


def test_bots_never_exceed_window_totals(spark, sf001):
    resolved = common.resolved_pages(spark, sf001)
    totals = reports.domain_hourly_stats(resolved, AS_OF).groupBy("domain").agg(F.sum("page_count").alias("total"))
    bots = reports.bot_creation_stats(resolved, AS_OF)
    joined = bots.join(totals, "domain", "left")
    assert joined.where(F.col("total").isNull() | (F.col("created_by_bots") > F.col("total"))).count() == 0


def test_hourly_counts_slice_equals_window_report(spark, sf001):
    resolved = common.resolved_pages(spark, sf001)
    start, end = report_window(AS_OF)
    sliced = reports.hourly_domain_counts(resolved).where(
        (F.col("hour_bucket") >= F.lit(start)) & (F.col("hour_bucket") < F.lit(end))
    )
    assert rows(sliced) == rows(reports.domain_hourly_stats(resolved, AS_OF))


def test_rolling_window_equals_single_report(spark, sf001):
    resolved = common.resolved_pages(spark, sf001)
    start, _ = report_window(AS_OF)
    top = rolling.rolling_top_users(resolved, start, start).orderBy("user_rank").drop("user_rank")
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in reports.top_users(resolved, AS_OF).collect()]
    bots = rolling.rolling_bot_stats(resolved, start, start)
    assert rows(bots) == rows(reports.bot_creation_stats(resolved, AS_OF))


def test_rejects_add_up_to_reject_counts(spark, sf001):
    counts = {r.reason: r.messages for r in ingest.ingest_reject_counts(spark, sf001).collect()}
    per_message = ingest.ingest_rejects(spark, sf001).groupBy("reason").count().collect()
    assert counts == {r.reason: r["count"] for r in per_message}
    parsed = ingest.parse_events(spark, sf001).count()
    total = read_table(spark, sf001, "topic_messages").count()
    assert parsed == total - counts.get("no_user", 0)


def test_sliding_series_equals_single_reports_for_several_windows(spark, sf001):
    resolved = common.resolved_pages(spark, sf001).cache()
    series_top = rolling.rolling_top_users(resolved, "2026-03-02 00:00:00", "2026-03-15 18:00:00").cache()
    series_bots = rolling.rolling_bot_stats(resolved, "2026-03-02 00:00:00", "2026-03-15 18:00:00").cache()
    for as_of in ["2026-03-02 07:00:00", "2026-03-05 12:45:00", "2026-03-10 00:10:00", "2026-03-16 01:00:00"]:
        start, _ = report_window(as_of)
        top = series_top.where(F.col("time_start") == F.lit(start)).orderBy("user_rank").drop("user_rank")
        assert [tuple(r) for r in top.collect()] == [tuple(r) for r in reports.top_users(resolved, as_of).collect()], as_of
        bots = series_bots.where(F.col("time_start") == F.lit(start))
        assert rows(bots) == rows(reports.bot_creation_stats(resolved, as_of)), as_of
