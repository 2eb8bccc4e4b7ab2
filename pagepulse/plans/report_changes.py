"""Stored reports kept right when rows arrive late, replace others or must go.

Most jobs here do the same: they find the hours whose rows changed,
compute the windows that cover those hours from the stored rows, compare them with
the stored reports, and replace the hours and windows that differ. The
changed report rows come back as a list of upserts and deletes.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.time import REPORT_HOURS, report_window_start, utc_instant
from pagepulse.operators.resolve import latest_by_key
from pagepulse.operators.rolling import window_hours
from pagepulse.plans.compaction import compact_page_creates, merge_new_batches, read_compacted, with_event_date
from pagepulse.plans.report_store import BOT, HOURLY, KEYS, TOP, ReportStore, long_form, report_rows, store_windows, window_reports
from pagepulse.schemas import PAGE_CREATES_COLUMNS, PAGE_CREATES_SCHEMA
from pagepulse.sources.storage import kept_for_run, modified_at, path_exists, read_stored, touch
from pagepulse.streaming.ingest import ARRIVAL_ORDER

REPORT_IDENTITY = ("report", "time_start", "time_end", "domain", "user_id", "user_name")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows that are new, gone, or have another count or other titles.

    The identity, ``old_count`` and ``new_count``; a null count means that the row
    did not exist, or does no longer. Titles are compared by their digests, so the lists are not shuffled.
    """
    old, new = ~F.col("recomputed"), F.col("recomputed")
    digest = F.sha2(F.to_json("page_titles"), 256).alias("titles")
    rows = lambda report, recomputed: report.select(*REPORT_IDENTITY, "page_count", digest, F.lit(recomputed).alias("recomputed"))
    compared = rows(before, False).unionByName(rows(after, True)).groupBy(*REPORT_IDENTITY).agg(
        F.max(F.when(old, F.col("page_count"))).alias("old_count"),
        F.max(F.when(new, F.col("page_count"))).alias("new_count"),
        F.max(F.when(old, F.col("titles"))).alias("old_titles"),
        F.max(F.when(new, F.col("titles"))).alias("new_titles"),
    )
    same = F.col("old_count").eqNullSafe(F.col("new_count")) & F.col("old_titles").eqNullSafe(F.col("new_titles"))
    return compared.where(~same).drop("old_titles", "new_titles")


def with_titles(changes: DataFrame, path: str) -> DataFrame:
    """Adds the new ``page_titles`` to the changed report rows that ``recompute_windows`` kept under ``path``."""
    recomputed = changes.sparkSession.read.parquet(f"{path}/recomputed").where(F.col("report") == TOP)
    key = ["time_start", "time_end", "user_id", "user_name"]
    same = reduce(and_, [F.col(f"c.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("report", *key)])
    joined = changes.alias("c").join(recomputed.select("report", *key, "page_titles").alias("t"), same, "left")
    return joined.select("c.*", "t.page_titles")


def _apply(store: ReportStore, path: str) -> DataFrame:
    """Replace the hours and windows that the list of changes under ``path`` names, then mark the list as done."""
    recomputed, changes = (store.spark.read.parquet(f"{path}/{name}") for name in ("recomputed", "changes"))
    touched = {r.report for r in changes.select("report").distinct().collect()}
    for name, keys in KEYS.items():
        if name in touched:
            changed = changes.where(F.col("report") == name)
            owned = changed.select(*[F.col(c).alias(k) for c, k in zip(("time_start", "time_end"), keys)]).distinct()
            store.replace_table(name, report_rows(recomputed, name).join(owned, list(keys), "left_semi"), owned)
    touch(store.spark, f"{path}/done")
    return changes


def recompute_windows(store: ReportStore, rows: DataFrame, starts: DataFrame, path: str, hours: int = REPORT_HOURS) -> DataFrame:
    """Compute the windows at ``starts`` from resolved rows, and replace the stored hours and windows that differ.

    Returns the changed report rows, which are kept under ``path`` with what
    they were computed from. If an earlier call with this path stopped before all tables were
    replaced, its list is applied to the end and returned. Hours and windows without a change stay
    as stored, so doing it again finds and writes nothing.
    """
    spark = store.spark
    listed, done = modified_at(spark, f"{path}/changes/_SUCCESS"), modified_at(spark, f"{path}/done")
    if listed and (done or 0) < listed:
        return _apply(store, path)
    starts = starts.select("time_start").distinct()
    covered = starts.select("time_start", F.explode(F.array(F.lit(BOT), F.lit(TOP))).alias("report")).unionByName(
        window_hours(starts, hours).select(F.col("event_hour").alias("time_start"), F.lit(HOURLY).alias("report")).distinct()
    )
    long_form(*window_reports(rows, starts, hours)).write.mode("overwrite").parquet(f"{path}/recomputed")
    before = store.long_table().join(covered, ["report", "time_start"], "left_semi")
    after = spark.read.parquet(f"{path}/recomputed").drop("user_rank")
    report_changes(before, after).write.mode("overwrite").parquet(f"{path}/changes")
    return _apply(store, path)


def touched_hours(rows: DataFrame) -> list[datetime]:
    """The distinct ``event_hour`` of some rows: at most the hours of history."""
    return [utc_instant(r.event_hour) for r in rows.select("event_hour").distinct().collect()]


def recompute_hours(
    store: ReportStore, table: DataFrame, hours: list[datetime], path: str, first: str | datetime, last: str | datetime, stored: bool = True
) -> DataFrame:
    """``recompute_windows`` for the windows from ``first`` to ``last`` that cover any of some ``hours``.

    Of ``table``, resolved rows with their ``event_date``, only the dates of those windows are read.
    If it is not ``stored`` but still to be resolved, this is done once.
    """
    step = [timedelta(hours=i) for i in range(REPORT_HOURS)]
    starts = sorted({hour - x for hour in hours for x in step if utc_instant(first) <= hour - x <= utc_instant(last)})
    covered = sorted({start + x for start in starts for x in step})
    rows = table.where(F.col("event_date").isin(sorted({x.date() for x in covered})) & F.col("event_hour").isin(covered))
    times = F.array(*map(F.lit, starts)).cast("array<timestamp>")
    with nullcontext(rows) if stored else kept_for_run(rows, "resolved") as rows:
        return recompute_windows(store, rows, store.spark.range(1).select(F.explode(times).alias("time_start")), path)


def load_arrivals(
    store: ReportStore, table: str, arrivals: DataFrame, path: str, first: str | datetime, last: str | datetime
) -> DataFrame:
    """Merge newly arrived rows into the compacted table and bring the stored reports up to date.

    Only the dates that the arrivals touch are rewritten, and only the windows
    that cover their hours, from ``first`` to ``last``, are computed. Returns the changed report rows with their
    new titles, from what is kept under ``path``. Loading the same rows again changes nothing.
    """
    merge_new_batches(store.spark, table, arrivals)
    changes = recompute_hours(store, read_compacted(store.spark, table), touched_hours(arrivals), path, first, last)
    return with_titles(changes, path)


def report_arrivals(store: ReportStore, log: DataFrame, table: str, progress: str) -> None:
    """Bring the compacted table and the stored reports up to date with what the ingest stored since the last call.

    ``log`` is the ingest's append log. Of messages with one store key the last
    in the topic counts. The dates with new rows are resolved anew from the log,
    and the windows over the hours with new rows are computed anew from those
    dates and the ones beside them; nothing else is read or written. The last
    micro-batch done is noted under ``progress`` at the end, so a call that
    stopped is simply made again. Without new rows nothing happens.
    """
    spark = store.spark
    done = read_stored(spark, progress, "ingest_batch BIGINT").agg(F.coalesce(F.max("ingest_batch"), F.lit(-1))).first()[0]
    new = log.where(F.col("ingest_batch") > done)
    # One row per day with new rows.
    days = new.groupBy("event_date").agg(F.max("ingest_batch").alias("last")).collect()
    if not days:
        if not path_exists(spark, table):
            # Lookups then find a table without rows.
            spark.createDataFrame([], PAGE_CREATES_SCHEMA).write.parquet(table)
        return
    dates = {r.event_date for r in days}
    pages = compact_page_creates(log.where(F.col("event_date").isin(sorted(dates))), table, order=ARRIVAL_ORDER)
    # A window reaches less than a day beyond the hours that changed.
    near = sorted({day + timedelta(days=i) for day in dates for i in (-1, 0, 1)})
    first = F.col("event_hour") - F.make_dt_interval(hours=F.lit(REPORT_HOURS - 1))
    starts = new.select("event_hour").distinct().select(
        F.explode(F.sequence(first, F.col("event_hour"), F.expr("INTERVAL 1 HOUR"))).alias("time_start")
    )
    store_windows(store, pages.where(F.col("event_date").isin(near)), starts)
    last = F.lit(max(r.last for r in days)).cast("bigint")
    spark.range(1).select(last.alias("ingest_batch")).write.mode("append").parquet(progress)


def correct_reports(
    store: ReportStore, resolved: DataFrame, runs: DataFrame, path: str, hours: int = REPORT_HOURS, log: DataFrame | None = None
) -> DataFrame:
    """Recompute what the log's ok runs cover from all rows, and replace the hours and windows that differ.

    With the append ``log``, windows are left alone if all their rows had
    arrived when their first run started. Returns the changed report rows.
    """
    starts = runs.where(F.col("status") == "ok").groupBy(report_window_start(F.col("as_of"), hours).alias("time_start")).agg(
        F.min("started_at").alias("started_at")
    )
    if log is not None:
        arrived = log.groupBy("event_hour").agg(F.max("ingested_at").alias("arrived"))
        late = window_hours(starts, hours).join(arrived, "event_hour").where(F.col("arrived") > F.col("started_at"))
        # A late row changes its hour, which all windows over that hour count.
        late = late.select("event_hour").distinct().join(window_hours(starts, hours), "event_hour")
        starts = late.select("time_start").distinct()
    with kept_for_run(starts.select("time_start"), "stale-windows") as stale:
        covered = window_hours(stale, hours).select("event_hour").distinct()
        with kept_for_run(resolved.join(covered, "event_hour", "left_semi"), "resolved") as rows:
            return recompute_windows(store, rows, stale, path, hours)


LOG_SCHEMA = f"{PAGE_CREATES_SCHEMA}, event_date DATE"


def _write_log(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)


def store_log(log: DataFrame, path: str) -> None:
    """Store the append log by date, with all versions of its rows."""
    _write_log(with_event_date(log.select(*PAGE_CREATES_COLUMNS)).hint("rebalance", "event_date"), path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    # A date that lost all its rows holds one without a page.
    return read_stored(spark, path, LOG_SCHEMA).where(F.col("page_id").isNotNull())


def erase_creator(
    store: ReportStore, log_path: str, user_name: str, path: str, first: str | datetime, last: str | datetime
) -> DataFrame:
    """Erase all accounts that ever bore a name from the stored append log and from the reports.

    An account is a user id on a site; its rows under other names go too.
    Versions that had lost their key to an erased row count again. First the
    windows over the erased rows' hours are recomputed without them, then the
    dates that held them are written anew, so that an erasure that stopped can be run again. Returns
    the changed report rows; erasing again returns none.
    """
    spark = store.spark
    log = read_log(spark, log_path)
    accounts = log.where(F.col("user_name") == user_name).select("domain", "user_id").distinct()
    same = log["domain"].eqNullSafe(F.col("a.domain")) & (log["user_id"] == F.col("a.user_id"))
    with kept_for_run(accounts, "erased-accounts") as erased:
        hours = touched_hours(log.join(erased.alias("a"), same, "left_semi"))
        others = log.join(erased.alias("a"), same, "left_anti")
        resolved = latest_by_key(others, columns=("event_date", "domain", "is_bot", "user_id", "user_name", "title"))
        changes = recompute_hours(store, resolved, hours, path, first, last, stored=False)
        if hours:
            dates = sorted({x.date() for x in hours})
            empty = [F.lit(None).cast(log.schema[c].dataType).alias(c) for c in PAGE_CREATES_COLUMNS]
            marks = spark.range(1).select(*empty, F.explode(F.array(*map(F.lit, dates))).alias("event_date"))
            # The stored files hold one date each, so their rows are written as they are read, without a shuffle.
            _write_log(others.where(F.col("event_date").isin(dates)).unionByName(marks), log_path)
    return changes


def load_dates(log: DataFrame) -> list[date]:
    """The UTC dates on which rows arrived, in order: one load each."""
    dates = log.select(F.to_date("ingested_at").alias("day")).distinct().collect()
    return sorted(r.day for r in dates)
