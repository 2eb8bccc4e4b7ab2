"""Report jobs: the three window reports, their stored forms, bodies and series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.time import report_window, report_window_end, report_window_start
from pagepulse.operators import reports, resolve, responses, rolling
from pagepulse.plans import report_changes, report_store
from pagepulse.plans.common import (
    AS_OF,
    ERASED_USER,
    FIRST_BACKFILL_AS_OF,
    FIRST_WINDOW_START,
    LAST_BACKFILL_AS_OF,
    LAST_WINDOW_START,
    REFRESH_AS_OFS,
    page_log,
    resolved_pages,
    table,
)
from pagepulse.plans.report_store import ReportStore
from pagepulse.session import work_dir

INCREMENTAL_COLUMNS = [*report_changes.REPORT_IDENTITY, "old_count", "new_count", "page_titles"]
REPORT_COLUMNS = ["domain", "is_bot", "user_id", "user_name", "title"]


def domain_hourly_stats(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Pages per site for each hour of the report window before ``as_of``."""
    return reports.domain_hourly_stats(resolved_pages(spark, folder, ["domain"], report_window(as_of)), as_of)


def bot_creation_stats(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Bot-created pages per site over the report window before ``as_of``."""
    return reports.bot_creation_stats(resolved_pages(spark, folder, ["domain", "is_bot"], report_window(as_of)), as_of)


def top_users(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The twenty users with most page creations in the report window, with titles."""
    return reports.top_users(resolved_pages(spark, folder, ["user_id", "user_name", "title"], report_window(as_of)), as_of)


def hourly_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages per site for every hour of history."""
    return reports.hourly_domain_counts(resolved_pages(spark, folder, ["domain"]))


def _refreshed_store(spark: SparkSession, folder: str, as_of: str, store_path: str | None) -> ReportStore:
    store = ReportStore(spark, store_path or work_dir(spark, "reports"))
    report_store.refresh_reports(store, resolved_pages(spark, folder, REPORT_COLUMNS, report_window(as_of)), as_of)
    return store


def domain_hourly_response(spark: SparkSession, folder: str, as_of: str = AS_OF, store_path: str | None = None) -> DataFrame:
    """The hourly-stats body, read back from the stored hourly report."""
    store = _refreshed_store(spark, folder, as_of, store_path)
    return responses.nest_hourly(store.hourly_for(as_of))


def bot_stats_response(spark: SparkSession, folder: str, as_of: str = AS_OF, store_path: str | None = None) -> DataFrame:
    """The bot-stats body, read back from the stored bot report by its exact window."""
    store = _refreshed_store(spark, folder, as_of, store_path)
    return responses.nest_bot(store.bots_for(as_of), as_of)


def top_users_response(spark: SparkSession, folder: str, as_of: str = AS_OF, store_path: str | None = None) -> DataFrame:
    """The top-users body, read back from the stored top-user report, in rank order."""
    store = _refreshed_store(spark, folder, as_of, store_path)
    return responses.nest_top(store.top_for(as_of), as_of)


def category_a_json_bodies(spark: SparkSession, folder: str, as_of: str = AS_OF, store_path: str | None = None) -> DataFrame:
    """The three report endpoint bodies as JSON text, from one refreshed store."""
    store = _refreshed_store(spark, folder, as_of, store_path)
    return responses.category_a_bodies(
        store.hourly_for(as_of),
        responses.nest_bot(store.bots_for(as_of), as_of),
        responses.nest_top(store.top_for(as_of), as_of),
    )


def report_refresh(spark: SparkSession, folder: str, as_ofs=REFRESH_AS_OFS, store_path: str | None = None) -> DataFrame:
    """Run the report job at each ``as_of`` in turn on one store; returns the stored tables as one long table."""
    store = ReportStore(spark, store_path or work_dir(spark, "reports"))
    for as_of in as_ofs:
        report_store.refresh_reports(store, resolved_pages(spark, folder, REPORT_COLUMNS, report_window(as_of)), as_of)
    return store.long_table()


def _ok_hourly_runs(runs: DataFrame) -> DataFrame:
    return runs.where((F.col("kind") == "hourly") & (F.col("status") == "ok"))


def report_exists(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Store the windows of every ok hourly run, then probe every run's window."""
    runs = table(spark, folder, "refresh_runs")
    store = ReportStore(spark, store_path or work_dir(spark, "reports"))
    # All rows are visible to every run here, so the windows can be stored in one job,
    # from the rows of the hours the runs cover.
    starts = _ok_hourly_runs(runs).select(report_window_start(F.col("as_of")).alias("time_start")).distinct()
    covered = rolling.window_hours(starts).select("event_hour").distinct()
    rows = resolve.latest_for_keys(page_log(spark, folder), covered, columns=REPORT_COLUMNS)
    report_store.refresh_windows(store, rows, starts)
    probes = runs.select(
        "run_id",
        report_window_start(F.col("as_of")).alias("time_start"),
        report_window_end(F.col("as_of")).alias("time_end"),
    )
    stored = store.stored_windows().withColumn("stored", F.lit(True))
    return probes.join(stored, ["time_start", "time_end"], "left").select(
        "run_id", "time_start", "time_end", F.coalesce("stored", F.lit(False)).alias("stored")
    )


def scheduled_refresh(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Replay the run log on a store, empty unless given; returns the final stored state as one long table."""
    store = ReportStore(spark, store_path or work_dir(spark, "reports"))
    report_store.replay_runs(store, page_log(spark, folder), table(spark, folder, "refresh_runs"))
    return store.long_table()


def correct_stale_reports(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Replay the run log, then correct the stored reports for rows that arrived later; returns every changed report row."""
    store = ReportStore(spark, store_path or work_dir(spark, "reports"))
    log, runs = page_log(spark, folder), table(spark, folder, "refresh_runs")
    report_store.replay_runs(store, log, runs)
    resolved = resolved_pages(spark, folder, REPORT_COLUMNS)
    return report_changes.correct_reports(store, resolved, runs, work_dir(spark, "report-changes"), log=log)


def incremental_reports(
    spark: SparkSession, folder: str, first_start: str = FIRST_WINDOW_START, last_start: str = LAST_WINDOW_START, run_dir: str | None = None
) -> DataFrame:
    """Load each day's arrivals into a stored table and its reports; returns every report row that a load changes.

    A second run on the same folder loads everything again and changes nothing.
    """
    base = run_dir or work_dir(spark, "incremental")
    log, store = page_log(spark, folder), ReportStore(spark, f"{base}/reports")
    runs = []
    for day in report_changes.load_dates(log):
        arrivals = log.where(F.to_date("ingested_at") == F.lit(day))
        path = f"{base}/loads/{day}"
        changes = report_changes.load_arrivals(store, f"{base}/page_creates.parquet", arrivals, path, first_start, last_start)
        runs.append(changes.select(F.lit(day).alias("load_date"), *INCREMENTAL_COLUMNS))
    stored = store.long_table()
    empty = report_changes.report_changes(stored, stored).withColumn("page_titles", F.lit(None).cast("array<string>")).limit(0)
    return reduce(DataFrame.unionByName, runs, empty.select(F.lit(None).cast("date").alias("load_date"), *INCREMENTAL_COLUMNS))


def erase_creator(
    spark: SparkSession,
    folder: str,
    user_name: str = ERASED_USER,
    first_start: str = FIRST_WINDOW_START,
    last_start: str = LAST_WINDOW_START,
    run_dir: str | None = None,
) -> DataFrame:
    """Store the log and all reports, then erase one creator from them; returns every report row that changes."""
    base = run_dir or work_dir(spark, "erasure")
    store = ReportStore(spark, f"{base}/reports")
    report_changes.store_log(page_log(spark, folder), f"{base}/log")
    report_store.refresh_windows(
        store, resolve.latest_by_key(report_changes.read_log(spark, f"{base}/log"), columns=REPORT_COLUMNS), rolling.window_starts(spark, first_start, last_start)
    )
    return report_changes.erase_creator(store, f"{base}/log", user_name, f"{base}/changes", first_start, last_start)


def backfill_reports(
    spark: SparkSession,
    folder: str,
    first_as_of: str = FIRST_BACKFILL_AS_OF,
    last_as_of: str = LAST_BACKFILL_AS_OF,
    store_path: str | None = None,
) -> DataFrame:
    """Rebuild the three report tables as if the job had run at every hour of the span."""
    store = ReportStore(spark, store_path or work_dir(spark, "reports"))
    report_store.backfill_reports(store, resolved_pages(spark, folder, REPORT_COLUMNS), first_as_of, last_as_of)
    return store.long_table()


def rolling_bot_stats(
    spark: SparkSession, folder: str, first_start: str = FIRST_WINDOW_START, last_start: str = LAST_WINDOW_START
) -> DataFrame:
    """The bot report of every six-hour window sliding by one hour over the span."""
    return rolling.rolling_bot_stats(resolved_pages(spark, folder, ["domain", "is_bot"]), first_start, last_start)


def rolling_top_users(
    spark: SparkSession, folder: str, first_start: str = FIRST_WINDOW_START, last_start: str = LAST_WINDOW_START
) -> DataFrame:
    """The top-twenty report of every six-hour window sliding by one hour over the span."""
    return rolling.rolling_top_users(
        resolved_pages(spark, folder, ["user_id", "user_name", "title"]), first_start, last_start
    )


def late_rows_unreported(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that arrived after the last ok report run covering their hour."""
    return report_store.late_rows_unreported(
        resolved_pages(spark, folder, ["domain", "ingested_at"]), table(spark, folder, "refresh_runs")
    )


def bot_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, bot-created pages and bot share per site for every hour of history."""
    return reports.bot_share_by_hour(resolved_pages(spark, folder, ["domain", "is_bot"]))


def report_age_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged bot-stats or top-users request: the stored window it was served and the age of its data."""
    return report_store.report_age_at_request(
        table(spark, folder, "api_requests"), table(spark, folder, "refresh_runs"), page_log(spark, folder)
    )
