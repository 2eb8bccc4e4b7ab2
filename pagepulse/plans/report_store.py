"""The three stored report tables and the jobs that fill them.

Layout, under one folder, one table each, Parquet unless told otherwise, partitioned by UTC day
(``day``, the day of ``hour_bucket`` or ``time_start``):

* ``domain_hourly_stats``: ``hour_bucket, domain, page_count``.
* ``bot_creation_stats``: ``time_start, time_end, domain, created_by_bots``.
* ``top_users``: ``time_start, time_end, user_rank, user_id, user_name,
  page_count, page_titles``.

Reports are aggregates (hours times sites, windows times twenty), so they stay
small however large the fact table grows, and a day holds one small file. A
refresh owns a set of hours and windows and replaces them: each touched day is
rewritten, in one dynamic partition overwrite per table, from its stored rows
of other hours or windows plus the new rows. The overwrite writes to a staging
folder and swaps the touched days in at job commit, so the job may read the
days it replaces, and a retried task still finds the old files. Each touched
day also gets one marker row (null values), so a day whose rows all went away
is rewritten too; readers drop marker rows. Writes go hourly table, bot table,
top-user table, so rows in the top-user table mark a complete window, and a
failed write raises and fails the refresh.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions.time import REPORT_HOURS, hours_between, report_window, report_window_end, report_window_start, ts
from pagepulse.operators import reports
from pagepulse.operators.resolve import latest_by_key
from pagepulse.operators.rolling import window_hours, window_starts, windowed_bot_stats, windowed_top_users
from pagepulse.schemas import REPORT_LONG_SCHEMA, STORE_KEY
from pagepulse.sources.storage import FORMAT, kept_for_run, kept_until_exit, lossless, path_exists, read_stored

STORE_KEY_COLUMNS = list(STORE_KEY)

HOURLY = "domain_hourly_stats"
BOT = "bot_creation_stats"
TOP = "top_users"

_DAY = T.StructField("day", T.DateType())
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_bucket", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("page_count", T.LongType()),
        _DAY,
    ]
)
BOT_SCHEMA = T.StructType(
    [
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("created_by_bots", T.LongType()),
        _DAY,
    ]
)
TOP_SCHEMA = T.StructType(
    [
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("user_rank", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("page_count", T.LongType()),
        T.StructField("page_titles", T.ArrayType(T.StringType())),
        _DAY,
    ]
)
SCHEMAS = {HOURLY: HOURLY_SCHEMA, BOT: BOT_SCHEMA, TOP: TOP_SCHEMA}
KEYS = {HOURLY: ("hour_bucket",), BOT: ("time_start", "time_end"), TOP: ("time_start", "time_end")}
VALUE_COLUMN = {HOURLY: "domain", BOT: "domain", TOP: "user_rank"}


class ReportStore:
    """Read and replace the stored report tables under ``path``, in a file format chosen by name."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = FORMAT, options: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.options = options

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _exists(self, name: str) -> bool:
        return path_exists(self.spark, self.table_path(name))

    def _stored(self, name: str) -> DataFrame:
        """Every stored row, marker rows included; empty when never written."""
        return read_stored(self.spark, self.table_path(name), SCHEMAS[name], self.fmt, self.options)

    def read(self, name: str) -> DataFrame:
        """A stored table without marker rows."""
        return self._stored(name).where(F.col(VALUE_COLUMN[name]).isNotNull())

    def replace_table(self, name: str, rows: DataFrame, owned: DataFrame) -> None:
        """Replace the ``owned`` keys of table ``name`` by ``rows``."""
        schema = SCHEMAS[name]
        keys = list(KEYS[name])
        columns = [F.col(f.name).cast(f.dataType) for f in schema.fields]
        day_of = F.to_date(F.col(keys[0]))
        owned = owned.select(*keys).distinct()
        touched = owned.select(day_of.alias("day")).distinct()
        new = rows.withColumn("day", day_of).select(*columns)
        markers = touched.select(
            *[F.col("day") if f.name == "day" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        data = new.unionByName(markers)
        if self._exists(name):
            kept = self.read(name).join(touched, "day", "left_semi").join(owned, keys, "left_anti")
            data = kept.select(*columns).unionByName(data)
        (
            data.hint("rebalance", "day")
            .write.mode("overwrite")
            .format(self.fmt)
            .options(**lossless(self.fmt, self.options))
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .save(self.table_path(name))
        )

    def replace(self, hourly: DataFrame, bots: DataFrame, top: DataFrame, hours: DataFrame, windows: DataFrame) -> None:
        """Replace the owned ``hours`` (``hour_bucket``) and ``windows`` (``time_start, time_end``).

        ``hourly``, ``bots`` and ``top`` hold the new rows of exactly those
        hours and windows.
        """
        self.replace_table(HOURLY, hourly, hours)
        self.replace_table(BOT, bots, windows)
        self.replace_table(TOP, top, windows)

    # Reads by key, as the service does them.

    def hourly_for(self, as_of: str | datetime) -> DataFrame:
        """The six hour buckets of the report window of ``as_of``."""
        start, end = report_window(as_of)
        days = sorted({start.date(), (end - timedelta(hours=1)).date()})
        df = self.read(HOURLY).where(F.col("day").isin(days))
        df = df.where((F.col("hour_bucket") >= ts(start)) & (F.col("hour_bucket") < ts(end)))
        return df.select("hour_bucket", "domain", "page_count")

    def _window(self, name: str, as_of: str | datetime) -> DataFrame:
        start, end = report_window(as_of)
        return self.read(name).where(
            (F.col("day") == F.lit(start.date())) & (F.col("time_start") == ts(start)) & (F.col("time_end") == ts(end))
        )

    def bots_for(self, as_of: str | datetime) -> DataFrame:
        return self._window(BOT, as_of).select("time_start", "time_end", "domain", "created_by_bots")

    def top_for(self, as_of: str | datetime, k: int = reports.TOP_K) -> DataFrame:
        """The stored top users of the window, at most ``k``, in rank order."""
        df = self._window(TOP, as_of).where(F.col("user_rank") <= k).orderBy("user_rank")
        return df.select("time_start", "time_end", "user_id", "user_name", "page_count", "page_titles")

    def exists(self, as_of: str | datetime) -> bool:
        """Whether the window of ``as_of`` is stored: the top-user table has a row for it."""
        return not self._window(TOP, as_of).isEmpty()

    def stored_windows(self) -> DataFrame:
        """``(time_start, time_end)`` of every window the top-user table holds rows for."""
        return self.read(TOP).select("time_start", "time_end").distinct()

    def long_table(self) -> DataFrame:
        """The three tables as one long table: ``report, time_start, time_end, domain, user_id, user_name, page_count, page_titles``."""
        return long_form(*[self.read(name) for name in KEYS]).drop("user_rank")


def long_form(hourly: DataFrame, bots: DataFrame, top: DataFrame) -> DataFrame:
    """The rows of the three reports as one table, with the columns that a report lacks null."""
    columns = (*REPORT_LONG_SCHEMA.fields, TOP_SCHEMA["user_rank"])
    names = {
        HOURLY: {"time_start": "hour_bucket"},
        BOT: {"page_count": "created_by_bots"},
        TOP: {},
    }
    parts = []
    for (report, renamed), rows in zip(names.items(), (hourly, bots, top)):
        own = {"report": F.lit(report), "time_end": F.expr("hour_bucket + INTERVAL 1 HOUR")} if report == HOURLY else {"report": F.lit(report)}
        value = lambda c: own.get(c, F.col(renamed.get(c, c)) if renamed.get(c, c) in rows.columns else F.lit(None))
        parts.append(rows.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in columns]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_rows(long_rows: DataFrame, report: str) -> DataFrame:
    """The rows of one report from the long form, with that report's columns."""
    rows = long_rows.where(F.col("report") == report)
    if report == HOURLY:
        return rows.select(F.col("time_start").alias("hour_bucket"), "domain", "page_count")
    if report == BOT:
        return rows.select("time_start", "time_end", "domain", F.col("page_count").alias("created_by_bots"))
    return rows.select("time_start", "time_end", "user_rank", "user_id", "user_name", "page_count", "page_titles")


def refresh_reports(store: ReportStore, resolved: DataFrame, as_of: str | datetime, skip_existing: bool = False) -> bool:
    """The hourly report job for one ``as_of``: compute the three reports and replace the window.

    With ``skip_existing`` (a start-up run) a window that is already stored is
    left as it is. Returns whether the window was written.
    """
    if skip_existing and store.exists(as_of):
        return False
    start, end = report_window(as_of)
    spark = resolved.sparkSession
    # One resolved slice of the window feeds all three reports.
    window_rows = reports.window_rows(resolved, as_of).persist()
    try:
        hourly = reports.hourly_domain_counts(window_rows)
        bots = reports.bot_creation_stats(window_rows, as_of)
        top = reports.top_users(window_rows, as_of).withColumn(
            "user_rank", F.row_number().over(Window.orderBy(*reports.rank_order()))
        )
        hours = spark.createDataFrame([(h,) for h in hours_between(start, end)], "hour_bucket timestamp")
        windows = spark.createDataFrame([(start, end)], "time_start timestamp, time_end timestamp")
        store.replace(hourly, bots, top, hours, windows)
    finally:
        window_rows.unpersist()
    return True


def store_windows(store: ReportStore, rows: DataFrame, starts: DataFrame, hours: int = REPORT_HOURS) -> None:
    """The report job for many windows at once, from a table of resolved rows.

    ``starts`` holds the window starts (``time_start``). The store's hourly
    table gets every hour some window covers. The rows are read for each of the
    three tables, so pass a stored table.
    """
    starts = starts.select("time_start").distinct()
    covered = window_hours(starts, hours)
    owned_hours = covered.select(F.col("event_hour").alias("hour_bucket")).distinct()
    store.replace(*window_reports(rows, starts, hours), owned_hours, covered.select("time_start", "time_end").distinct())


def window_reports(rows: DataFrame, starts: DataFrame, hours: int = REPORT_HOURS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The hourly report of every hour that some window covers, and the bot and top-user reports of the windows."""
    covered = window_hours(starts, hours).select(F.col("event_hour").alias("hour_bucket")).distinct()
    hourly = reports.hourly_domain_counts(rows).join(covered, "hour_bucket", "left_semi")
    return hourly, windowed_bot_stats(rows, starts, hours), windowed_top_users(rows, starts, hours=hours)


def refresh_windows(store: ReportStore, resolved: DataFrame, starts: DataFrame, hours: int = REPORT_HOURS) -> None:
    """``store_windows`` for rows still to be resolved: those of the covered hours are resolved once and stored."""
    covered = window_hours(starts.select("time_start").distinct(), hours).select("event_hour").distinct()
    wanted = resolved.join(covered, "event_hour", "left_semi").select(*resolved.columns)
    with kept_for_run(wanted, "resolved") as rows:
        store_windows(store, rows, starts, hours)


def backfill_reports(store: ReportStore, resolved: DataFrame, first_as_of: str | datetime, last_as_of: str | datetime) -> None:
    """The report job at every hour from ``first_as_of`` to ``last_as_of``, as one job.

    Every window is computed from all stored rows, so the order of the runs
    does not matter and the hourly table is the hourly counts of every hour
    any window covers.
    """
    first_start, _ = report_window(first_as_of)
    last_start, _ = report_window(last_as_of)
    refresh_windows(store, resolved, window_starts(resolved.sparkSession, first_start, last_start))


def executed_runs(
    runs: DataFrame, pages: DataFrame, hours: int = REPORT_HOURS, stored: DataFrame | None = None
) -> DataFrame:
    """The runs of a run log that store something, with their windows.

    Failed runs store nothing. A start-up run skips its window when the window
    is among those ``stored`` before the log began, or when an earlier run
    stored it, that is, when an earlier ok run with the same window saw at
    least one row. Whether a run saw a row depends only on the
    earliest arrival among the window's rows, so that is computed per hour
    (one small aggregate) instead of per run.
    """
    ok = runs.where(F.col("status") == "ok").select(
        "run_id",
        "kind",
        "started_at",
        report_window_start(F.col("as_of"), hours).alias("time_start"),
        report_window_end(F.col("as_of")).alias("time_end"),
    )
    first_arrival = pages.groupBy("event_hour").agg(F.min("ingested_at").alias("first_arrival"))
    run_hours = window_hours(ok.select("time_start").distinct(), hours)
    window_first = run_hours.join(first_arrival, "event_hour").groupBy("time_start", "time_end").agg(
        F.min("first_arrival").alias("first_arrival")
    )
    seen = ok.join(window_first, ["time_start", "time_end"], "left").withColumn(
        "saw_rows", F.coalesce(F.col("first_arrival") <= F.col("started_at"), F.lit(False))
    )
    earlier = Window.partitionBy("time_start", "time_end").orderBy("started_at", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stored_before = F.coalesce(F.max(F.col("saw_rows").cast("int")).over(earlier), F.lit(0)) == 1
    if stored is not None:
        seen = seen.join(stored.select("time_start", "time_end", F.lit(True).alias("held")), ["time_start", "time_end"], "left")
        stored_before = stored_before | F.coalesce("held", F.lit(False))
    return seen.withColumn("stored_before", stored_before).where(
        (F.col("kind") != "startup") | ~F.col("stored_before")
    ).select("run_id", "kind", "started_at", "time_start", "time_end")


def replay_runs(store: ReportStore, pages: DataFrame, runs: DataFrame, hours: int = REPORT_HOURS, k: int = reports.TOP_K) -> None:
    """The stored state after the run log's runs, each run seeing the rows that had arrived by its start.

    Runs write in start order and replace what they cover, so each hour ends
    with the counts of the last executed run covering it, and each window with
    the reports of the last executed run for it; the start of that run is the
    hour's or window's *cutoff*. Those cutoffs come from the small run log.

    Hours: rows are cut at their hour's cutoff, resolved and counted.

    Windows: an hour lies in at most ``hours`` windows, so it has at most that
    many window cutoffs. Each row gets the index of the first of its hour's
    cutoffs that it arrived by, and one pass over each store key (a running
    maximum in arrival-index order) gives the key's winning row from each
    index on: a *segment*. Segments are counted per hour, and each window sums
    the segments visible at its own cutoff. Only those counts fan out to the
    windows; raw rows are read once, and titles are fetched only for the
    winners.
    """
    # The executed runs are kept in a table, since what they are depends on the store before its first write.
    with kept_for_run(executed_runs(runs, pages, hours, store.stored_windows()), "executed-runs") as executed:
        covered = window_hours(executed.select("time_start", "started_at"), hours)
        last_per_hour = covered.groupBy("event_hour").agg(F.max("started_at").alias("cutoff"))
        last_per_window = executed.groupBy("time_start", "time_end").agg(F.max("started_at").alias("cutoff"))
        window_cuts = _window_cut_index(last_per_window, hours)

        hour_rows = pages.join(last_per_hour, "event_hour").where(F.col("ingested_at") <= F.col("cutoff"))
        hourly = reports.hourly_domain_counts(latest_by_key(hour_rows.drop("cutoff"), columns=["domain"]))
        with kept_for_run(window_segments(pages, last_per_window, hours), "segments") as segments:
            bots = _windowed_sum(
                segments.where(F.col("is_bot") & F.col("domain").isNotNull()), window_cuts, ["domain"]
            ).withColumnRenamed("n", "created_by_bots")
            store.replace(
                hourly,
                bots,
                _segment_top_users(segments, window_cuts, k),
                last_per_hour.select(F.col("event_hour").alias("hour_bucket")),
                last_per_window.select("time_start", "time_end"),
            )


def _visible(segments: DataFrame, window_cuts: DataFrame, on: list) -> DataFrame:
    cond = (F.col("from_index") <= F.col("cut_index")) & (F.col("cut_index") < F.col("to_index"))
    return segments.join(window_cuts, on).where(cond)


def _windowed_sum(segments: DataFrame, window_cuts: DataFrame, group: list[str]) -> DataFrame:
    """Segments counted per hour and index range first, then summed per window: ``(time_start, time_end, *group, n)``."""
    parts = segments.groupBy("event_hour", "from_index", "to_index", *group).agg(F.count(F.lit(1)).alias("parts"))
    return (
        _visible(parts, window_cuts, ["event_hour"])
        .groupBy("time_start", "time_end", *group)
        .agg(F.sum("parts").alias("n"))
    )


def _segment_top_users(segments: DataFrame, window_cuts: DataFrame, k: int) -> DataFrame:
    """Top ``k`` creators per window from segments; titles only for the winners' segments."""
    counts = _windowed_sum(segments, window_cuts, ["user_id", "user_name"]).withColumnRenamed("n", "page_count")
    w = Window.partitionBy("time_start", "time_end").orderBy(*reports.rank_order())
    ranked = counts.withColumn("user_rank", F.row_number().over(w)).where(F.col("user_rank") <= k)
    # Read twice below; as a stored table they are ranked once, and broadcast unless they are many.
    winners = kept_until_exit(ranked, "window-winners")
    # At most k winners per window, each over the window's hours.
    winner_cuts = winners.select("time_start", "time_end", "user_id", "user_name").join(window_cuts, ["time_start", "time_end"])
    titled = (
        segments.where(F.col("title").isNotNull())
        .alias("s")
        .join(winner_cuts.alias("g"), reports.same_group("s", "g", ("event_hour",)))
        .where((F.col("s.from_index") <= F.col("g.cut_index")) & (F.col("g.cut_index") < F.col("s.to_index")))
    )
    titles = titled.groupBy(
        F.col("g.time_start").alias("time_start"),
        F.col("g.time_end").alias("time_end"),
        F.col("g.user_id").alias("user_id"),
        F.col("g.user_name").alias("user_name"),
    ).agg(F.collect_list(F.struct(F.col("s.created_at"), F.col("s.page_id"), F.col("s.title"))).alias("entries"))
    out = winners.alias("w").join(titles.alias("t"), reports.same_group("w", "t", ("time_start", "time_end")), "left")
    return out.select(
        F.col("w.time_start").alias("time_start"),
        F.col("w.time_end").alias("time_end"),
        F.col("w.user_rank").cast("int").alias("user_rank"),
        F.col("w.user_id").alias("user_id"),
        F.col("w.user_name").alias("user_name"),
        F.col("w.page_count").alias("page_count"),
        F.coalesce(reports.ordered_titles(F.col("t.entries")), F.array().cast("array<string>")).alias("page_titles"),
    )


def _hour_cutoffs(last_per_window: DataFrame, hours: int) -> DataFrame:
    """``(event_hour, cutoffs)``: the sorted distinct cutoffs of the windows covering each hour."""
    return (
        window_hours(last_per_window.select("time_start", "cutoff"), hours)
        .groupBy("event_hour")
        .agg(F.array_sort(F.collect_set("cutoff")).alias("cutoffs"))
    )


def _window_cut_index(last_per_window: DataFrame, hours: int) -> DataFrame:
    """``(time_start, time_end, event_hour, cut_index)``: a window's cutoff as an index into its hour's cutoffs."""
    per_hour = _hour_cutoffs(last_per_window, hours)
    return (
        window_hours(last_per_window.select("time_start", "cutoff"), hours)
        .join(per_hour, "event_hour")
        .select("time_start", "time_end", "event_hour", F.array_position("cutoffs", F.col("cutoff")).alias("cut_index"))
    )


def window_segments(pages: DataFrame, last_per_window: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Per store key, its winning row from each arrival index on, with ``from_index`` and ``to_index``.

    Arrival index ``i`` (1-based) means the row arrived by the ``i``-th cutoff
    of its hour; rows that arrived after every cutoff are never visible.
    """
    cutoffs = _hour_cutoffs(last_per_window, hours)
    indexed = pages.join(cutoffs, "event_hour").select(
        *STORE_KEY_COLUMNS,
        "ingest_batch",
        "event_id",
        "domain",
        "is_bot",
        "user_id",
        "user_name",
        "title",
        F.array_position("cutoffs", F.array_min(F.filter("cutoffs", lambda c: c >= F.col("ingested_at")))).alias("idx"),
        (F.size("cutoffs") + 1).alias("end_index"),
    ).where(F.col("idx") > 0)
    # Same order as key resolution: batch, then event id with null lowest, then content.
    rank = F.struct(
        F.col("ingest_batch"),
        F.col("event_id").isNotNull().alias("has_id"),
        F.col("event_id"),
        F.col("domain"),
        F.col("is_bot"),
        F.col("user_id"),
        F.col("user_name"),
        F.col("title"),
    )
    by_arrival = Window.partitionBy(*STORE_KEY_COLUMNS).orderBy("idx")
    running = indexed.select(
        *STORE_KEY_COLUMNS,
        "idx",
        "end_index",
        F.max(rank).over(by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("w"),
        F.lead("idx").over(by_arrival).alias("next_idx"),
    )
    last_of_index = running.where(F.col("next_idx").isNull() | (F.col("next_idx") != F.col("idx")))
    return last_of_index.select(
        *STORE_KEY_COLUMNS,
        F.col("idx").alias("from_index"),
        F.coalesce("next_idx", "end_index").alias("to_index"),
        F.col("w.domain").alias("domain"),
        F.col("w.is_bot").alias("is_bot"),
        F.col("w.user_id").alias("user_id"),
        F.col("w.user_name").alias("user_name"),
        F.col("w.title").alias("title"),
    )


def late_rows_unreported(resolved: DataFrame, runs: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Resolved rows that arrived after the last ok run covering their hour (or whose hour no ok run covers)."""
    ok = runs.where(F.col("status") == "ok").select(
        "started_at", report_window_start(F.col("as_of"), hours).alias("time_start")
    )
    last = window_hours(ok, hours).groupBy("event_hour").agg(F.max("started_at").alias("last_run_started"))
    rows = resolved.where(F.col("domain").isNotNull()).join(last, "event_hour", "left")
    late = rows.where(F.col("last_run_started").isNull() | (F.col("ingested_at") > F.col("last_run_started")))
    return late.select("event_hour", "created_at", "page_id", "domain", "ingested_at", "last_run_started")


def report_age_at_request(requests: DataFrame, runs: DataFrame, pages: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Per logged bot-stats or top-users request: the stored window it was served, and how old its data was.

    The service reads the window of the request time from the store. What it
    finds is the window as the last executed run for it left it, among runs
    that had finished by the request. That run saw the rows that had arrived by
    its start, so the data's age is the request time minus that start. Requests
    that came before any such run were served an empty window (null run).
    """
    window_endpoints = ["/category-a/bot-creation-stats", "/category-a/top-users"]
    reqs = requests.where(F.col("endpoint").isin(window_endpoints)).select(
        "request_id",
        "endpoint",
        "requested_at",
        report_window_start(F.col("requested_at"), hours).alias("time_start"),
        report_window_end(F.col("requested_at")).alias("time_end"),
    )
    finished = runs.where(F.col("status") == "ok").select("run_id", "finished_at")
    served = executed_runs(runs, pages, hours).join(finished, "run_id")
    # The run log is small (one row per run), so adaptive execution broadcasts it.
    candidates = reqs.join(served, ["time_start", "time_end"]).where(F.col("finished_at") <= F.col("requested_at"))
    latest = Window.partitionBy("request_id").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    picked = (
        candidates.withColumn("_pick", F.row_number().over(latest))
        .where(F.col("_pick") == 1)
        .select("request_id", "run_id", "started_at")
    )
    return reqs.join(picked, "request_id", "left").select(
        "request_id",
        "endpoint",
        "time_start",
        "time_end",
        F.col("run_id").alias("served_run_id"),
        F.col("started_at").alias("served_started_at"),
        (F.unix_micros("requested_at") - F.unix_micros("started_at")).alias("age_micros"),
    )
