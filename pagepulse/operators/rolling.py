"""Reports for many windows at once: six-hour windows that slide by one hour.

The hourly job leaves behind one bot report and one top-user report per hour;
these functions compute that whole series (or any set of windows, such as the
windows that logged requests asked for) in one job instead of one job per
window.

Rows are first counted per hour, so the fan-out to the six windows that
contain an hour happens on per-hour counts, not on rows. The window starts
are a small table (one row per window); the join to it is left to adaptive
execution, which broadcasts it when it measures small. For top users the hours of
a creator are added up where they lie, and only totals that can be among a
window's first ``k`` are ranked. Titles are collected only for the winners.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import REPORT_HOURS, utc_instant
from pagepulse.operators.reports import TOP_K, bot_counts, ordered_titles, rank_order, same_group
from pagepulse.sources.storage import kept_until_exit


def window_starts(spark: SparkSession, first: str | datetime, last: str | datetime) -> DataFrame:
    """One row per whole hour ``first, first+1h, ..., last`` as ``time_start``."""
    lo, hi = utc_instant(first), utc_instant(last)
    n = int((hi - lo).total_seconds() // 3600) + 1
    return spark.range(max(n, 0)).select(
        (F.lit(lo) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("time_start")
    )


def window_hours(starts: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Each row of ``starts`` once per hour of its window, as ``event_hour``, with ``time_end`` added.

    Other columns of ``starts`` are kept.
    """
    extra = [c for c in starts.columns if c not in ("time_start", "time_end")]
    return starts.select(
        "time_start",
        (F.col("time_start") + F.make_dt_interval(hours=F.lit(hours))).alias("time_end"),
        *extra,
        F.explode(
            F.sequence(
                F.col("time_start"),
                F.col("time_start") + F.make_dt_interval(hours=F.lit(hours - 1)),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("event_hour"),
    )


def windowed_bot_stats(resolved: DataFrame, starts: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Bot-created pages per window and site: ``(time_start, time_end, domain, created_by_bots)``."""
    per_hour = bot_counts(resolved, ["event_hour"])
    joined = per_hour.join(window_hours(starts.distinct(), hours), "event_hour")
    return joined.groupBy("time_start", "time_end", "domain").agg(
        F.sum("created_by_bots").alias("created_by_bots")
    )


def window_totals(counts: DataFrame, group: list[str], hours: int = REPORT_HOURS) -> DataFrame:
    """Hourly counts ``n`` per ``group`` added up for every window that holds any: ``(*group, time_start, page_count)``.

    The counts are shuffled once by ``group``, not once per window.
    """
    by_hour = Window.partitionBy(*group).orderBy("second")
    totals, windows = {}, []
    for back in range(hours):
        totals[f"total_{back}"] = F.sum("n").over(by_hour.rangeBetween(-3600 * back, 3600 * (hours - 1 - back)))
        start = F.col("second") - 3600 * back
        # The first hour that a group has in a window speaks for the window.
        first = F.col("before").isNull() | (F.col("before") < start)
        entry = F.struct(F.timestamp_seconds(start).alias("time_start"), F.col(f"total_{back}").alias("page_count"))
        windows.append(F.when(first, entry))
    seconds = counts.select(*group, "n", F.unix_seconds("event_hour").alias("second"))
    summed = seconds.withColumns({"before": F.lag("second").over(by_hour), **totals})
    return summed.select(*group, F.inline(F.array_compact(F.array(*windows))))


def leading_totals(counts: DataFrame, group: list[str], starts: DataFrame, k: int, hours: int = REPORT_HOURS) -> DataFrame:
    """The window totals that can be among a window's ``k`` greatest: ``(time_start, time_end, *group, page_count)``.

    A window's k-th total is at least the k-th count of each of its hours, which
    follows from how many groups have each count.
    """
    downward = Window.partitionBy("event_hour").orderBy(F.desc("n"))
    sizes = counts.groupBy("event_hour", "n").agg(F.count(F.lit(1)).alias("groups"))
    reached = sizes.withColumn("place", F.sum("groups").over(downward)).where(F.col("place") >= k)
    kth = reached.groupBy("event_hour").agg(F.max("n").alias("n"))
    least = window_hours(starts, hours).join(kth, "event_hour", "left").groupBy("time_start", "time_end").agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("least")
    )
    # One row per window, so it is broadcast.
    totals = window_totals(counts, group, hours).join(F.broadcast(least), "time_start")
    return totals.where(F.col("page_count") >= F.col("least")).select("time_start", "time_end", *group, "page_count")


def windowed_top_users(
    resolved: DataFrame, starts: DataFrame, k: int = TOP_K, hours: int = REPORT_HOURS
) -> DataFrame:
    """The top ``k`` creators of each window, with rank and titles.

    Columns ``time_start, time_end, user_rank, user_id, user_name, page_count,
    page_titles``. Windows without rows give no rows. The winners are kept as a
    small table first; with its size known, it is broadcast to the rows unless it is large.
    """
    per_hour = resolved.groupBy("event_hour", "user_id", "user_name").agg(F.count(F.lit(1)).alias("n"))
    totals = leading_totals(per_hour, ["user_id", "user_name"], starts.distinct(), k, hours)
    w = Window.partitionBy("time_start", "time_end").orderBy(*rank_order())
    ranked = totals.withColumn("user_rank", F.row_number().over(w).cast("int")).where(F.col("user_rank") <= k)
    winners = kept_until_exit(ranked, "window-winners")
    # Every winner has a row in its window, with or without a title.
    rows = resolved.select("event_hour", "user_id", "user_name", "created_at", "page_id", "title").alias("r").join(
        window_hours(winners, hours).alias("g"), same_group("r", "g", ("event_hour",))
    )
    entry = F.when(F.col("r.title").isNotNull(), F.struct("r.created_at", "r.page_id", "r.title"))
    report = [F.col(f"g.{c}").alias(c) for c in ("time_start", "time_end", "user_rank", "user_id", "user_name", "page_count")]
    return rows.groupBy(*report).agg(ordered_titles(F.collect_list(entry)).alias("page_titles"))


def rolling_bot_stats(resolved: DataFrame, first_start: str | datetime, last_start: str | datetime) -> DataFrame:
    """The bot report of every window starting on the hour from ``first_start`` to ``last_start``."""
    return windowed_bot_stats(resolved, window_starts(resolved.sparkSession, first_start, last_start))


def rolling_top_users(
    resolved: DataFrame, first_start: str | datetime, last_start: str | datetime, k: int = TOP_K
) -> DataFrame:
    """The top-``k`` report of every window starting on the hour from ``first_start`` to ``last_start``."""
    return windowed_top_users(resolved, window_starts(resolved.sparkSession, first_start, last_start), k)
