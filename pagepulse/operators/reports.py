"""The three hourly reports and the hourly counts they are slices of.

All functions take the *resolved* fact table (see ``operators.resolve``).
When that table is a lazy resolution of the append log, the window predicate
on ``event_hour`` (a key column) is pushed below the resolution into the scan.

* ``domain_hourly_stats``: pages per site for each hour of the window.
* ``bot_creation_stats``: bot-created pages per site over the whole window.
* ``top_users``: the 20 ``(user_id, user_name)`` groups with most pages, with
  their titles in creation order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.time import LAG_HOURS, REPORT_HOURS, in_half_open, report_window, ts

TOP_K = 20


def hourly_domain_counts(resolved: DataFrame) -> DataFrame:
    """Pages per site per hour over all history: ``(hour_bucket, domain, page_count)``.

    One partial-plus-final hash aggregate; a hot site is absorbed by the
    map-side partial counts.
    """
    return (
        resolved.where(F.col("domain").isNotNull())
        .groupBy(F.col("event_hour").alias("hour_bucket"), "domain")
        .agg(F.count(F.lit(1)).alias("page_count"))
    )


def window_rows(resolved: DataFrame, as_of: str | datetime, hours: int = REPORT_HOURS, lag_hours: int = LAG_HOURS) -> DataFrame:
    """The rows of the report window of ``as_of``: ``H - lag - hours <= event_hour < H - lag``."""
    start, end = report_window(as_of, hours, lag_hours)
    return resolved.where(in_half_open(F.col("event_hour"), start, end))


def domain_hourly_stats(resolved: DataFrame, as_of: str | datetime, hours: int = REPORT_HOURS, lag_hours: int = LAG_HOURS) -> DataFrame:
    """Pages per site for each hour of the report window; zero counts give no row."""
    return hourly_domain_counts(window_rows(resolved, as_of, hours, lag_hours))


def bot_counts(rows: DataFrame, group: list[str | Column]) -> DataFrame:
    """Bot-created pages per ``group`` and site; a null flag is not a bot."""
    return (
        rows.where(F.col("is_bot") & F.col("domain").isNotNull())
        .groupBy(*group, "domain")
        .agg(F.count(F.lit(1)).alias("created_by_bots"))
    )


def bot_creation_stats(resolved: DataFrame, as_of: str | datetime, hours: int = REPORT_HOURS, lag_hours: int = LAG_HOURS) -> DataFrame:
    """Bot-created pages per site over the report window, with the window bounds."""
    start, end = report_window(as_of, hours, lag_hours)
    counts = bot_counts(window_rows(resolved, as_of, hours, lag_hours), [])
    return counts.select(
        ts(start).alias("time_start"), ts(end).alias("time_end"), "domain", "created_by_bots"
    )


def rank_order() -> list[Column]:
    """Most pages first, then user id, then name (null first)."""
    return [F.col("page_count").desc(), F.col("user_id").asc(), F.col("user_name").asc_nulls_first()]


def ordered_titles(title_entries: Column) -> Column:
    """Titles of collected ``struct(created_at, page_id, title)`` entries, in that order, nulls dropped."""
    return F.filter(F.transform(F.array_sort(title_entries), lambda e: e["title"]), lambda t: t.isNotNull())


def title_entry() -> Column:
    return F.struct("created_at", "page_id", "title")


def same_group(left: str, right: str, extra: tuple[str, ...] = ()) -> Column:
    """Equality of ``(user_id, user_name)`` groups; a null name is a group of its own."""
    cond = (F.col(f"{left}.user_id") == F.col(f"{right}.user_id")) & F.col(f"{left}.user_name").eqNullSafe(
        F.col(f"{right}.user_name")
    )
    for c in extra:
        cond = cond & (F.col(f"{left}.{c}") == F.col(f"{right}.{c}"))
    return cond


def semi_join_groups(rows: DataFrame, groups: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The rows whose ``(user_id, user_name)`` (and ``extra`` columns) appear in ``groups``."""
    return rows.alias("r").join(groups.alias("g"), same_group("r", "g", extra), "left_semi")


def top_users(
    resolved: DataFrame,
    as_of: str | datetime,
    k: int = TOP_K,
    hours: int = REPORT_HOURS,
    lag_hours: int = LAG_HOURS,
) -> DataFrame:
    """The ``k`` users with most page creations in the report window, in rank order.

    Ranking runs on counts alone (a map-side combined aggregate and a global
    top-k). Titles are then collected only for the ``k`` winners: the winners
    are at most ``k`` rows, so they are broadcast to the window rows, and no
    title list is built for a group that does not make the cut.
    """
    start, end = report_window(as_of, hours, lag_hours)
    rows = window_rows(resolved, as_of, hours, lag_hours)
    counts = rows.groupBy("user_id", "user_name").agg(F.count(F.lit(1)).alias("page_count"))
    winners = counts.orderBy(*rank_order()).limit(k)
    titles = (
        semi_join_groups(rows.where(F.col("title").isNotNull()), F.broadcast(winners.select("user_id", "user_name")))
        .groupBy("user_id", "user_name")
        .agg(F.collect_list(title_entry()).alias("entries"))
    )
    joined = winners.alias("w").join(titles.alias("t"), same_group("w", "t"), "left")
    return joined.select(
        ts(start).alias("time_start"),
        ts(end).alias("time_end"),
        F.col("w.user_id").alias("user_id"),
        F.col("w.user_name").alias("user_name"),
        F.col("w.page_count").alias("page_count"),
        F.coalesce(ordered_titles(F.col("t.entries")), F.array().cast("array<string>")).alias("page_titles"),
    ).orderBy(*rank_order())


def bot_share_by_hour(resolved: DataFrame) -> DataFrame:
    """Per hour and site over all history: pages, bot-created pages and the bot share.

    One map-side combined aggregate; ``bot_share`` is ``bot_count / page_count``.
    """
    counts = (
        resolved.where(F.col("domain").isNotNull())
        .groupBy(F.col("event_hour").alias("hour_bucket"), "domain")
        .agg(
            F.count(F.lit(1)).alias("page_count"),
            F.count(F.when(F.col("is_bot"), F.lit(1))).alias("bot_count"),
        )
    )
    return counts.withColumn("bot_share", F.col("bot_count") / F.col("page_count"))
