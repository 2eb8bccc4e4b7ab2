"""How busy sites are: unusual hours, and the people active in sliding windows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import REPORT_HOURS, in_half_open, utc_instant
from pagepulse.operators.reports import hourly_domain_counts

#: An hour is unusual beyond this many times the usual spread.
UNUSUAL_SPREADS = 5
#: Six hours, a day and a week.
ACTIVITY_WINDOWS = (REPORT_HOURS, 24, 168)


def _hour_number(time: str | datetime) -> int:
    return int(utc_instant(time).timestamp() // 3600)


def _hour_time(hour: Column) -> Column:
    return F.timestamp_seconds(hour * 3600)


def _median(values: Column) -> Column:
    """The middle value; of an even number of them the lower middle one."""
    return F.get(F.array_sort(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def unusual_hours(resolved: DataFrame, first_day: str | datetime, days: int, spreads: int = UNUSUAL_SPREADS) -> DataFrame:
    """Hours with far more or fewer page creations than the same hour of the other days.

    Columns ``domain, event_hour, page_count, usual_count, spread``: the usual
    count is the median of the other days, the spread the median of their
    distances from it, which counts as 1 at least. Hours without rows count 0.
    """
    first = _hour_number(first_day)
    number = F.floor(F.unix_seconds("hour_bucket") / 3600) - first
    counts = hourly_domain_counts(resolved).select("domain", number.alias("hour"), "page_count").where((F.col("hour") >= 0) & (F.col("hour") < days * 24))
    # A site's same hours are at most one row a day, and sites are never empty at all hours of their rows.
    by_day = counts.groupBy("domain", (F.col("hour") % 24).alias("hour_of_day")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.floor(F.col("hour") / 24).cast("int"), "page_count"))).alias("found")
    )
    series = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: F.coalesce(F.try_element_at("found", day), F.lit(0)))
    each = by_day.select("domain", "hour_of_day", series.alias("series")).select("*", F.posexplode("series").alias("day", "page_count"))
    others = F.filter("series", lambda _, i: i != F.col("day"))
    usual = each.withColumn("others", others).withColumn("usual_count", _median(F.col("others")))
    spread = _median(F.transform("others", lambda n: F.abs(n - F.col("usual_count"))))
    judged = usual.withColumn("spread", spread)
    unusual = F.abs(F.col("page_count") - F.col("usual_count")) > spreads * F.greatest("spread", F.lit(1))
    hour = _hour_time(F.col("day") * 24 + F.col("hour_of_day") + first)
    return judged.where(unusual).select("domain", hour.alias("event_hour"), "page_count", "usual_count", "spread")


def site_active_creators(
    resolved: DataFrame, first: str | datetime, end: str | datetime, windows: tuple[int, ...] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Distinct creators per site in windows that slide by one hour: ``(window_hours, time_start, time_end, domain, creators)``.

    Windows lie between ``first`` and ``end``. A person counts in the windows
    that start after their previous active hour and up to this one, and reach
    it. So each active hour adds one to a stretch of starts that no other hour
    of the person adds to, and sums of the stretches' ends give exact counts
    without comparing people window by window.
    """
    low, high = _hour_number(first), _hour_number(end)
    rows = resolved.where(F.col("domain").isNotNull() & in_half_open(F.col("event_hour"), first, end))
    active = rows.select("domain", "user_id", F.floor(F.unix_seconds("event_hour") / 3600).alias("hour")).distinct()
    earlier = F.lag("hour").over(Window.partitionBy("domain", "user_id").orderBy("hour"))
    active = active.withColumn("after", F.coalesce(earlier + 1, F.lit(low)))
    spans = active.select("domain", "hour", "after", F.explode(F.array(*map(F.lit, windows))).alias("window_hours"))
    start = F.greatest("after", F.col("hour") - F.col("window_hours") + 1)
    beyond = F.least(F.col("hour") + 1, high - F.col("window_hours") + 1)
    spans = spans.select("domain", "window_hours", start.alias("start"), beyond.alias("beyond")).where("start < beyond")
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("beyond").alias("at"), F.lit(-1).alias("step"))))
    steps = spans.select("domain", "window_hours", ends.alias("end")).groupBy("domain", "window_hours", "end.at").agg(F.sum("end.step").alias("step"))
    # At most one row per site and hour from here on.
    in_order = Window.partitionBy("domain", "window_hours").orderBy("at")
    level = steps.withColumn("creators", F.sum("step").over(in_order)).withColumn("next", F.lead("at").over(in_order))
    starts = level.where("creators > 0").select("domain", "window_hours", "creators", F.explode(F.sequence("at", F.col("next") - 1)).alias("hour"))
    return starts.select(
        F.col("window_hours").cast("int").alias("window_hours"),
        _hour_time(F.col("hour")).alias("time_start"),
        _hour_time(F.col("hour") + F.col("window_hours")).alias("time_end"),
        "domain",
        "creators",
    )
