"""How late page creations arrive, seen from the hourly report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import LAG_HOURS, REPORT_HOURS
from pagepulse.operators.rolling import window_hours
from pagepulse.schemas import STORE_KEY

PERCENTILES = (50, 95, 99)


def hour_completeness(log: DataFrame, hours: int = REPORT_HOURS, lag_hours: int = LAG_HOURS) -> DataFrame:
    """Per hour and report run that counts it, the share of the hour's page creations that had arrived.

    Columns ``event_hour, run_delay, arrived_count, final_count,
    arrived_share``. Takes the append log: a page creation arrives with the
    first of its rows, so replays do not make it late. ``run_delay`` is the
    number of hours from the start of the hour to the run.
    """
    arrivals = log.groupBy(*STORE_KEY).agg(F.min("ingested_at").alias("arrived_at"))
    delays = range(lag_hours + 1, lag_hours + hours + 1)

    def arrived(delay: int):
        return F.count_if(F.col("arrived_at") <= F.col("event_hour") + F.expr(f"INTERVAL {delay} HOURS"))

    counts = arrivals.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("final_count"),
        F.array(*[F.struct(F.lit(d).alias("run_delay"), arrived(d).alias("arrived_count")) for d in delays]).alias("runs"),
    )
    return counts.select("event_hour", "final_count", F.inline("runs")).select(
        "event_hour",
        "run_delay",
        "arrived_count",
        "final_count",
        (F.col("arrived_count") / F.col("final_count")).alias("arrived_share"),
    )


def arrival_delays(log: DataFrame, starts: DataFrame, hours: int = REPORT_HOURS, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """Exact percentiles of arrival delays per window and site, in milliseconds.

    Columns ``time_start, time_end, domain, event_count`` and one such as
    ``p50_ms`` for each percentile. Takes the append log: an event arrives with
    the first of its rows. Delays are counted per hour, site and millisecond, and
    windows add up those counts, so events themselves are read and sorted once at most.
    """
    events = log.where(F.col("domain").isNotNull()).groupBy(*STORE_KEY, "domain").agg(F.min("ingested_at").alias("arrived_at"))
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("created_at")) / 1000)
    per_hour = events.groupBy("event_hour", "domain", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    window = ["time_start", "time_end", "domain"]
    delays = per_hour.join(window_hours(starts, hours), "event_hour").groupBy(*window, "delay").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy(*window).orderBy("delay")
    whole = Window.partitionBy(*window)
    ranked = delays.withColumn("upto", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(whole))
    reached = lambda p: F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("delay"))).alias(f"p{p}_ms")
    return ranked.groupBy(*window).agg(F.max("total").alias("event_count"), *map(reached, percentiles))
