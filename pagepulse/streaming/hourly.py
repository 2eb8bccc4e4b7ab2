"""Page creations per site in one-hour event-time windows, counted while messages stream in.

An event is identified by ``(created_at, page_id, domain)``: a message sent
twice counts once. Events count however late they arrive, so nothing may be
forgotten. Identities are kept in a table by hour. Each micro-batch opens only
the hours it touches, adds its events, and replaces those hours and their
counts. Adding the same events again changes nothing, so a batch can be
retried, and no streaming state grows with the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators.reports import hourly_domain_counts
from pagepulse.plans.report_store import HOURLY, ReportStore
from pagepulse.session import use_utc
from pagepulse.sources.messages import parse_messages
from pagepulse.sources.storage import kept_for_run, path_exists

EVENT_IDENTITY = ("created_at", "page_id", "domain")
EVENTS_SCHEMA = "created_at TIMESTAMP, page_id BIGINT, domain STRING, hour BIGINT"


def counted_events(messages: DataFrame) -> DataFrame:
    """The distinct identities of storable events with a site, and their ``hour`` (whole hours since 1970)."""
    rows = parse_messages(messages, keep=()).where(
        F.col("user_id").isNotNull()
        & F.col("page_id").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("domain").isNotNull()
    )
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    return rows.select(*EVENT_IDENTITY).distinct().withColumn("hour", hour)


@dataclass
class HourlyCounts:
    """The table of counts under ``path``, with the identities of the events in it."""

    path: str

    def _events(self, spark: SparkSession, hours: list[int]) -> DataFrame:
        """The stored identities of some hours; the folders of others are not even listed."""
        folders = [x for x in (f"{self.path}/events/hour={hour}" for hour in hours) if path_exists(spark, x)]
        if not folders:
            return spark.createDataFrame([], EVENTS_SCHEMA)
        return spark.read.schema(EVENTS_SCHEMA).option("basePath", f"{self.path}/events").parquet(*folders)

    def _counts(self, spark: SparkSession) -> ReportStore:
        return ReportStore(spark, f"{self.path}/counts")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = use_utc(batch.sparkSession)
        with kept_for_run(counted_events(batch), "new-events") as new:
            # At most the hours of history.
            hours = [r.hour for r in new.select("hour").distinct().collect()]
            if not hours:
                return
            with kept_for_run(self._events(spark, hours).unionByName(new).distinct(), "counted-events") as events:
                writer = events.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                writer.partitionBy("hour").parquet(f"{self.path}/events")
                counted = events.select(F.timestamp_seconds(F.col("hour") * 3600).alias("event_hour"), "domain")
                counts = hourly_domain_counts(counted)
                self._counts(spark).replace_table(HOURLY, counts, counts.select("hour_bucket"))

    def read(self, spark: SparkSession) -> DataFrame:
        """``(window_start, window_end, domain, page_count)`` of every window and site with an event."""
        end = F.expr("hour_bucket + INTERVAL 1 HOUR").alias("window_end")
        return self._counts(spark).read(HOURLY).select(F.col("hour_bucket").alias("window_start"), end, "domain", "page_count")


def start_hourly_counts(
    messages: DataFrame,
    counts: HourlyCounts,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = "10 seconds",
) -> StreamingQuery:
    """Run the streamed counts; ``available_now`` consumes what is there and stops."""
    writer = messages.writeStream.foreachBatch(counts.write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
