"""Batch jobs over the landed feed and the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.plans.common import table
from pagepulse.session import work_dir
from pagepulse.sources import feed, messages
from pagepulse.sources.storage import read_stored


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, payload)`` of every data line whose payload is one JSON text."""
    return feed.decode_feed(table(spark, folder, "feed_lines"))


def feed_relay(spark: SparkSession, folder: str, sink_path: str | None = None) -> DataFrame:
    """Relay every valid payload as one unkeyed message to a folder sink; returns the sent messages."""
    out = sink_path or work_dir(spark, "relay")
    payloads = feed.decode_feed(table(spark, folder, "feed_lines"))
    messages.publish_messages(feed.payload_messages(payloads), fmt="parquet", path=out)
    return spark.read.parquet(out).select("line_id", "msg_value")


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flat page-creation rows of the topic's messages that have a user id."""
    return messages.parse_events(table(spark, folder, "topic_messages"))


def ingest_rejects(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine the messages the ingest cannot store; returns the quarantine read back."""
    out = quarantine_path or work_dir(spark, "quarantine")
    messages.ingest_rejects(table(spark, folder, "topic_messages")).write.mode("append").parquet(out)
    return spark.read.parquet(out).select("topic_partition", "msg_offset", "reason", "msg_value")


def ingest_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the ingest does not store, per first reason."""
    return messages.reject_counts(messages.ingest_rejects(table(spark, folder, "topic_messages")))


def feed_to_page_rows(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Backfill page-creation rows from a landed feed archive into a date-partitioned table."""
    out = table_path or work_dir(spark, "feed-rows")
    rows = feed.feed_to_page_rows(table(spark, folder, "feed_lines"))
    rows.withColumn("event_date", F.to_date("created_at")).write.mode("append").partitionBy("event_date").parquet(out)
    return read_stored(spark, out, T.StructType([*rows.schema.fields, T.StructField("event_date", T.DateType())])).drop("event_date")


def feed_lost_events(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events that never arrived whole on any connection, to be fetched again from their position."""
    return feed.feed_lost_events(table(spark, folder, "feed_lines"))
