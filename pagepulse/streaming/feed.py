"""Feed lines decoded as they arrive.

Each line is judged alone, so micro-batch boundaries never change the result.
The Parquet file sink records each committed micro-batch in its own log, so a
restart from the checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.sources.feed import decode_feed, distinct_event_messages, payload_messages

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("connection_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_feed_lines(spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Landed feed lines as a stream (``line_id, connection_id, received_at, line``)."""
    return spark.readStream.schema(FEED_SCHEMA).format(fmt).options(**(options or {})).load(path)


def start_feed_decode(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False, trigger: str = "10 seconds") -> StreamingQuery:
    """Append ``(line_id, payload)`` of every data line with a JSON payload to a Parquet folder."""
    writer = (
        decode_feed(lines)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_feed_relay(
    lines: DataFrame,
    checkpoint: str,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
    available_now: bool = False,
    trigger: str = "10 seconds",
    forget_after: str | None = None,
) -> StreamingQuery:
    """Relay arriving feed lines to the topic: one unkeyed UTF-8 JSON message per valid payload.

    With ``forget_after``, such as ``24 hours``, events that the feed repeats
    within that time are sent once.

    For Kafka every send waits for all in-sync replicas and is retried up to
    five times; ``options`` names the servers and the topic. Any other format
    is a folder sink at ``path`` that keeps ``line_id``, or ``event_id`` with ``forget_after``, next to the message.
    """
    messages = distinct_event_messages(lines, forget_after) if forget_after else payload_messages(decode_feed(lines))
    if fmt == "kafka":
        opts = {"kafka.acks": "all", "kafka.retries": "5"}
        opts.update(options or {})
        writer = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")).writeStream.format(
            "kafka"
        ).options(**opts)
    else:
        writer = messages.writeStream.format(fmt).options(**(options or {})).option("path", path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
