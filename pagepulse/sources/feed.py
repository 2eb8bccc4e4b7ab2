"""The landed server-sent-event feed.

The feed is text: each event is an ``event: message`` line, an ``id:`` line,
a ``data: <json>`` line and an empty line; connections start with ``:ok``.
Only ``data: `` lines carry payloads. Every line is judged alone, so the same
functions serve a batch over landed lines and a stream of arriving lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.events import is_json_text, payload_event_id
from pagepulse.sources.messages import parse_documents

DATA_PREFIX = "data: "
ID_PREFIX = "id: "
#: Lines of one connection that are numbered into events together.
STRETCH_LINES = 100_000


def decode_feed(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The ``keep`` columns and ``payload`` of each ``data: `` line whose remainder is one JSON text.

    The prefix test runs in the JVM and drops most lines; only candidate
    payloads reach the JSON check.
    """
    candidates = lines.where(F.col(line_col).startswith(DATA_PREFIX)).select(
        *keep, F.expr(f"substring({line_col}, {len(DATA_PREFIX) + 1})").alias("payload")
    )
    return candidates.where(is_json_text(F.col("payload")))


def payload_messages(payloads: DataFrame) -> DataFrame:
    """One unkeyed message per payload: ``(line_id, msg_key, msg_value)``, value the UTF-8 JSON bytes."""
    return payloads.select(
        "line_id",
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(F.col("payload"), "UTF-8").alias("msg_value"),
    )


def distinct_event_messages(lines: DataFrame, expiry: str) -> DataFrame:
    """One message per event of a stream of feed lines: ``(event_id, msg_key, msg_value)``.

    Copies of an event have the same id. Those received within ``expiry`` of the
    first one are left out, and then the event is forgotten, so the state holds two such spans
    at most. Events without an id are all kept. Lines have to arrive in order, give or take ``expiry``; older ones are dropped.
    """
    events = decode_feed(lines, keep=("line_id", "received_at")).withColumn("event_id", payload_event_id(F.col("payload")))
    known = F.struct("event_id", F.when(F.col("event_id").isNull(), F.col("line_id")).alias("line_id"))
    once = events.withColumn("known", known).withWatermark("received_at", expiry).dropDuplicatesWithinWatermark(["known"])
    return once.select(
        "event_id", F.lit(None).cast("binary").alias("msg_key"), F.encode(F.col("payload"), "UTF-8").alias("msg_value")
    )


def feed_to_page_rows(lines: DataFrame) -> DataFrame:
    """Page-creation rows straight from feed lines; rows missing user, page id or time are dropped."""
    rows = parse_documents(decode_feed(lines), F.col("payload"), ("line_id",))
    return rows.where(F.col("user_id").isNotNull() & F.col("page_id").isNotNull() & F.col("created_at").isNotNull())


def event_blocks(lines: DataFrame) -> DataFrame:
    """Feed lines with ``block``: lines of a connection up to the next empty line share a number.

    The number is the count of empty lines before. They are counted within
    stretches of a connection's lines and the stretches' totals added up, so a
    connection that holds most of the feed is numbered by many tasks.
    """
    ends = F.when(F.col("line") == "", 1).otherwise(0)
    lines = lines.withColumn("stretch", F.floor(F.col("line_id") / STRETCH_LINES)).withColumn("ends", ends)
    earlier = Window.partitionBy("connection_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("connection_id", "stretch").agg(F.sum("ends").alias("total")).select(
        "connection_id", "stretch", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("connection_id", "stretch").orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = lines.withColumn("within", F.sum("ends").over(within)).join(before, ["connection_id", "stretch"])
    return numbered.where("line <> ''").withColumn("block", F.col("before") + F.col("within")).drop(
        "stretch", "ends", "within", "before"
    )


def feed_lost_events(lines: DataFrame) -> DataFrame:
    """Events whose data never arrived whole: ``(event_position, attempts, first_line_id, last_received_at)``.

    An event is known by its feed position, the text of its ``id:`` line, and
    may be sent again on the same or another connection.
    """
    position = F.when(F.col("line").startswith(ID_PREFIX), F.expr(f"substring(line, {len(ID_PREFIX) + 1})"))
    columns = ["connection_id", "line_id", "received_at", position.alias("position"), F.when(F.col("line") == "", "").otherwise("-").alias("line")]
    # Only lines with data need the JSON check.
    is_data = F.col("line").startswith(DATA_PREFIX)
    payload = F.expr(f"substring(line, {len(DATA_PREFIX) + 1})")
    judged = lines.where(is_data).select(*columns, is_json_text(payload).alias("whole")).unionByName(
        lines.where(~is_data).select(*columns, F.lit(False).alias("whole"))
    )
    blocks = event_blocks(judged).groupBy("connection_id", "block").agg(
        F.max_by("position", F.when(F.col("position").isNotNull(), F.col("line_id"))).alias("event_position"),
        F.max(F.coalesce("whole", F.lit(False))).alias("whole"),
        F.min("line_id").alias("first_line_id"),
        F.max("received_at").alias("last_received_at"),
    )
    events = blocks.where(F.col("event_position").isNotNull()).groupBy("event_position").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_received_at").alias("last_received_at"),
        F.max("whole").alias("whole"),
    )
    return events.where(~F.col("whole")).drop("whole")
