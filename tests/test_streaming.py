"""Streaming jobs equal their batch counterparts once every record has arrived."""

from __future__ import annotations

from pagepulse.plans import ingest
from tests.reference import multiset


class FailingOnce(Exception):
    pass


def test_streamed_relay_equals_batch_relay(spark, sf001, scratch):
    from pagepulse.streaming import feed as feed_stream

    lines = feed_stream.read_feed_lines(spark, sf001, options={"pathGlobFilter": "feed_lines.parquet"})
    feed_stream.start_feed_relay(
        lines, f"{scratch}/checkpoint", fmt="parquet", path=f"{scratch}/messages", available_now=True
    ).awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/messages").select("line_id", "msg_value")
    batch = ingest.feed_relay(spark, sf001, sink_path=f"{scratch}/batch")
    assert multiset(streamed.columns, [tuple(r) for r in streamed.collect()]) == multiset(batch.columns, [tuple(r) for r in batch.collect()])
