"""Events that the feed repeats are sent once, across micro-batches and restarts."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pagepulse.sources.storage import read_stored
from pagepulse.streaming.feed import FEED_SCHEMA, read_feed_lines, start_feed_relay

#: Made-up feed payloads with the id that each one has.
PAYLOADS = {
    '{"meta": {"id": "a"}}': "a", '{"meta": {"id": 5}}': None, '{"meta": {"id": "5"}}': "5", '{"meta": {"id": {"x": 1}}}': None,
    '{"meta": 3}': None, '[{"meta": {"id": "in a list"}}]': None, '"text"': None, ' {"meta": {"id": "\\u00e9 "}, "n": NaN}': "é ",
    '{"meta": {"id": "old"}, "meta": {"id": "new"}}': "new", '{"meta": {"id": null}}': None, '{"meta": {"id": ""}}': "",
}


def test_copies_are_sent_once_and_restarts_repeat_nothing(spark, scratch):
    data = lambda event, n=0: "data: " + json.dumps({"meta": {"id": event}, "n": n})
    at = lambda hours: datetime(2026, 3, 2) + timedelta(hours=hours)
    batches = [
        [(0, data("a")), (0, data("a", 1)), (1, data("b")[:-1]), (1, data(None)), (1, ":ok")],
        [(2, data("b")), (2, data(None)), (23, data("a", 2)), (23, data("A"))],
        [(26, data("b", 3)), (60, data("c"))],
        [(61, data("c")), (61, data("d"))],
    ]
    number = 0
    for i, lines in enumerate(batches):
        rows = [(number + k, 1, at(hours), line) for k, (hours, line) in enumerate(lines)]
        number += len(rows)
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        if i != 1:  # the second stop finds two batches
            source = read_feed_lines(spark, f"{scratch}/lines", options={"maxFilesPerTrigger": "1"})
            relay = start_feed_relay(source, f"{scratch}/checkpoint", "parquet", path=f"{scratch}/sent", available_now=True, forget_after="24 hours")
            relay.awaitTermination()
    sent = read_stored(spark, f"{scratch}/sent", "event_id STRING, msg_value BINARY").collect()
    assert sorted(str(r.event_id) for r in sent) == ["A", "None", "None", "a", "b", "c", "d"]
    assert all(json.loads(r.msg_value)["meta"]["id"] == r.event_id for r in sent)
