"""Creator activity and late arrivals on small hand-written tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pagepulse.operators.arrival import hour_completeness
from pagepulse.operators.creators import creator_bursts, creator_retention, site_creator_overlap
from pagepulse.sources import feed

NINE = datetime(2026, 3, 2, 9)


def at(seconds: float) -> datetime:
    return NINE + timedelta(seconds=seconds)


def test_exactly_an_hour_continues_a_burst(spark):
    times = {1: [3599, 7199, 7199, 10799.000001], 2: [0]}
    rows = [(user, at(s)) for user, seconds in times.items() for s in seconds]
    out = creator_bursts(spark.createDataFrame(rows, "user_id bigint, created_at timestamp"))
    assert sorted(map(tuple, out.collect())) == [
        (1, at(3599), at(7199), 3),
        (1, at(10799.000001), at(10799.000001), 1),
        (2, at(0), at(0), 1),
    ]


def test_retention_counts_people_once_a_day_and_leaves_bots_out(spark):
    day = 86400
    rows = [
        (1, at(0), None), (1, at(5), False), (1, at(2 * day), False),
        (2, at(0), False),
        (3, at(0), False), (3, at(day), True),
        (0, at(0), False),
        (4, at(day), False),
    ]
    out = creator_retention(spark.createDataFrame(rows, "user_id bigint, created_at timestamp, is_bot boolean"))
    assert sorted(map(tuple, out.collect())) == [
        (date(2026, 3, 2), 0, 2, 2), (date(2026, 3, 2), 2, 1, 2), (date(2026, 3, 3), 0, 1, 1)
    ]


def test_overlap_of_sites(spark):
    rows = [
        ("ann", "b", None), ("ann", "a", False), ("ann", "a", False), ("bob", "a", False), ("cy", "b", False), ("cy", "c", False),
        ("bot", "a", False), ("bot", "b", False), ("bot", None, True), ("", "a", False), ("", "c", False), (None, "c", False),
    ]
    out = site_creator_overlap(spark.createDataFrame(rows, "user_name string, domain string, is_bot boolean"))
    assert sorted(map(tuple, out.collect())) == [("a", "b", 1, 3, 1 / 3), ("b", "c", 1, 2, 0.5)]


def test_a_replay_does_not_make_a_page_late(spark):
    hour = 3600
    rows = [(NINE, at(10), 1, at(2 * hour)), (NINE, at(10), 1, at(9 * hour)), (NINE, at(20), 2, at(5 * hour + 1)), (NINE, at(30), 3, at(99 * hour))]
    log = spark.createDataFrame(rows, "event_hour timestamp, created_at timestamp, page_id bigint, ingested_at timestamp")
    out = sorted(hour_completeness(log).collect())
    assert [(r.run_delay, r.arrived_count, r.final_count) for r in out] == [(2, 1, 3), (3, 1, 3), (4, 1, 3), (5, 1, 3), (6, 2, 3), (7, 2, 3)]
    assert out[-1].arrived_share == 2 / 3


def test_events_cut_off_on_every_connection_are_lost(spark, monkeypatch):
    # Made-up feed text; events span the stretches in which lines are numbered.
    monkeypatch.setattr(feed, "STRETCH_LINES", 2)
    first = [":ok", "", "id: 1", 'data: {"a": 1}', "", "id: 2", 'data: {"a"', "", "", "id: 3", "data: {", "", "data: {"]
    second = ["id: 2", 'data: {"a": 2}', "", "id: 0", "id: 3", 'data:{"a": 3}', "", "id: 4"]
    rows = [(n, c, at(n), line) for c, lines in ((1, first), (2, second)) for n, line in enumerate(lines, 100 * c)]
    lines = spark.createDataFrame(rows, "line_id bigint, connection_id bigint, received_at timestamp, line string")
    assert sorted(map(tuple, feed.feed_lost_events(lines).collect())) == [("3", 2, 109, at(205)), ("4", 1, 207, at(207))]
