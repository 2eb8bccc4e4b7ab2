"""Response bodies against JSON written by hand."""

from __future__ import annotations

import json
from datetime import datetime

from pagepulse.operators import responses

AS_OF = "2026-03-09 01:30:00"  # the window is 18:00 to 00:00 of the day before
EIGHT, NINE = datetime(2026, 3, 8, 20), datetime(2026, 3, 8, 21)
START, END = datetime(2026, 3, 8, 18), datetime(2026, 3, 9)
HOURLY = """[{"time_start": "20:00", "time_end": "21:00", "statistics": [{"a.example": 2}, {"b.example": 1}]},
             {"time_start": "21:00", "time_end": "22:00", "statistics": [{"a\\"b": 7}]}]"""
BOTS = """{"time_start": "18:00", "time_end": "00:00", "statistics": [{"domain": "a.example", "created_by_bots": 3}, {"domain": "z", "created_by_bots": 9}]}"""
TOP = """{"time_start": "18:00", "time_end": "00:00", "top_users": [
          {"user_id": "12", "user_name": "Ann", "page_count": 5, "page_titles": ["T", "Ü \\"q\\""]},
          {"user_id": "3", "user_name": null, "page_count": 5, "page_titles": []}]}"""


def tables(spark, rows=True):
    hourly = [(NINE, 'a"b', 7), (EIGHT, "b.example", 1), (EIGHT, "a.example", 2)]
    bots = [(START, END, "z", 9), (START, END, "a.example", 3)]
    top = [(START, END, 12, "Ann", 5, ["T", 'Ü "q"']), (START, END, 3, None, 5, [])]
    make = lambda data, schema: spark.createDataFrame(data if rows else [], schema)
    window = "time_start timestamp, time_end timestamp"
    return (
        make(hourly, "hour_bucket timestamp, domain string, page_count long"),
        make(bots, f"{window}, domain string, created_by_bots long"),
        make(top, f"{window}, user_id long, user_name string, page_count long, page_titles array<string>"),
    )


def bodies(spark, rows=True):
    hourly, bots, top = tables(spark, rows)
    found = responses.category_a_bodies(hourly, responses.nest_bot(bots, AS_OF), responses.nest_top(top, AS_OF))
    return {r[0].rpartition("/")[2]: json.loads(r.body) for r in found.collect()}


def test_report_bodies(spark):
    found = bodies(spark)
    assert found["domain-hourly-stats"] == json.loads(HOURLY)
    assert found["bot-creation-stats"] == json.loads(BOTS)
    top = json.loads(TOP)
    top["top_users"].sort(key=lambda x: int(x["user_id"]))  # equal counts go by id
    assert found["top-users"] == top


def test_bodies_of_empty_reports(spark):
    found = bodies(spark, rows=False)
    window = {"time_start": "18:00", "time_end": "00:00"}
    assert found["domain-hourly-stats"] == []
    assert found["bot-creation-stats"] == window | {"statistics": []}
    assert found["top-users"] == window | {"top_users": []}
