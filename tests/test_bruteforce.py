"""Key resolution and the run-log replay against plain-Python versions on random logs."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pagepulse.operators.resolve import latest_by_key, latest_for_keys, latest_matching
from pagepulse.operators.resolve import latest_by_key
from pagepulse.plans.report_changes import correct_reports
from pagepulse.plans.report_store import ReportStore, replay_runs
from tests import random_log
from tests.reference import multiset

SEEDS = [1, 2, 3, 4]


def py_rank(row):
    # greatest batch, then greatest event id with null lowest
    return (row[9], row[1] is not None, row[1] or "")


def py_resolve(rows):
    best = {}
    for r in rows:
        key = (r[8], r[7], r[0])
        if key not in best or py_rank(r) > py_rank(best[key]):
            best[key] = r
    return best


def as_utc(rows):
    return [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and hasattr(v, "hour") else v for v in r) for r in rows]


@pytest.mark.parametrize("seed", SEEDS)
def test_latest_by_key_matches_python(spark, seed):
    rows = random_log.page_rows(seed)
    df = spark.createDataFrame(rows, random_log.LOG_SCHEMA)
    got = latest_by_key(df).collect()
    best = py_resolve(as_utc(rows))
    assert len(got) == len(best)
    for r in got:
        want = best[(r.event_hour, r.created_at, r.page_id)]
        assert py_rank(tuple(r)) == py_rank(want)
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    again = latest_by_key(spark.createDataFrame(shuffled, random_log.LOG_SCHEMA))
    assert multiset(df.columns, [tuple(r) for r in again.collect()]) == multiset(df.columns, [tuple(r) for r in got])
    twice = latest_by_key(latest_by_key(df))
    assert multiset(df.columns, [tuple(r) for r in twice.collect()]) == multiset(df.columns, [tuple(r) for r in got])


@pytest.mark.parametrize("seed", SEEDS)
def test_scoped_resolutions_equal_full_resolution(spark, seed):
    df = spark.createDataFrame(random_log.page_rows(seed), random_log.LOG_SCHEMA)
    full = latest_by_key(df)
    pred = F.col("domain") == "a.example"
    a = latest_matching(df, pred)
    b = full.where(pred)
    assert multiset(a.columns, [tuple(r) for r in a.collect()]) == multiset(b.columns, [tuple(r) for r in b.collect()])
    hours = df.select("event_hour").distinct().orderBy("event_hour").limit(3)
    c = latest_for_keys(df, hours)
    d = full.join(hours, "event_hour", "left_semi").select(*full.columns)
    assert multiset(c.columns, [tuple(r) for r in c.collect()]) == multiset(d.columns, [tuple(r) for r in d.collect()])


def simulate_runs(rows, runs):
    """Run the report job run by run, in start order, on a dict store."""
    hourly, bots, top = {}, {}, {}
    for run_id, kind, as_of, started, finished, status in sorted(runs, key=lambda r: (r[3], r[0])):
        if status != "ok":
            continue
        h = as_of.replace(minute=0, second=0, microsecond=0)
        start, end = h - timedelta(hours=7), h - timedelta(hours=1)
        if kind == "startup" and top.get((start, end)):
            continue
        visible = [r for r in rows if r[10] <= started]
        resolved = [r for r in py_resolve(visible).values() if start <= r[8] < end]
        for i in range(6):
            hour = start + timedelta(hours=i)
            counts = {}
            for r in resolved:
                if r[8] == hour and r[3] is not None:
                    counts[r[3]] = counts.get(r[3], 0) + 1
            hourly[hour] = counts
        b = {}
        for r in resolved:
            if r[6] is True and r[3] is not None:
                b[r[3]] = b.get(r[3], 0) + 1
        bots[(start, end)] = b
        groups = {}
        for r in resolved:
            groups.setdefault((r[2], r[5]), []).append(r)
        ranked = sorted(groups.items(), key=lambda g: (-len(g[1]), g[0][0], g[0][1] is not None, g[0][1] or ""))
        top[(start, end)] = [
            (uid, name, len(g), [r[4] for r in sorted(g, key=lambda r: (r[7], r[0])) if r[4] is not None])
            for (uid, name), g in ranked[:20]
        ]
    out = []
    for hour, counts in hourly.items():
        out += [("domain_hourly_stats", hour, hour + timedelta(hours=1), d, None, None, n, None) for d, n in counts.items()]
    for (s, e), b in bots.items():
        out += [("bot_creation_stats", s, e, d, None, None, n, None) for d, n in b.items()]
    for (s, e), users in top.items():
        out += [("top_users", s, e, None, uid, name, n, titles) for uid, name, n, titles in users]
    return out


@pytest.mark.parametrize("seed", SEEDS)
def test_replay_matches_running_the_runs_in_turn(spark, scratch, seed):
    rows, runs = random_log.page_rows(seed, n=150, hours=18), random_log.run_rows(seed, hours=26)
    store = ReportStore(spark, scratch)
    replay_runs(
        store,
        spark.createDataFrame(rows, random_log.LOG_SCHEMA),
        spark.createDataFrame(runs, random_log.RUN_SCHEMA),
    )
    got = store.long_table()
    want = simulate_runs(as_utc(rows), as_utc(runs))
    assert multiset(got.columns, [tuple(r) for r in got.collect()]) == multiset(got.columns, want)


def test_replaying_a_log_in_two_parts_equals_replaying_it_at_once(spark, scratch):
    pages = spark.createDataFrame(random_log.page_rows(3, n=150, hours=18), random_log.LOG_SCHEMA)
    runs = random_log.run_rows(3, hours=26)
    # A start-up run right after the cut finds the window that the last run before it stored.
    cut = next(i for i, r in enumerate(runs) if r[1] == "startup" and i > 8)
    at_once, in_parts = ReportStore(spark, f"{scratch}/once"), ReportStore(spark, f"{scratch}/parts")
    replay_runs(at_once, pages, spark.createDataFrame(runs, random_log.RUN_SCHEMA))
    for part in (runs[:cut], runs[cut:]):
        replay_runs(in_parts, pages, spark.createDataFrame(part, random_log.RUN_SCHEMA))
    rows = [multiset(df.columns, [tuple(r) for r in df.collect()]) for df in (at_once.long_table(), in_parts.long_table())]
    assert rows[0] == rows[1]


def test_corrected_reports_equal_runs_that_saw_every_row(spark, scratch):
    rows, runs = random_log.page_rows(4, n=150, hours=18), random_log.run_rows(4, hours=26)
    pages, log = spark.createDataFrame(rows, random_log.LOG_SCHEMA), spark.createDataFrame(runs, random_log.RUN_SCHEMA)
    store = ReportStore(spark, f"{scratch}/store")
    replay_runs(store, pages, log)
    resolved = latest_by_key(pages, columns=["domain", "is_bot", "user_id", "user_name", "title"])
    assert correct_reports(store, resolved, log, f"{scratch}/changes").count() > 0
    got = store.long_table()
    early = [r[:10] + (random_log.START,) for r in rows]
    want = simulate_runs(as_utc(early), as_utc(runs))
    assert multiset(got.columns, [tuple(r) for r in got.collect()]) == multiset(got.columns, want)
    assert correct_reports(store, resolved, log, f"{scratch}/again").count() == 0
