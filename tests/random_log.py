"""Random small append logs and run logs for brute-force comparisons.

All rows are made up for the tests: few hours, pages, users and sites, so that
keys collide, rows repeat, names change and late rows arrive.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
LOG_SCHEMA = (
    "page_id bigint, event_id string, user_id bigint, domain string, title string, user_name string, "
    "is_bot boolean, created_at timestamp, event_hour timestamp, ingest_batch bigint, ingested_at timestamp"
)
RUN_SCHEMA = "run_id bigint, kind string, as_of timestamp, started_at timestamp, finished_at timestamp, status string"


def page_rows(seed: int, n: int = 120, hours: int = 14) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        created = START + timedelta(hours=rng.randrange(hours), seconds=rng.choice([0, 1, 2, 30]))
        hour = created.replace(minute=0, second=0)
        arrival = created + timedelta(minutes=rng.choice([0, 1, 5, 90, 300]))
        batch = int((arrival - START).total_seconds() // 10)
        row = (
            rng.randrange(1, 6),
            rng.choice([f"ev{i:03d}", f"ev{i:03d}", None]),
            rng.choice([0, 1, 2, 3]),
            rng.choice(["a.example", "b.example", None]),
            rng.choice(["T1", "T2", "T3", None]),
            rng.choice(["ann", "bob", "", None]),
            rng.choice([True, False, None]),
            created,
            hour,
            batch,
            arrival,
        )
        rows.append(row)
        for _ in range(rng.choice([0, 0, 1, 2])):  # replays: the same row in a later batch, or the same batch
            later = arrival + timedelta(seconds=rng.choice([0, 10, 3600]))
            rows.append(row[:9] + (int((later - START).total_seconds() // 10), later))
    rng.shuffle(rows)
    return rows


def run_rows(seed: int, hours: int = 20) -> list[tuple]:
    rng = random.Random(seed + 1000)
    runs = []
    for h in range(1, hours):
        if rng.random() < 0.15:
            continue
        as_of = START + timedelta(hours=h)
        started = as_of + timedelta(seconds=rng.randrange(1, 30))
        status = "failed" if rng.random() < 0.1 else "ok"
        runs.append(("hourly", as_of, started, status))
        if rng.random() < 0.2:
            later = as_of + timedelta(minutes=rng.randrange(5, 50))
            runs.append(("startup", later, later + timedelta(seconds=3), "ok"))
    runs.sort(key=lambda r: r[2])
    return [
        (i + 1, kind, as_of, started, None if status == "failed" else started + timedelta(seconds=5), status)
        for i, (kind, as_of, started, status) in enumerate(runs)
    ]
