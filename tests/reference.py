"""Compare a Spark result with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

TABLES = ("page_creates", "topic_messages", "feed_lines", "api_requests", "refresh_runs")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, json_text: bool = False):
    """A hashable, engine-neutral form of one value."""
    if json_text and isinstance(value, str):
        return norm(json.loads(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=False))
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return ("dict", tuple(sorted((str(k), norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(norm(v) for v in value))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(cols: list[str], rows: list[tuple]) -> Counter:
    json_cols = {i for i, c in enumerate(cols) if c == "body"}
    return Counter(tuple(norm(v, i in json_cols) for i, v in enumerate(r)) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = multiset(s_cols, s_rows), multiset(d_cols, d_rows)
    if a != b:
        only_spark = list((a - b).elements())[:3]
        only_duck = list((b - a).elements())[:3]
        raise AssertionError(
            f"{len(s_rows)} Spark rows vs {len(d_rows)} DuckDB rows; only Spark: {only_spark}; only DuckDB: {only_duck}"
        )
