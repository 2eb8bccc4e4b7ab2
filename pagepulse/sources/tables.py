"""Reads of the stored tables.

Tables are Parquet. A table is either one file or a folder; the date-partitioned
fact table written by the ingest is a folder with ``event_date=...`` parts, and
a date predicate on it prunes whole folders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.time import utc_instant


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def read_page_creates(
    spark: SparkSession,
    path: str,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """The page-creation append log, optionally only rows created in ``[start, end)``.

    On a table partitioned by ``event_date`` the range also becomes a date
    predicate, which prunes partitions; on a flat file it reaches the Parquet
    row-group statistics.
    """
    df = spark.read.parquet(path)
    partitioned = "event_date" in df.columns
    if start is not None:
        lo = utc_instant(start)
        df = df.where(F.col("created_at") >= F.lit(lo))
        if partitioned:
            df = df.where(F.col("event_date") >= F.lit(lo.date()))
    if end is not None:
        hi = utc_instant(end)
        df = df.where(F.col("created_at") < F.lit(hi))
        if partitioned:
            df = df.where(F.col("event_date") <= F.lit(hi.date()))
    return df
