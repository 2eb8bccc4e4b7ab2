"""Inputs and default parameters shared by the jobs.

The defaults are the questions the jobs answer when called with a folder
alone: the report hour, the looked-up user, site and page, the time ranges
and the span of the hourly series.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators.resolve import latest_by_key
from pagepulse.session import use_utc
from pagepulse.sources.tables import read_page_creates, read_table, table_path

AS_OF = "2026-03-09 18:30:00"
REFRESH_AS_OFS = ("2026-03-09 18:30:00", "2026-03-09 19:30:00", "2026-03-09 18:30:00")
USER_ID = 18804
DOMAIN = "en.encyclopedia.example"
PAGE_ID = 200000001
ERASED_USER = "Mireval"
ACTIVE_START, ACTIVE_END = "2026-03-08 00:00:00", "2026-03-10 00:00:00"
SCAN_START, SCAN_END = "2026-03-05 00:00:00", "2026-03-07 00:00:00"
FIRST_WINDOW_START, LAST_WINDOW_START = "2026-03-02 00:00:00", "2026-03-15 18:00:00"
SPAN_DAYS, SPAN_END = 14, "2026-03-16 00:00:00"
FIRST_BACKFILL_AS_OF, LAST_BACKFILL_AS_OF = "2026-03-02 07:00:00", "2026-03-16 01:00:00"
# Micro-batches are 10-second slots since 2026-03-02 00:00; slot 60480 starts at 2026-03-09 00:00.
MERGE_CUTOFF_BATCH = 60480


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def page_log(spark: SparkSession, folder: str) -> DataFrame:
    """The page-creation append log of a folder."""
    return table(spark, folder, "page_creates")


def resolved_pages(
    spark: SparkSession,
    folder: str,
    columns: list[str] | None = None,
    span: tuple[str | datetime, str | datetime] | None = None,
) -> DataFrame:
    """The page-creation log resolved to one row per store key (lazy).

    With a ``span`` only rows created from its start to before its end are
    read, which skips the other dates of a date-partitioned table. The creation
    time is part of the store key, so no key loses a version.
    """
    if span is None:
        return latest_by_key(page_log(spark, folder), columns=columns)
    use_utc(spark)
    return latest_by_key(read_page_creates(spark, table_path(folder, "page_creates"), *span), columns=columns)
