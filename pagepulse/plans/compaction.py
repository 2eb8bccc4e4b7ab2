"""The compacted page-creation table: one row per store key, partitioned by date.

Reads of the append log must resolve keys on every query (a shuffle of the
log). Compaction does it once and writes the result partitioned by
``event_date``, the UTC date of ``created_at``; reads of the compacted table
need no resolution, and a date predicate prunes partitions. New micro-batches
are merged in by key, rewriting only the dates they touch.

Files are laid out with a ``rebalance`` on ``event_date``: adaptive execution
splits large dates and merges small ones into partitions of the advisory size,
so each task writes one date and files neither multiply with tasks times dates
nor grow with a busy day. A merge lays out only the rows it resolves; a date's other rows are written
from the files they lie in. Rows are sorted by time within each file, so
row-group statistics on ``created_at`` serve time-range scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.resolve import WRITE_ORDER, latest_by_key
from pagepulse.schemas import PAGE_CREATES_COLUMNS, PAGE_CREATES_SCHEMA, STORE_KEY
from pagepulse.sources.storage import kept_for_run, read_stored


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("created_at"))


def write_by_date(rows: DataFrame, path: str, placed: DataFrame | None = None) -> None:
    """Replace the date partitions present in ``rows`` (dynamic partition overwrite).

    ``placed`` rows come from files that hold one date each, and are written as they are read, without a shuffle.
    """
    laid_out = rows.hint("rebalance", "event_date")
    if placed is not None:
        laid_out = placed.unionByName(laid_out)
    (
        laid_out.sortWithinPartitions("event_date", "created_at", "page_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The compacted table; empty when nothing was written yet."""
    return read_stored(spark, path, f"{PAGE_CREATES_SCHEMA}, event_date DATE")


def compact_page_creates(log: DataFrame, path: str, order: Sequence[str] = WRITE_ORDER) -> DataFrame:
    """Resolve the append log and write it partitioned by date; returns the table read back.

    ``order`` names the columns whose greatest values win a store key.
    A rerun on the same input replaces the same date partitions with the same rows.
    """
    resolved = with_event_date(latest_by_key(log.select(*dict.fromkeys((*PAGE_CREATES_COLUMNS, *order))), order=order))
    write_by_date(resolved.select(*PAGE_CREATES_COLUMNS, "event_date"), path)
    return read_compacted(log.sparkSession, path)


def merge_new_batches(spark: SparkSession, path: str, new_rows: DataFrame) -> DataFrame:
    """Upsert appended rows into the compacted table by store key, the last write winning.

    Only the dates the new rows touch are read and rewritten. The dynamic
    partition overwrite writes to a staging folder and swaps the touched dates
    in at job commit, so the job may read the dates it replaces, and a task
    retried after a lost executor still reads the old files. Merging the same
    rows again changes nothing, since resolution keeps one of equal rows.

    Only stored rows whose key is among the new rows are resolved again. The others stay
    where they lie, as long as the new keys of dates already stored are few enough to be broadcast.
    """
    new_rows = with_event_date(new_rows.select(*PAGE_CREATES_COLUMNS))
    # The touched dates are at most the days the new batches span.
    dates = [r["event_date"] for r in new_rows.select("event_date").distinct().collect()]
    if not dates:
        return read_compacted(spark, path)
    stored = read_compacted(spark, path).where(F.col("event_date").isin(dates))
    held = [r["event_date"] for r in stored.select("event_date").distinct().collect()]
    late = new_rows.where(F.col("event_date").isin(held)).select(*STORE_KEY)
    # As a stored table the keys have a known size, on which the kind of join depends.
    with kept_for_run(late, "arrived-keys") as arrived:
        same = reduce(and_, [stored[key].eqNullSafe(arrived[key]) for key in STORE_KEY])
        merged = latest_by_key(stored.join(arrived, same, "left_semi").unionByName(new_rows))
        write_by_date(merged.select(*PAGE_CREATES_COLUMNS, "event_date"), path, stored.join(arrived, same, "left_anti"))
    return read_compacted(spark, path)


def write_lookup_table(resolved: DataFrame, path: str, files: int | None = None) -> None:
    """Write resolved rows so that looking up one user or one page reads few of them.

    Rows are dealt to files by ranges of ``user_id``, so the Parquet statistics
    skip all files but those with the wanted user. A user with most of the rows is
    spread over ranges of creation times. Bloom filters on ``page_id`` skip the row groups that
    lack a page.
    """
    order = ("user_id", "created_at", "page_id")
    dealt = resolved.repartitionByRange(files, *order) if files else resolved.repartitionByRange(*order)
    writer = dealt.sortWithinPartitions(*order).write.mode("overwrite")
    writer.option("parquet.bloom.filter.enabled#page_id", "true").parquet(path)
