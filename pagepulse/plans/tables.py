"""Jobs over the fact table itself: resolution, range scans, compaction and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.resolve import latest_by_key as resolve_latest
from pagepulse.plans import compaction
from pagepulse.plans.common import MERGE_CUTOFF_BATCH, SCAN_END, SCAN_START, page_log
from pagepulse.session import use_utc, work_dir
from pagepulse.sources.storage import read_stored, write_table
from pagepulse.sources.tables import read_page_creates, table_path


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The append log resolved to the stored table: one row per store key."""
    return resolve_latest(page_log(spark, folder))


def page_creates_range_scan(spark: SparkSession, folder: str, start: str = SCAN_START, end: str = SCAN_END) -> DataFrame:
    """Resolved rows created in ``[start, end)``, with ``event_date``."""
    use_utc(spark)
    rows = read_page_creates(spark, table_path(folder, "page_creates"), start, end)
    return compaction.with_event_date(resolve_latest(rows))


def compact_page_creates(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the resolved table partitioned by date; returns it read back."""
    return compaction.compact_page_creates(page_log(spark, folder), out_path or work_dir(spark, "compacted"))


def merge_new_batches(
    spark: SparkSession, folder: str, cutoff_batch: int = MERGE_CUTOFF_BATCH, out_path: str | None = None
) -> DataFrame:
    """Compact the batches before ``cutoff_batch``, then merge that one and later ones in by key."""
    log = page_log(spark, folder)
    path = out_path or work_dir(spark, "compacted")
    compaction.compact_page_creates(log.where(F.col("ingest_batch") < cutoff_batch), path)
    merged = compaction.merge_new_batches(spark, path, log.where(F.col("ingest_batch") >= cutoff_batch))
    return merged.drop("event_date")


def export_page_creates(
    spark: SparkSession, folder: str, fmt: str = "json", options: dict[str, str] | None = None, out_path: str | None = None
) -> DataFrame:
    """Export the resolved table in a file format chosen by name (JSON lines by default); returns the export read back."""
    rows = resolve_latest(page_log(spark, folder))
    out = out_path or work_dir(spark, "export")
    write_table(rows, out, fmt, options)
    return read_stored(spark, out, rows.schema, fmt, options)
