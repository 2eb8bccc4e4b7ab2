"""The stored reports in a store that keeps one row per key and takes appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.plans.report_store import BOT, HOURLY, KEYS, SCHEMAS, TOP, VALUE_COLUMN, ReportStore
from pagepulse.sources.keyed import KeyedStore

COUNT_COLUMN = {HOURLY: "page_count", BOT: "created_by_bots", TOP: "page_count"}


class KeyedReportStore(ReportStore):
    """The report tables as tables of a keyed store, each under its own name.

    Their keys are ``hour_bucket, domain``; ``time_start, time_end, domain``;
    and ``time_start, time_end, user_rank``. Appends cannot delete, so a row
    that leaves a report gets a count of zero, which no report has otherwise,
    and readers leave it out. A refresh that failed half-way is simply run again.
    """

    def __init__(self, spark: SparkSession, store: KeyedStore):
        super().__init__(spark, "")
        self.store = store

    def read(self, name: str) -> DataFrame:
        rows = self.store.read(self.spark, name).where(F.col(COUNT_COLUMN[name]) > 0)
        return rows.withColumn("day", F.to_date(KEYS[name][0])).select(SCHEMAS[name].fieldNames())

    def replace_table(self, name: str, rows: DataFrame, owned: DataFrame) -> None:
        fields = [f for f in SCHEMAS[name].fields if f.name != "day"]
        row_key = [*KEYS[name], VALUE_COLUMN[name]]
        new = rows.select(*[F.col(f.name).cast(f.dataType) for f in fields])
        left = self.read(name).join(owned.select(*KEYS[name]).distinct(), list(KEYS[name]), "left_semi").join(new, row_key, "left_anti")
        blank = lambda f: F.lit(0 if f.name == COUNT_COLUMN[name] else None).cast(f.dataType).alias(f.name)
        gone = left.select(*[F.col(f.name) if f.name in row_key else blank(f) for f in fields])
        self.store.append(new.unionByName(gone), name)
