"""Tables in a store that keeps one row per key and takes appends, such as a wide-column database."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class KeyedStore:
    """A connector by name, its options, and the option in which it takes the table's name.

    The store replaces the row of a key when another is appended for it.
    Rows of one append come in no order, so they should hold each key once.
    """

    fmt: str
    options: dict[str, str] = field(default_factory=dict)
    table_option: str = "table"

    def append(self, rows: DataFrame, table: str) -> None:
        rows.write.mode("append").format(self.fmt).options(**self._options(table)).save()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.fmt).options(**self._options(table)).load()

    def _options(self, table: str) -> dict[str, str]:
        return {**self.options, self.table_option: table}
