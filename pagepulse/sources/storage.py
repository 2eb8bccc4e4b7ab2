"""Storage formats, and tables a job keeps for the length of one run.

Tables can be stored in any file format Spark writes. For the text formats,
``lossless`` adds the options that keep every value as it is: times with
microseconds and their offset, null apart from empty text, white space and
line breaks inside text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagepulse.session import work_dir

FORMAT = "parquet"
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: Quotes inside text are doubled, and text keeps its outer white space.
CSV_TEXT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def lossless(fmt: str, options: dict[str, str] | None = None, reading: bool = False) -> dict[str, str]:
    """Options that keep every value in a format; the caller's ``options`` win."""
    kept: dict[str, str] = {}
    if fmt in ("json", "csv"):
        kept |= TIMES
    if fmt == "csv":
        kept |= CSV_TEXT
        if reading:
            # An empty field is null and "" is empty text, as long as no text equals the null marker.
            kept |= {"multiLine": "true", "nullValue": uuid.uuid4().hex, "emptyValue": ""}
    return kept | (options or {})


def write_table(rows: DataFrame, path: str, fmt: str = FORMAT, options: dict[str, str] | None = None) -> None:
    """Write rows to ``path`` in a format chosen by name, replacing what the path held."""
    rows.write.mode("overwrite").format(fmt).options(**lossless(fmt, options)).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    return modified_at(spark, path) is not None


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When a file or folder was last written, in milliseconds; null if there is none."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(found).getModificationTime() if files.exists(found) else None


def touch(spark: SparkSession, path: str) -> None:
    """Leave an empty file as a mark."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()


def read_stored(
    spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = FORMAT, options: dict[str, str] | None = None
) -> DataFrame:
    """Read a table back with its types; one that was never written has no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).options(**lossless(fmt, options, reading=True)).load(path)


@contextmanager
def folder_for_run(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared work folder, removed at the end."""
    path = work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def kept_for_run(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Rows computed once and read several times, as a table in the shared work folder.

    Unlike a cache it needs no executor memory, outlives lost executors, and
    each reader reads only the columns it uses.
    """
    with folder_for_run(rows.sparkSession, name) as path:
        rows.write.parquet(path)
        yield rows.sparkSession.read.parquet(path)


def kept_until_exit(rows: DataFrame, name: str) -> DataFrame:
    """Rows computed once for a result that is read later, as a table that goes when the application ends."""
    spark = rows.sparkSession
    path = work_dir(spark, name)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
