"""Intermediate tables in the cluster's shared folder, and joins that measure a side first."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.session import work_dir

#: A side is broadcast up to this many bytes; beyond it the join shuffles.
BROADCAST_BYTES = 32 << 20


def share_package(spark: SparkSession) -> None:
    """Let workers import this package from where the application did, unless they are told another place.

    On a cluster whose machines do not have it there, submit it with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only the tasks it was running. The folder goes when the
    application ends.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for this application, removed when it ends."""
    path = work_dir(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def small_side(table: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows it.

    ``row_bytes`` is the size of a row in memory, or an expression for it. A
    larger table is returned as it is, and the join shuffles both sides.
    """
    size = table.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
