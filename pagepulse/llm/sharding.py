"""Deal records to shards through fixed virtual slots.

A record's id decides its slot for good. A small table maps slots to shards; to
rebalance, a new version of that table moves some slots and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.llm.storage import scratch_folder, stored

SLOTS = 8192


def initial_slot_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0: slots dealt to the shards in turn."""
    return spark.range(slots).select(
        F.lit(0).alias("version"),
        F.col("id").cast("int").alias("virtual_slot"),
        (F.col("id") % shards).cast("int").alias("shard"),
    )


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot that holds records (``virtual_slot``, ``size``)."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def rebalance(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map, with near equal bytes per shard.

    Each shard keeps its largest slots up to the mean load. The others move,
    largest first, to the shard with the least bytes at that point. Every step
    works on one row per slot, so its size is fixed by the number of slots. A
    map can be rebalanced to more shards than it has, which adds empty ones.
    """
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    everything = Window.partitionBy()
    kept = (F.sum("bytes").over(by_size) <= F.sum("bytes").over(everything) / shards) | (
        F.row_number().over(by_size) == 1
    )
    slots = (
        slot_map.join(loads, "virtual_slot", "left")
        .withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("long"))
        .withColumn("kept", kept & (F.col("shard") < shards))
    )
    kept_bytes = F.collect_list(F.when(F.col("kept"), F.struct("shard", "bytes")))
    moving = F.collect_list(F.when(~F.col("kept"), F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes")))
    state = slots.agg(
        F.max("version").alias("version"),
        F.collect_list(F.when(F.col("kept"), F.struct("virtual_slot", "shard"))).alias("stay"),
        kept_bytes.alias("kept_bytes"),
        F.sort_array(moving).alias("moving"),
    ).withColumn(
        "loads",
        F.transform(
            F.sequence(F.lit(0), F.lit(shards - 1)),
            lambda shard: F.aggregate(
                F.filter("kept_bytes", lambda x: x["shard"] == shard), F.lit(0).cast("long"), lambda a, x: a + x["bytes"]
            ),
        ),
    )

    def place(done, slot):
        least = F.array_position(done["loads"], F.array_min(done["loads"])).cast("int") - 1
        return F.struct(
            F.transform(done["loads"], lambda load, i: F.when(i == least, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.array_append(done["moved"], F.struct(slot["virtual_slot"].alias("virtual_slot"), least.alias("shard"))).alias("moved"),
        )

    start = F.struct(F.col("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("moved"))
    moved = F.aggregate("moving", start, place, lambda done: done["moved"])
    return state.select(
        (F.col("version") + 1).alias("version"), F.inline(F.concat("stay", moved))
    )


def save_slot_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the stored slot maps; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").parquet(path)


def latest_slot_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored version."""
    versions = spark.read.parquet(path)
    return versions.join(F.broadcast(versions.agg(F.max("version").alias("version"))), "version", "left_semi")


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Assign every document (``doc_id``, ``text``) to a shard of near equal bytes.

    Returns doc_id, size (UTF-8 bytes and 16 for the record), text_crc32,
    virtual_slot, shard and position, which numbers a shard's documents from 0.
    Equal texts are separate records and spread over the shards like others, so
    a text that a third of all documents share leaves the shards even.
    A null text counts as empty. Rows that repeat an id, and all rows without
    one, share a slot. Both versions of the slot map are stored under
    ``map_path``, by default a folder that goes when the application ends.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    records = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
        ),
        "shard-records",
    )
    loads = stored(slot_loads(records), "slot-loads")
    map_path = map_path or scratch_folder(spark, "slot-map")
    even = initial_slot_map(spark, shards, slots)
    save_slot_map(even, map_path)
    save_slot_map(rebalance(even, loads, shards), map_path)

    # One row per slot: small whatever the number of documents.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        latest_slot_map(spark, map_path)
        .join(loads, "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("rank", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(placed), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", "virtual_slot", "shard",
            (F.col("first") + F.col("rank")).cast("long").alias("position"),
        )
    )
