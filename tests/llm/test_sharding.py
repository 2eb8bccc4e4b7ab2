from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from pagepulse.llm import sharding
from tests.llm.odd_rows import document_rows, documents


def test_places_are_gapless_and_sizes_are_those_of_the_texts(spark):
    rows = sharding.shard_documents(documents(spark), shards=4).collect()
    texts = sorted(((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in document_rows()), key=repr)
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in rows), key=repr) == texts
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.position)
    assert all(sorted(x) == list(range(len(x))) for x in places.values())


def test_shards_are_even_and_a_slot_has_one_shard(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97 * 10).cast("int")).alias("text"))
    rows = sharding.shard_documents(docs, shards=7).collect()
    load = defaultdict(int)
    for r in rows:
        load[r.shard] += r["size"]
    assert set(load) == set(range(7))
    assert max(load.values()) < 1.01 * min(load.values())
    assert len({(r.virtual_slot, r.shard) for r in rows}) == len({r.virtual_slot for r in rows})


def test_a_large_group_of_equal_texts_is_spread_evenly(spark):
    text = F.when(F.col("id") % 3 == 0, F.repeat(F.lit("same "), 40)).otherwise(F.col("id").cast("string"))
    rows = sharding.shard_documents(spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text")), shards=5).collect()
    load, copies = defaultdict(int), defaultdict(int)
    for r in rows:
        load[r.shard] += r["size"]
        copies[r.shard] += r["size"] == 216
    assert max(load.values()) < 1.01 * min(load.values())
    assert set(copies) == set(range(5)) and max(copies.values()) < 1.3 * min(copies.values())


def test_versions_are_kept_and_a_balanced_map_stays(spark, scratch):
    loads = spark.range(64).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(10).alias("bytes"), F.lit(1).alias("rows"))
    even = sharding.initial_slot_map(spark, 4, 64)
    sharding.save_slot_map(even, f"{scratch}/map")
    sharding.save_slot_map(sharding.rebalance(even, loads, 4), f"{scratch}/map")
    latest = sharding.latest_slot_map(spark, f"{scratch}/map")
    assert {r.version for r in latest.collect()} == {1}
    assert spark.read.parquet(f"{scratch}/map").count() == 128
    assert not latest.join(even, ["virtual_slot", "shard"], "left_anti").count()


def test_a_new_shard_takes_slots_and_the_others_keep_the_rest(spark):
    loads = spark.range(60).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(10).alias("bytes"), F.lit(1).alias("rows"))
    old = sharding.initial_slot_map(spark, 4, 60)
    new = {r.virtual_slot: r.shard for r in sharding.rebalance(old, loads, 5).collect()}
    moved = [shard for slot, shard in new.items() if shard != slot % 4]
    assert len(new) == 60 and moved == [4] * 12


def test_no_documents(spark):
    assert sharding.shard_documents(documents(spark, []), shards=4).collect() == []
