"""Draw documents that resemble a target corpus, by importance resampling on hashed word n-grams.

A document's weight is the logarithm of how much likelier its n-grams are in
the target than in the documents at large. Adding Gumbel noise to the weights
and taking the highest sums draws without replacement in proportion to them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.batches import by_length
from pagepulse.llm.storage import stored

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Stands between the texts of a batch; no word holds it.
SENTINEL = b"\x00"
#: ASCII digits and letters in lower case, and every character beyond ASCII, in UTF-8; or a sentinel.
WORDS_AND_SENTINELS = re.compile(rb"[0-9a-z\x80-\xff]+|\x00")

word_crc = lru_cache(1 << 18)(crc32)


def batch_features(texts: pd.Series, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature's document and bucket, and the words of each document.

    A feature is a run of 1 to ``longest`` words. The texts are joined, and one
    regex pass finds the words of all; runs that reach into the next text are masked.
    """
    joined = SENTINEL.join(text.replace("\x00", " ").encode().lower() for text in texts)
    found = WORDS_AND_SENTINELS.findall(joined)
    is_word = np.fromiter((x != SENTINEL for x in found), bool, len(found))
    codes = np.fromiter(map(word_crc, found), np.uint32, len(found))[is_word]
    words = [x for x in found if x != SENTINEL] if longest > 1 else []
    # The offset of a text is the number of words before its end.
    offsets = np.flatnonzero(~is_word) - np.arange(len(texts) - 1)
    document = np.searchsorted(offsets, np.arange(len(codes)), "right")
    of, into, run = [document], [codes % buckets], codes.tolist()
    for n in range(2, longest + 1):
        run = [crc32(b" " + word, code) for code, word in zip(run, words[n - 1 :])]
        within = document[: len(run)] == document[n - 1 :]
        of.append(document[: len(run)][within])
        into.append(np.array(run, np.uint32)[within] % buckets)
    return np.concatenate(of), np.concatenate(into), np.bincount(document, minlength=len(texts))


def document_features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``row``, n_words, n_features, and features: each feature's bucket, as unsigned 32-bit numbers."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_length(batches):
            document, bucket, words = batch_features(batch["text"], longest, buckets)
            many = np.bincount(document, minlength=len(batch))
            ordered = bucket[np.argsort(document, kind="stable")].astype("<u4")
            parts = [x.tobytes() for x in np.split(ordered, np.cumsum(many)[:-1])]
            yield pd.DataFrame({"row": batch["row"].array, "n_words": words, "n_features": many, "features": parts})

    return docs.select("row", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        hashed, "row long, n_words long, n_features long, features binary"
    )


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall in each bucket, over all rows: one number per bucket comes to the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch["features"]), "<u4"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(totals), "n": totals[totals > 0]})

    found = features.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    totals = np.zeros(buckets, np.int64)
    for bucket, n in found:
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in the target and the source, rounded down."""
    s, t = (float(x.sum() + len(x)) for x in (source, target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())])


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows from 1 in an order, with ``place``, without taking them through one task.

    Tasks sort ranges of the rows. The ids that Spark then gives count up from
    the task's number in the upper bits, and each task's rows before it are added.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered").withColumn("task", F.shiftright("at", 33))
    # One row per task.
    sizes = sorted(ordered.groupBy("task").count().collect())
    before = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    starts = rows.sparkSession.createDataFrame([(task, n) for (task, _), n in zip(sizes, before)], "task long, before long")
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(F.broadcast(starts), "task").withColumn("place", place).drop("task", "at", "before")


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    longest: int = 1,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, the likelier the more they resemble ``target``.

    Both tables have a text; ``docs`` has a doc_id too. Returns one row per
    document: doc_id, n_features, weight, score and rank, which is null unless
    the document is drawn. A null text has no words. Rows without an id have no
    score and are never drawn. Equal scores go by the smaller id; rows that
    repeat an id and a text get successive ranks.
    """
    no_id = F.lit(-(1 << 63))
    source = document_features(docs.select(F.coalesce("doc_id", no_id).alias("row"), "text"), longest, buckets)
    source = stored(source.withColumn("doc_id", F.nullif("row", no_id)), "features")
    wanted = document_features(target.select(no_id.alias("row"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(source, buckets), bucket_counts(wanted, buckets))

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(x, "<u4")].sum()) for x in features], dtype="int64")

    scored = source.select("doc_id", "n_words", "n_features", weight("features").alias("weight"))
    scored = stored(scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    long_enough = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    placed = ranked(scored.where(long_enough), [F.desc("score"), F.asc("doc_id")])
    drawn = placed.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    others = scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    return placed.select(*columns, rank.alias("rank")).union(others)
