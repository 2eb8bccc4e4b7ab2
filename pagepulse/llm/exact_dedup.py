"""Exact deduplication by exchanging compressed fingerprints before any text moves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.storage import small_side, stored

#: Fingerprints that a task codes at a time, and that an owner compares on average.
SOURCE_ROWS = 8_000_000
OWNER_ROWS = 2_000_000


def rice_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Golomb-Rice code of sorted unsigned 64-bit numbers: the remainder width and the bits.

    The gaps' quotients are written in unary, followed by all remainders.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    rest = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - width :]
    return width, np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def rice_decode(width: int, count: int, data: bytes) -> np.ndarray:
    """The numbers that ``rice_encode`` wrote."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    # The unary part ends with its count-th one; a gap's quotient is the zeros before its own.
    ends = np.flatnonzero(bits)[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    rest = np.zeros((count, 64), np.uint8)
    rest[:, 64 - width :] = bits[ends[-1] + 1 :][: count * width].reshape(count, width)
    remainders = np.packbits(rest, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + remainders, dtype=np.uint64)


def _bitmap(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _coded_lists(fingerprints: DataFrame, owners: int) -> DataFrame:
    """The lists that tasks send to the owners, each of an equal range of fingerprints.

    A task codes the rows it scans, so only coded lists leave it. A fingerprint
    is in a task's list once; ``own`` marks those that the task itself saw repeated.
    """
    most = SOURCE_ROWS

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source = TaskContext.get().partitionId() << 32
        bounds = np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)
        held: list[np.ndarray] = []

        def lists() -> pd.DataFrame:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(values, bounds)
            rows = [
                (source, owner, len(part), *rice_encode(part - np.uint64((owner << 64) // owners)), _bitmap(seen > 1))
                for owner, (part, seen) in enumerate(zip(np.split(values, cuts), np.split(counts, cuts)))
                if len(part)
            ]
            return pd.DataFrame(rows, columns=["source", "owner", "entries", "width", "hashes", "own"])

        for batch in batches:
            held.append(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
            if sum(map(len, held)) >= most:
                yield lists()
                held.clear()
                source += 1
        if sum(map(len, held)):
            yield lists()

    return fingerprints.mapInPandas(send, "source long, owner int, entries int, width int, hashes binary, own binary")


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Distinct values of the column ``fingerprint`` that several rows share.

    Each task sends every owner a Golomb-coded list, and the owner answers with a
    bitmap of the entries that others sent too. However many rows carry a
    fingerprint, an owner gets it once from each task.
    """
    owners = max(1, -(-fingerprints.count() // OWNER_ROWS))
    lists = stored(_coded_lists(fingerprints.select("fingerprint"), owners), "coded-fingerprints")

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        parts = [rice_decode(*x) for x in zip(sent["width"], sent["entries"], sent["hashes"])]
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        repeated = values[counts > 1]
        return sent[["source", "owner"]].assign(others=[_bitmap(np.isin(part, repeated)) for part in parts])

    def receive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                either = np.frombuffer(row.own, np.uint8) | np.frombuffer(row.others, np.uint8)
                flags = np.unpackbits(either, count=row.entries).astype(bool)
                if flags.any():
                    part = rice_decode(row.width, row.entries, row.hashes) + np.uint64((row.owner << 64) // owners)
                    yield pd.DataFrame({"fingerprint": part[flags].view(np.int64)})

    answers = (
        lists.select("source", "owner", "entries", "width", "hashes")
        .groupBy("owner")
        .applyInPandas(answer, "source long, owner int, others binary")
    )
    return lists.join(answers, ["source", "owner"]).mapInPandas(receive, "fingerprint long").distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find documents (``doc_id``, ``text``) whose texts are equal byte for byte.

    Returns one row per document: doc_id, keep_id (the largest id of its group),
    group_size, kept and text_sha256. A null text equals an empty one. Rows that
    repeat the kept id are all kept. A row without an id is kept only if no row
    of its group has one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("fingerprint"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "fingerprints",
    )
    suspects = stored(repeated_fingerprints(rows), "repeated-fingerprints")
    # Only suspects' texts are compared; equal ones merge before the shuffle.
    groups = stored(
        docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("fingerprint"))
        .join(small_side(suspects, 40), "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"),
        "equal-texts",
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(small_side(groups, 100), "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
