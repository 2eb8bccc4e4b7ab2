"""Pack tokenized documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.encoding import piece_encoder, slices
from pagepulse.llm.storage import stored

#: Pieces that one task packs. Each task leaves at most a few sequences half full.
TASK_PIECES = 200_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Sequences by remaining room, in a segment tree over the possible amounts of room.

    The tree finds the least room that still fits a piece in logarithmic time.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._filled = bytearray(2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def _mark(self, room: int, filled: int) -> None:
        node = room + self._leaves
        while node and self._filled[node] != filled:
            self._filled[node] = filled
            node //= 2
            filled = self._filled[2 * node] | self._filled[2 * node + 1]

    def _tightest(self, length: int) -> int | None:
        """The least room of an open sequence that is at least ``length``."""
        node = length + self._leaves
        while not self._filled[node]:
            while node & 1:  # a right child has nothing further right below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._filled[2 * node])
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the tightest open sequence, or a new one: its number and the piece's offset."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self._capacity, self.opened
            self.opened += 1
        else:
            sequence = self._sequences[room].pop()
            if not self._sequences[room]:
                self._mark(room, 0)
        if left := room - length:
            self._sequences[left].append(sequence)
            self._mark(left, 1)
        return sequence, self._capacity - room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence numbers and offsets for pieces, placed from the longest to the shortest."""
    sequences, offsets, open_ones = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), OpenSequences(capacity)
    for i in np.argsort(-lengths, kind="stable"):
        sequences[i], offsets[i] = open_ones.place(int(lengths[i]))
    return sequences, offsets


def tokenize_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Encode each text, end it with ``end_id``, and cut what is longer than a sequence.

    Cuts leave full pieces and a shorter first one. ``start`` counts the
    document's tokens before a piece, and ``ids_crc32`` covers the piece's ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(vocabulary)
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode([text or "" for text in batch["text"]])):
                ids += end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or min(total, capacity), total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pieces.astype({"doc_id": batch["doc_id"].dtype})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, the piece's place in its sequence. A null text is
    empty and still takes its end token. Pieces are dealt evenly to tasks,
    whatever their documents, and each task packs its own sequences.
    """
    pieces = stored(tokenize_pieces(docs, vocabulary, capacity, end_id), "pieces")
    tasks = max(1, round(pieces.where(F.col("length") < capacity).count() / TASK_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequences, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequences * tasks + group["task"], offset=offsets).drop(columns="task")

    # A full piece is a sequence by itself and needs no packing; negative numbers keep these apart.
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    packed = (
        pieces.where(F.col("length") < capacity)
        .withColumn("task", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
    )
    return whole.union(packed)
