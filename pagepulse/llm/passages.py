"""Remove passages that occur more than once, with a compacted de Bruijn graph of words.

Every run of ``window`` words is an edge, from its first ``window - 1`` words
to its last ones. Successive edges of a document that hold the same marker, the
lowest-hashed short run of words within them, form a path. Equal edges hold equal markers,
so only paths with a common marker can share an edge.

* Paths are counted as a whole. If all paths of a marker are equal, it has no
  branches, and the path is settled with one row however many copies there are.
* Where paths of a marker differ, one copy of each is opened into its edges at
  its place in the source text, and edges that several paths hold are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.batches import by_length
from pagepulse.llm.storage import small_side, stored

WINDOW = 35
#: Edges of a path at most, one bit of a long each.
MOST_EDGES = 62
#: Markers are compared by the upper bits of their hash, then by place.
PLACE_BITS = np.uint64(28)
#: Bases of the two hashes of word runs. Odd numbers have an inverse among 64-bit numbers.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

#: What tells a row of the documents: its id, where null counts as the lowest number, and a hash of its text.
SOURCE = ["doc", "version"]

#: Characters of text taken at a time. A word needs about 200 bytes for its hashes.
PART_CHARS = 1 << 20

word_hash = lru_cache(1 << 17)(xxhash.xxh3_64_intdigest)


def split_words(text: str) -> list[bytes]:
    """The runs of characters other than space and U+0009 to U+000D, in UTF-8."""
    return text.encode().split()


def marker_words(window: int) -> int:
    """Words of a marker: a third of a window, or more where a path would get too many edges."""
    return max(1, window // 3, window + 1 - MOST_EDGES)


class WordRuns:
    """The words of some texts in a row, and hashes of any runs of them."""

    def __init__(self, texts: pd.Series):
        words = [split_words(text) for text in texts]
        self.lengths = np.array([len(x) for x in words], np.int64)
        hashes = np.fromiter((word_hash(x) for text in words for x in text), np.uint64, self.lengths.sum())
        #: Where each text starts.
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._sums = []
        for base in BASES:
            powers = self._powers(base, len(hashes))
            hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(base)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
            self._sums.append((sums, self._powers(pow(base, -1, 1 << 64), len(hashes))))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        powers[:1] = 1
        return np.cumprod(powers, dtype=np.uint64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
        """Hash 0 or 1 of the words from each start to before its end, wherever the run stands."""
        sums, inverse = self._sums[which]
        found = (sums[ends] - sums[starts]) * inverse[starts]
        return (found ^ (found >> np.uint64(29))) * np.uint64(BASES[0])


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` successive keys."""
    span = 1
    while span * 2 <= width:
        keys, span = np.minimum(keys[:-span], keys[span:]), span * 2
    rest = width - span
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def paths(runs: WordRuns, window: int) -> pd.DataFrame:
    """The texts' edges as paths: text, start (its first edge's place there), edges, marker, and two hashes."""
    marker, words = marker_words(window), int(runs.lengths.sum())
    edges = np.arange(max(0, words - window + 1))
    text = np.repeat(np.arange(len(runs.lengths)), runs.lengths)[: len(edges)]
    whole = edges + window <= (runs.starts + runs.lengths)[text]
    if not whole.any():
        return pd.DataFrame({x: np.zeros(0, np.int64) for x in ("text", "start", "edges", "marker", "first", "second")})
    places = np.arange(words - marker + 1)
    markers = runs.hashes(places, places + marker, 0)
    keys = (markers >> PLACE_BITS << PLACE_BITS) | places.astype(np.uint64)
    lowest = _lowest(keys, window - marker + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
    edges, at = edges[whole], lowest[whole].astype(np.int64)
    heads = np.flatnonzero(np.diff(at, prepend=-1))
    starts, counts = edges[heads], np.diff(heads, append=len(edges))
    ends = starts + counts - 1 + window
    return pd.DataFrame(
        {
            "text": text[starts],
            "start": starts - runs.starts[text[starts]],
            "edges": counts,
            "marker": markers[at[heads]].view(np.int64),
            "first": runs.hashes(starts, ends, 0).view(np.int64),
            "second": runs.hashes(starts, ends, 1).view(np.int64),
        }
    )


def _document_paths(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_length(batches, PART_CHARS):
            found = paths(WordRuns(batch["text"]), window)
            texts = found.pop("text")
            yield found.assign(**{name: batch[name].to_numpy()[texts] for name in SOURCE})

    return docs.mapInPandas(cut, "doc long, version long, start int, edges int, marker long, first long, second long")


def _shared_edges(docs: DataFrame, opened: DataFrame, window: int) -> DataFrame:
    """Open paths into edges, and mark those that others hold too: ``path`` and ``mask``, with a bit for each edge.

    A path with several copies needs no mask, since all its edges are repeated.
    """

    def open_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_length(batches, PART_CHARS):
            runs = WordRuns(batch["text"])
            many = batch["edges"].str.len()
            path, copies, edges, start = (np.concatenate(batch[x].tolist()) for x in columns)
            which = np.repeat(np.arange(len(path)), edges)
            place = np.arange(len(which)) - (np.cumsum(edges) - edges)[which]
            at = (start + np.repeat(runs.starts, many))[which] + place
            hashes = [runs.hashes(at, at + window, i).view(np.int64) for i in (0, 1)]
            yield pd.DataFrame({"path": path[which], "copies": copies[which], "place": place, "first": hashes[0], "second": hashes[1]})

    columns = ["path", "copies", "edges", "start"]
    grouped = opened.groupBy(*SOURCE).agg(F.collect_list(F.struct(*columns)).alias("opened"))
    places = stored(grouped.select(*SOURCE, *[F.col(f"opened.{x}").alias(x) for x in columns]), "opened-paths")
    source = docs.join(small_side(places, F.size("path") * 20 + 120), SOURCE).select("text", *columns)
    schema = "path long, copies int, place int, first long, second long"
    # Rows that repeat an id and a text open the same paths.
    edges = stored(source.mapInPandas(open_paths, schema).dropDuplicates(["path", "place"]), "opened-edges")
    repeated = edges.groupBy("first", "second").agg(F.sum("copies").alias("copies"), F.min("copies").alias("least"))
    repeated = stored(repeated.where("copies > 1 AND least = 1").select("first", "second"), "repeated-edges")
    shared = edges.where("copies = 1").join(small_side(repeated, 32), ["first", "second"], "left_semi")
    return shared.groupBy("path").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"))


def _word_runs(cuts: DataFrame, window: int) -> DataFrame:
    """The words that each text's repeated edges cover, as runs: ``starts`` and ``ends``."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = []
            for start, mask in zip(batch.pop("start"), batch.pop("mask")):
                path, bit = np.nonzero((mask[:, None] >> np.arange(MOST_EDGES)) & 1)
                first = np.sort(start[path] + bit)
                heads = np.flatnonzero(np.diff(first, prepend=-window - 1) > window)
                runs.append((first[heads], first[np.append(heads[1:], len(first)) - 1] + window))
            yield batch.assign(starts=[x for x, _ in runs], ends=[x for _, x in runs])

    grouped = cuts.groupBy(*SOURCE).agg(F.collect_set(F.struct("start", "mask")).alias("cuts"))
    columns = [F.col(f"cuts.{x}").alias(x) for x in ("start", "mask")]
    return grouped.select(*SOURCE, *columns).mapInPandas(merge, "doc long, version long, starts array<int>, ends array<int>")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the words covered by runs of ``window`` words that also start elsewhere, in any document.

    ``docs`` has a text and the ``SOURCE`` columns, none of them null. Returns
    the latter, ``starts`` and ``ends``: word ``ends[i]`` is the first after the
    i-th covered passage. Texts without such passages are left out.
    """
    found = stored(_document_paths(docs, window).withColumn("path", F.monotonically_increasing_id()), "paths")
    common = stored(found.groupBy("marker").count().where("count > 1").select("marker"), "common-markers")
    found = stored(found.join(small_side(common, 24), "marker", "left_semi"), "paths-with-common-markers")
    content = ["first", "second"]
    kinds = found.groupBy(*content).agg(F.count("*").alias("copies"), F.min("path").alias("path"), F.min("marker").alias("marker"))
    kinds = stored(kinds, "kinds-of-paths")
    branching = stored(kinds.groupBy("marker").count().where("count > 1").select("marker"), "branching-markers")
    opened = kinds.join(small_side(branching, 24), "marker", "left_semi").select("path", F.least("copies", F.lit(2)).cast("int").alias("copies"))
    opened = found.select(*SOURCE, "start", "edges", "path").join(small_side(stored(opened, "opened"), 32), "path")
    masks = stored(_shared_edges(docs, opened, window), "shared-edges")
    copied = stored(kinds.where("copies > 1").select(*content), "repeated-paths")
    every = F.expr("shiftleft(1L, edges) - 1").alias("mask")
    whole = found.join(small_side(copied, 32), content, "left_semi").select(*SOURCE, "start", every)
    return _word_runs(whole.union(found.join(small_side(masks, 32), "path").select(*SOURCE, "start", "mask")), window)


def cut_words(text: str, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[str, int, int]:
    """The words outside some runs joined by one space, the number of words, and that of removed ones."""
    words = split_words(text)
    if starts is None:
        return b" ".join(words).decode(), len(words), 0
    kept = [word for start, end in zip([0, *ends], [*starts, len(words)]) for word in words[start:end]]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word within a run of ``window`` words that also starts anywhere else.

    All copies go, the first one too. Returns one row per row of ``docs``
    (``doc_id``, ``text``): doc_id, text (the kept words joined by one space),
    n_words before and n_removed. A null text counts as empty. Rows that repeat
    a text are copies of each other, also under one id or none.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).alias("version"))
    cuts = stored(repeated_passages(docs.drop("doc_id"), window), "passages")
    joined = docs.join(small_side(cuts, F.size("starts") * 8 + 100), SOURCE, "left")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(cut_words, text, starts, ends), columns=["text", "n_words", "n_removed"])

    return joined.select("doc_id", cut("text", "starts", "ends").alias("cut")).select("doc_id", "cut.*")
