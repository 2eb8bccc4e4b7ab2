"""Find near-duplicate texts by weighted sampling of their five-word shingles.

Improved consistent weighted sampling draws the same shingle from two texts with
a probability equal to their weighted Jaccard similarity. Texts that agree on a
whole band of draws meet in a bucket, where their similarity is computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.components import connected_components
from pagepulse.llm.encoding import slices
from pagepulse.llm.storage import small_side, stored
from pagepulse.llm.totals import corpus_totals

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts with a similarity of 0.8 share a band with a probability of 0.9998.
BANDS, BAND_DRAWS = 16, 4
#: Document frequencies are counted, and random numbers drawn, per hash of a shingle.
FREQUENCIES = 1 << 18
DRAW_ROWS = 1 << 14
#: Texts compared in one task; larger buckets are cut into blocks.
BLOCK = 1000
CACHE_WORDS = 300_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembering those seen before."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHE_WORDS:
            self[word] = value
        return value


#: Kept by each worker between tasks.
HASHES = WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's runs of five words, and how often each occurs.

    Letter case and white space don't count. A text of fewer words is one
    shingle, and one without words has none.
    """
    words = np.array(list(map(HASHES.__getitem__, (text or "").lower().split())), np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words, words.astype(np.int64)
    hashes = words[: len(words) - width + 1]
    for k in range(1, width):
        hashes = _mixed(hashes) + words[k : len(words) - width + 1 + k]
    return np.unique(_mixed(hashes), return_counts=True)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The weight of shingles by hash, from the number of documents that hold them.

    Weights run from 0.75 for what every document holds to 1 for the rarest, so
    that common passages count less, but copies of a text stay alike however
    many there are.
    """

    def add(totals: np.ndarray, batch: pd.DataFrame) -> None:
        for text in batch["text"]:
            np.add.at(totals, (shingles(text)[0] % np.uint64(FREQUENCIES)).astype(np.int64), 1)
        totals[-1] += len(batch)

    totals = corpus_totals(docs.select("text"), FREQUENCIES + 64, add)
    rarity = np.log(max(totals[-1], 1) / np.clip(totals[:FREQUENCIES], 1, max(totals[-1], 1)))
    return (0.75 + 0.25 * rarity / max(rarity.max(), 1e-9)).astype(np.float32)


def weigh(hashes: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF weights, with the logarithm of the count."""
    return ((1 + np.log(counts)) * weights[(hashes % np.uint64(FREQUENCIES)).astype(np.int64)]).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Random numbers of the sampling scheme: r and ln c with their Gamma(2, 1) laws, and b from 0 to 1."""
    random, shape = np.random.default_rng(0), (DRAW_ROWS, BANDS * BAND_DRAWS)
    r, log_c = random.gamma(2, size=shape), np.log(random.gamma(2, size=shape))
    return tuple(x.astype(np.float32) for x in (r, 1 / r, log_c - r, random.random(shape)))


def band_keys(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key per band: a hash of the shingles drawn and of their sampled weights."""
    r, inverse, log_c, b = _draws()
    best = None
    for start in range(0, len(hashes), DRAW_ROWS):  # long texts in parts, to bound memory
        part = hashes[start : start + DRAW_ROWS]
        rows = (part >> np.uint64(40)).astype(np.int64) % DRAW_ROWS
        level = np.floor(np.log(weights[start : start + DRAW_ROWS])[:, None] * inverse[rows] + b[rows])
        score = log_c[rows] - r[rows] * (level - b[rows])
        first = score.argmin(axis=0)
        columns = np.arange(score.shape[1])
        drawn = part[first] + _mixed(level[first, columns].astype(np.int64).view(np.uint64))
        found = score[first, columns], drawn
        best = found if best is None else tuple(np.where(found[0] < best[0], x, y) for x, y in zip(found, best))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for draws in best[1].reshape(BANDS, BAND_DRAWS).T:
        keys = _mixed(keys) + draws
    return _mixed(keys).view(np.int64)


def similar_groups(texts: list[tuple[np.ndarray, np.ndarray]], least: float) -> np.ndarray:
    """Number the groups of texts that links of a similarity of at least ``least`` hold together.

    A link is a weighted Jaccard similarity. A text is only compared with those
    that no group has taken yet: links within a group change nothing, so large
    groups cost little more than small ones.
    """
    lengths = np.array([len(h) for h, _ in texts])
    hashes, weights = (np.concatenate(x) for x in zip(*texts))
    names, hashes = np.unique(hashes, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    totals = np.add.reduceat(weights, starts[:-1])
    groups, own = np.full(len(texts), -1), np.zeros(len(names), np.float32)
    free = np.arange(len(texts))
    for seed in range(len(texts)):
        if groups[seed] >= 0:
            continue
        groups[seed], waiting = seed, [seed]
        free = free[free != seed]
        while waiting and len(free):
            at = waiting.pop()
            mine = slice(starts[at], starts[at + 1])
            own[hashes[mine]] = weights[mine]
            places = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in free])
            edges = np.concatenate([[0], np.cumsum(lengths[free])[:-1]])
            theirs = own[hashes[places]]
            shared = np.add.reduceat(np.minimum(theirs, weights[places]), edges)
            own[hashes[mine]] = 0
            alike = shared >= least * (totals[at] + totals[free] - shared)
            groups[free[alike]] = seed
            waiting += free[alike].tolist()
            free = free[~alike]
    return groups


def _link(members: DataFrame, texts: DataFrame, keys: list[str], least: float) -> DataFrame:
    """Link the similar texts of each group of ``members`` to the smallest id among them."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id")
        arrays = [(np.frombuffer(h, np.uint64), np.frombuffer(w, np.float32)) for h, w in zip(group["hashes"], group["weights"])]
        roots = group["doc_id"].to_numpy()[similar_groups(arrays, least)]
        return pd.DataFrame({"bucket": group["bucket"], "doc_id": group["doc_id"], "root": roots})

    return members.join(texts, "doc_id").groupBy(*keys).applyInPandas(link, "bucket long, doc_id long, root long")


def similar_links(members: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Links that hold together all similar texts which share a bucket.

    ``members`` has bucket, doc_id, and the bucket's size and smallest id
    (``hub``). A bucket of more than ``BLOCK`` texts is cut into blocks that all
    hold its hub. Texts that a block ties to the hub are in one group, so links
    between them are settled. The others are then compared with every block.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    in_block = lambda count: F.pmod(F.xxhash64("doc_id"), count).cast("int")
    everywhere = lambda count: F.sequence(F.lit(0), count - 1)
    cut = members.withColumn(
        "block", F.explode(F.when(F.col("doc_id") == F.col("hub"), everywhere(blocks)).otherwise(F.array(in_block(blocks))))
    )
    links = stored(_link(cut, texts, ["bucket", "block"], least), "similar-texts")

    large = members.where(F.col("size") > BLOCK)
    loose = stored(
        links.join(large.select("bucket", "doc_id", "hub", "size"), ["bucket", "doc_id"]).where("root != hub").select("bucket", "doc_id", "size"),
        "loose-texts",
    )
    if loose.isEmpty():
        return links.select("doc_id", "root")
    parts = loose.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    loose = loose.join(parts, "bucket").select(
        "bucket", "doc_id", in_block(F.col("parts")).alias("part"), F.explode(everywhere(blocks)).alias("block")
    )
    against = large.join(parts, "bucket").select(
        "bucket", "doc_id", F.explode(everywhere(F.col("parts"))).alias("part"), in_block(blocks).alias("block")
    )
    more = _link(loose.union(against), texts, ["bucket", "part", "block"], least)
    return links.union(more).select("doc_id", "root")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Group documents (``doc_id``, ``text``) by the weighted Jaccard similarity of their five-word shingles.

    Returns doc_id, class_id (the smallest id of the group) and kept, one row per
    row of ``docs``. Groups are held together by links, so two members may be
    less similar than ``least``. A document without words, or without an id, is
    alone in its group; one without an id has no class_id and is kept. Rows that
    repeat an id are one document.
    """
    weights = shingle_weights(docs)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for text in batch["text"]:
                hashes, counts = shingles(text)
                content = xxhash.xxh3_128_digest(" ".join(text.lower().split())) if len(hashes) else None
                rows.append((content, band_keys(hashes, weigh(hashes, counts, weights)) if len(hashes) else None))
            yield pd.DataFrame(rows, columns=["content", "bands"]).assign(doc_id=batch["doc_id"].array)

    def weighted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = [shingles(text) for text in batch["text"]]
            data = {"hashes": [h.tobytes() for h, _ in found], "weights": [weigh(h, c, weights).tobytes() for h, c in found]}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **data})

    texts = docs.select("doc_id", "text")
    sampled = stored(texts.mapInPandas(sample, "content binary, bands array<long>, doc_id long"), "bands")
    # Equal texts are one from here on: the smallest id stands for all.
    groups = sampled.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content")
    distinct = stored(groups.agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "distinct-texts")
    banded = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("hub"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"))
        .where("size > 1")
        # Close copies share most bands; one bucket of the same texts is enough.
        .groupBy("size", "hub", "members")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )
    members = stored(banded.join(buckets, "bucket"), "bucket-members")
    candidates = stored(members.select("doc_id").distinct(), "candidates")
    found = texts.join(small_side(candidates, 40), "doc_id", "left_semi").mapInPandas(weighted, "doc_id long, hashes binary, weights binary")
    links = similar_links(members, stored(found, "weighted-shingles"), least)

    classes = connected_components(links)
    copies = distinct.where("copies > 1").select("content", F.col("doc_id").alias("first_id"))
    class_id = F.coalesce("component", "first_id", "doc_id")
    return (
        sampled.select("doc_id", "content")
        .join(copies, "content", "left")
        .join(classes, F.coalesce("first_id", "doc_id") == F.col("node"), "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), class_id).alias("class_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )
