"""How filters of documents interact: what each removes, alone and after others, in every order.

Each document gets a mask of the filters it fails. Counts of masks add up over
any order of filters, so the documents are read once however many orders there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.storage import small_side, stored

#: Counters of the Bloom filter for each text, and counters that a text raises.
COUNTERS_PER_TEXT, RAISED = 16, 2
#: Counters in a row of the merged filter: 64 words of 64 bits.
BLOCK = 64 * 64
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_filters(text: Column) -> dict[str, Column]:
    """Common filters of documents by name, true where a text fails: A short, B repetitive, C shouting, D markup."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    capitals = F.char_length(text) - F.char_length(F.translate(text, UPPER, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def possible_repeats(rows: DataFrame) -> DataFrame:
    """The fingerprints of texts that a counting Bloom filter can't tell to be unique.

    Every task counts its own rows, and the shuffle merges the counts. The filter
    grows with the rows. Its blocks are rows of a table themselves, so it can be
    joined where it is too large to broadcast.
    """
    blocks = F.lit(max(1, -(-rows.count() * COUNTERS_PER_TEXT // BLOCK)))
    rows = rows.select("fingerprint", F.pmod("fingerprint", blocks).alias("block"))
    # A text's counters lie in one block and differ from each other.
    place = F.pmod(F.xxhash64("fingerprint"), F.lit(BLOCK)).cast("int")
    step = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.lit(BLOCK // RAISED - 1)).cast("int") + 1
    counters = [(place + i * step) % BLOCK for i in range(RAISED)]
    counts = rows.select("block", F.explode(F.array(*counters)).alias("counter")).groupBy("block", "counter").count()
    words = counts.where("count > 1").groupBy("block", F.expr("counter div 64").cast("int").alias("word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, counter % 64)")).alias("bits"))
    merged = words.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    raised_again = F.lit(True)
    for counter in counters:
        word = F.coalesce(F.try_element_at("words", (counter / 64).cast("int")), F.lit(0).cast("long"))
        raised_again &= F.getbit(word, counter % 64) == 1
    filter_blocks = small_side(stored(merged, "bloom-filter"), F.size("words") * 12 + 64)
    return rows.join(filter_blocks, "block").where(raised_again).select("fingerprint").distinct()


def mask_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: str) -> DataFrame:
    """Documents by ``part`` and ``mask``: n, and how many are labelled good and toxic.

    Bit i of the mask stands for the i-th filter, and the bit after the last
    one for a text that a smaller doc_id has too.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text"))
    docs = docs.withColumn("fingerprint", F.xxhash64("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = stored(docs.select("doc_id", "part", "fingerprint", digest, mask.alias("mask")), "filter-masks")
    suspects = stored(possible_repeats(rows), "possible-repeats")
    repeated = (
        docs.join(small_side(suspects, 24), "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 AND first_id IS NOT NULL")
        .select(digest, "first_id")
    )
    rows = rows.join(small_side(stored(repeated, "repeated-texts"), 80), "digest", "left")
    repeats = F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_id")))
    flags = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return (
        rows.select("doc_id", "part", (F.col("mask") + F.when(repeats, 1 << len(filters)).otherwise(0)).alias("mask"))
        .join(flags, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: dict[str, Column], duplicates: str = "E", part: str = "source"
) -> DataFrame:
    """What each filter removes at each step of every order of the filters, for each part of the documents.

    ``filters`` maps one letter each to a condition on ``text`` that is true
    where it fails; the filter ``duplicates`` removes documents whose text a smaller
    doc_id has anywhere. Returns part, filter_order, step (from 1), kept, removed, redundant
    (failing, but removed before), unique_fails (failing nothing else),
    good_lost and toxic_lost (removed here, by their labels), and shapley: what
    the filter removes, summed over all orders.

    Null texts and parts count as empty. A row without an id counts as a repeat
    if any row with one has its text. Of several labels of a document the
    highest count. Without documents there are no rows.
    """
    names = [*filters, duplicates]
    counts = mask_counts(docs, labels, filters, part)
    # At most two to the power of the number of filters, for each part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    orders = F.split(F.lit(" ".join("".join(order) for order in permutations(sorted(names)))), " ")
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(names))))
    rows = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", steps)
    bits = F.transform(F.split("filter_order", ""), lambda name: F.pow(F.lit(2), F.position(name, F.lit("".join(names))) - 1).cast("int"))
    rows = rows.withColumn("bits", bits).select(
        "part", "filter_order", "step", "masks", F.get("bits", F.col("step") - 1).alias("own"),
        F.aggregate(F.slice("bits", 1, F.col("step") - 1), F.lit(0), lambda x, bit: x + bit).alias("earlier"),
    )

    def total(condition, value=lambda m: m["n"]) -> Column:
        return F.aggregate(F.filter("masks", lambda m: condition(m["mask"])), F.lit(0).cast("long"), lambda x, m: x + value(m))

    own, earlier = F.col("own"), F.col("earlier")
    fails = lambda mask: mask.bitwiseAND(own) != 0
    left = lambda mask: mask.bitwiseAND(earlier) == 0
    here = lambda mask: fails(mask) & left(mask)
    # A document that fails k filters is removed by each of them in one k-th of all orders.
    share = lambda m: (m["n"] * factorial(len(names)) / F.bit_count(m["mask"])).cast("long")
    return rows.select(
        "part", "filter_order", "step",
        total(lambda mask: left(mask) & ~fails(mask)).alias("kept"),
        total(here).alias("removed"),
        total(lambda mask: fails(mask) & ~left(mask)).alias("redundant"),
        total(lambda mask: mask == own).alias("unique_fails"),
        total(here, lambda m: m["good"]).alias("good_lost"),
        total(here, lambda m: m["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )
