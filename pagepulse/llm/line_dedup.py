"""Remove long lines that recur across documents, such as boilerplate and licences.

Only hashes of lines are shuffled. What comes back for a document is a list of
the runs of lines to keep, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.storage import small_side, stored

MIN_CHARS = 40
MIN_DOCS = 5
#: A line found more often has its documents counted apart, as do at most ``MOST_HOT`` of the commonest lines.
HOT_LINES, MOST_HOT = 5000, 100_000
#: How many of such a line's occurrences a sample holds on average.
SAMPLED = 50
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without outer blanks, with A-Z in lower case and other letters as they are."""
    key = F.btrim(line, F.lit(BLANKS))
    # lower() changes only A-Z in pure ASCII, and is much faster there.
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line: its document, position and two independent hashes of its key."""
    return (
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
        .where(F.char_length("line") >= min_chars)
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "version", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))
    )


def _hot_hashes(lines: DataFrame) -> DataFrame:
    """Hashes of lines so common that no task should take all their occurrences.

    A sample finds them. It decides only how a line is counted, so a line near
    the limit may go either way.
    """
    limit = max(HOT_LINES, lines.count() // MOST_HOT)
    sample = lines.sample(min(1.0, SAMPLED / limit), seed=0)
    return stored(sample.groupBy("hash").count().where(F.col("count") >= SAMPLED // 2).select("hash"), "hot-lines")


def recurring_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Find the lines to drop: long lines found in at least ``min_docs`` documents.

    A line's last document by id keeps it, every other one loses it. Returns
    doc_id, version (a hash of the text, which tells rows that repeat an id
    apart), n_dropped and keep_runs, an array of (start, length) with 1-based
    starts, for the documents that lose lines. Rows without an id count as one
    document, which comes after all others.
    """
    lines = stored(_long_lines(docs, min_chars), "line-hashes")
    hot = _hot_hashes(lines)

    # A task streams a range of hashes, each hash's lines from the last document to the first.
    order = [F.desc_nulls_last("doc_id"), F.asc("position")]
    ranged = (
        lines.join(F.broadcast(hot), "hash", "left_anti")
        .repartitionByRange("hash", "check")
        .sortWithinPartitions("hash", "check", *order)
    )
    by_line = Window.partitionBy("hash", "check")
    first = F.first("doc_id").over(by_line.orderBy(*order))
    usual = (
        ranged.withColumn("keeper", first)
        .withColumn("nth_doc", F.dense_rank().over(by_line.orderBy(F.desc_nulls_last("doc_id"))))
        .withColumn("docs", F.max("nth_doc").over(by_line))
    )
    dropped = usual.where((F.col("docs") >= min_docs) & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
    columns = ["doc_id", "version", "position"]
    dropped = dropped.select(columns)
    if not hot.isEmpty():
        # Few hashes with very many lines each: count them with partial sums, and leave the lines where they are.
        hot_lines = lines.join(F.broadcast(hot), "hash", "left_semi")
        totals = (
            hot_lines
            .groupBy("hash", "check")
            .agg(F.count_distinct(F.struct("doc_id")).alias("docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("docs") >= min_docs)
        )
        hot_lines = hot_lines.join(F.broadcast(totals), ["hash", "check"])
        dropped = dropped.union(hot_lines.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).select(columns))

    # Rows that repeat both id and text report each position several times.
    positions = F.array_sort(F.collect_set("position"))
    cuts = F.concat(F.array(F.lit(-1)), F.col("positions"))
    ends = F.concat(F.col("positions"), F.array(F.lit(2**31 - 1)))
    runs = F.zip_with(cuts, ends, lambda cut, end: F.struct((cut + 2).alias("start"), (end - cut - 1).alias("length")))
    return (
        dropped.groupBy("doc_id", "version")
        .agg(positions.alias("positions"))
        .select("doc_id", "version", F.size("positions").alias("n_dropped"), F.filter(runs, lambda r: r["length"] > 0).alias("keep_runs"))
    )


def drop_recurring_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents without their recurring lines, and n_lines and n_dropped for each.

    All columns and rows of ``docs`` stay; columns named n_lines or n_dropped
    are replaced. A document that loses no line keeps its text as it is, null
    included. One that loses all lines has an empty text.
    """
    runs = stored(recurring_lines(docs, min_chars, min_docs), "keep-runs")
    lines = text_lines(docs["text"])
    kept = F.array_join(F.flatten(F.transform(runs["keep_runs"], lambda r: F.slice(lines, r["start"], r["length"]))), "\n")
    same = docs["doc_id"].eqNullSafe(runs["doc_id"]) & (F.xxhash64(docs["text"]) == runs["version"])
    new = {
        "text": F.when(runs["keep_runs"].isNull(), docs["text"]).otherwise(kept),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(runs["n_dropped"], F.lit(0)).cast("long"),
    }
    columns = {name: docs[name] for name in docs.columns} | new
    joined = docs.join(small_side(runs, F.size("keep_runs") * 32 + 64), same, "left")
    return joined.select(*[column.alias(name) for name, column in columns.items()])
