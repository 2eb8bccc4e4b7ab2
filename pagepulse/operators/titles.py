"""What people write about: the most frequent phrases in page titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.time import REPORT_HOURS
from pagepulse.functions.unicode_text import composed_lower, is_ascii
from pagepulse.operators.rolling import leading_totals
from pagepulse.sources.storage import kept_until_exit

TOP_PHRASES = 20


def phrases(title: Column) -> Column:
    """The distinct pairs of successive words of a title without its namespace."""
    name = F.when(F.contains(title, F.lit(":")), F.expr("substring(title, locate(':', title) + 1)")).otherwise(title)
    words = F.filter(F.split(name, "_"), lambda word: word != "")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(following, words, lambda second, first: F.when(second.isNotNull(), F.concat(first, F.lit(" "), second)))
    return F.array_compact(F.array_distinct(pairs))


def hourly_phrases(resolved: DataFrame) -> DataFrame:
    """Rows per hour and phrase: ``(event_hour, phrase, n)``. Letter case and Unicode form do not matter."""
    titles = resolved.where(F.col("title").isNotNull()).select("event_hour", "title")
    # Plain ASCII is composed already, and most titles never leave the JVM.
    plain = titles.where(is_ascii(F.col("title"))).select("event_hour", F.lower("title").alias("title"))
    others = titles.where(~is_ascii(F.col("title"))).select("event_hour", composed_lower("title").alias("title"))
    found = plain.unionByName(others).select("event_hour", F.explode(phrases(F.col("title"))).alias("phrase"))
    return found.groupBy("event_hour", "phrase").agg(F.count(F.lit(1)).alias("n"))


def top_title_phrases(resolved: DataFrame, starts: DataFrame, k: int = TOP_PHRASES, hours: int = REPORT_HOURS) -> DataFrame:
    """The ``k`` phrases that most titles of each window have: ``(time_start, time_end, phrase_rank, phrase, page_count)``.

    Rows are counted per hour and phrase; the hours of a phrase are added up where they lie.
    """
    counts = kept_until_exit(hourly_phrases(resolved), "hourly-phrases")
    totals = leading_totals(counts, ["phrase"], starts, k, hours)
    in_window = Window.partitionBy("time_start", "time_end").orderBy(F.desc("page_count"), "phrase")
    ranked = totals.withColumn("phrase_rank", F.row_number().over(in_window)).where(F.col("phrase_rank") <= k)
    return ranked.select("time_start", "time_end", "phrase_rank", "phrase", "page_count")
