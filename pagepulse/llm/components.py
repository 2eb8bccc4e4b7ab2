"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.where("high > low").union(lowest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node`` and ``component``.

    ``links`` has two columns of ids in any order. Each round joins the links
    with one row per node, and the rounds grow with the logarithm of the longest
    path. Nodes without links, and those that are their component's smallest,
    are left out.
    """
    a, b = links.columns
    state = lambda table: table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = stored(links, "links"), None
    while (now := state(links)) != before:
        links, before = stored(_small_star(_large_star(links)), "links"), now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
