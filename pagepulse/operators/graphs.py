"""Groups of things that links hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.session import work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """The first node, in sort order, that each linked node reaches: ``node`` and ``first``.

    ``links`` has two columns of one type, in any order. In each round a node
    takes the first node that it or a neighbour knows of, and then what that one knows,
    so known distances double. Every round is stored, and reads only the round before.
    """
    spark, base = links.sparkSession, work_dir(links.sparkSession, "groups")
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node IS NOT NULL AND other IS NOT NULL")
    both.union(both.select("other", "node")).distinct().write.parquet(f"{base}/links")
    both = spark.read.parquet(f"{base}/links")
    both.groupBy("node").agg(F.least("node", F.min("other")).alias("first")).write.parquet(f"{base}/round=0")
    changed, done = True, 0
    while changed:
        known = spark.read.parquet(f"{base}/round={done}")
        heard = both.join(known.select(F.col("node").alias("other"), "first"), "other").groupBy("node").agg(F.min("first").alias("heard"))
        nearer = known.join(heard, "node").select("node", F.col("first").alias("old"), F.least("first", "heard").alias("via"))
        further = nearer.join(known.select(F.col("node").alias("via"), F.col("first").alias("beyond")), "via")
        done += 1
        further.select("node", F.least("via", "beyond").alias("first"), "old").write.parquet(f"{base}/round={done}")
        changed = not spark.read.parquet(f"{base}/round={done}").where("first <> old").isEmpty()
    return spark.read.parquet(f"{base}/round={done}").select("node", "first")
