"""Key resolution of the append-only fact table.

The fact table is written at least once: replayed micro-batches and batches
written twice append the same rows again, and a later write for a store key
replaces the earlier one when the table is read. ``latest_by_key`` applies that
rule: per key, the row with the greatest ``ingest_batch`` wins, then the
greatest ``event_id`` (null lowest).

At scale this is one hash shuffle on the key. The key is fine-grained (an
hour, a second and a page id), so no key is hot even when one user or site
is. Predicates on key columns (such as a report window on ``event_hour``) are
pushed below the resolution by Catalyst and reach the Parquet scan; all other
predicates must stay above it, or superseded rows would come back. Passing
``columns`` prunes the shuffle to what the caller needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.schemas import STORE_KEY

_RANK = "_key_rank"


#: Later writes have a greater batch; within a batch the greater event id wins.
WRITE_ORDER = ("ingest_batch", "event_id")


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str] = STORE_KEY,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = WRITE_ORDER,
) -> DataFrame:
    """One row per store key, the last write winning: the greatest in ``order``, null lowest.

    ``columns`` limits the output to the keys, the columns of ``order``
    and those columns; they also break remaining ties, so the kept row does not
    depend on input order. Without ``columns`` every column is kept and
    compared.
    """
    keys = list(keys)
    fixed = keys + list(order)
    if columns is None:
        rest = [c for c in df.columns if c not in fixed]
    else:
        rest = [c for c in columns if c not in fixed]
        df = df.select(*fixed, *rest)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in (*order, *rest)])
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def key_collisions(df: DataFrame, keys: Sequence[str] = STORE_KEY) -> DataFrame:
    """Store keys written by two or more distinct events.

    A version is a distinct ``(event_id, domain, title, user_id, user_name,
    is_bot)``. One map-side combined pass over the log finds the keys whose
    smallest and largest version differ, the few that collide; only their
    rows are then counted into versions and keys. The winner comes from the
    same ordering as ``latest_by_key``, carried as a struct maximum.
    """
    keys = list(keys)
    version_cols = ["event_id", "domain", "title", "user_id", "user_name", "is_bot"]
    version = F.struct(*version_cols)
    spread = df.groupBy(*keys).agg(F.min(version).alias("lo"), F.max(version).alias("hi"))
    colliding = spread.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(*keys)
    df = df.join(colliding, keys, "left_semi")
    # The greatest (batch, has event id, event id) is the row key resolution keeps.
    rank = F.struct(
        F.col("ingest_batch"), F.col("event_id").isNotNull().alias("has_id"), F.col("event_id").alias("eid")
    )
    versions = df.groupBy(*keys, *version_cols).agg(F.count(F.lit(1)).alias("rows"), F.max(rank).alias("best"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.array_sort(F.collect_set("domain")).alias("domains"),
        F.max("best").alias("best"),
    )
    return per_key.where(F.col("version_count") >= 2).select(
        *keys,
        "row_count",
        "version_count",
        "domains",
        F.col("best.eid").alias("winner_event_id"),
    )


def latest_matching(
    df: DataFrame,
    predicate: Column,
    keys: Sequence[str] = STORE_KEY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Resolved rows that satisfy a predicate on non-key columns.

    A resolved row that matches has a key with at least one matching row, so
    only those keys need resolving. The matching keys are found with the
    predicate pushed into the scan; the log is then semi-joined to them, and
    adaptive execution broadcasts the key set when it measures small. A
    selective lookup (one user, one site) then shuffles only its own keys
    instead of the whole log. The predicate is applied again after resolution,
    because the winning row of a key may not match.
    """
    keys = list(keys)
    candidates = df.where(predicate).select(*keys).distinct()
    scoped = df.join(candidates, keys, "left_semi").select(*df.columns)
    return latest_by_key(scoped, keys, columns).where(predicate)


def latest_for_keys(
    df: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str] = STORE_KEY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Resolved rows restricted to ``wanted`` values of some key columns (such as hours or page ids).

    Every row of a store key shares its key columns, so cutting the log to
    the wanted values before resolving is exact, and only those rows are
    shuffled. ``wanted`` is small (distinct hours or ids); adaptive execution
    broadcasts it when it measures small.
    """
    on = [c for c in wanted.columns]
    if not set(on) <= set(keys):
        raise ValueError(f"{on} are not all store key columns")
    scoped = df.join(wanted.distinct(), on, "left_semi").select(*df.columns)
    return latest_by_key(scoped, keys, columns)
