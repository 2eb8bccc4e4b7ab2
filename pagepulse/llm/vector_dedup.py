"""Find near-duplicate embeddings by exact comparison within cells of similar vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.components import connected_components
from pagepulse.llm.storage import small_side, stored

COSINE = 0.9
#: Vectors per cell on average, and the most cells.
CELL_ROWS, MAX_CELLS = 8000, 4096
#: Vectors that the cells are fitted on, at most.
TRAINING_ROWS = 50_000
#: Vectors on each side of a block of cosines.
BLOCK = 4000
#: Rows of a block whose cosines are held at once.
STRIP = 256


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of cells of unit vectors, by Lloyd's rounds from random vectors."""
    random = np.random.default_rng(0)
    centres = units[random.choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(units, -(-len(units) // 4096))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells_in_reach(units: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table of the cells that can hold vectors with a cosine of ``least`` or more.

    Two cells meet in the plane halfway between their centres. A vector within
    the angle of ``least`` can only lie beyond a plane that is no further away
    than that angle, so no link between cells is missed.
    """
    near = units @ centres.T
    own = near.argmax(axis=1)
    apart = np.linalg.norm(centres[own][:, None] - centres[None], axis=2) if len(centres) < 64 else np.sqrt(np.maximum(2 - 2 * (centres @ centres.T), 0))[own]
    reach = near[np.arange(len(units)), own][:, None] - near <= (1 - least**2) ** 0.5 * apart + 1e-9
    return own, reach


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of unit vectors with a cosine of at least ``least`` in double precision.

    Single precision finds the pairs that come close, which are few as a rule.
    """
    short, found = right.T.astype(np.float32), []
    for start in range(0, len(left), STRIP):
        strip = left[start : start + STRIP]
        rows, columns = np.nonzero(strip.astype(np.float32) @ short >= least - 1e-3)
        if len(rows) > 20 * STRIP:
            rows, columns = np.nonzero(strip @ right.T >= least)
        else:
            alike = np.einsum("ij,ij->i", strip[rows], right[columns]) >= least
            rows, columns = rows[alike], columns[alike]
        found.append(((rows + start).astype(np.int32), columns.astype(np.int32)))
    return tuple(np.concatenate(x) for x in zip(*found))


def compare_blocks(left: pd.DataFrame, right: pd.DataFrame, least: float) -> pd.DataFrame:
    """Count links between two blocks of a cell, and name the smallest id that they lead to.

    Vectors of the cell stand on both sides, so each counts its links on the
    left. A visitor stands on the left only, and its links count for both ends.
    """
    units = [np.stack([np.frombuffer(x) for x in side["unit"]]) for side in (left, right)]
    ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
    rows, columns = linked_pairs(*units, least)
    visits = left["visitor"].to_numpy()[rows]
    links = np.bincount(rows, right["copies"].to_numpy()[columns], len(ids))
    back = np.bincount(columns[visits], left["copies"].to_numpy()[rows[visits]], len(others))
    mine, theirs = ids.copy(), others.copy()
    while True:
        before = mine.copy(), theirs.copy()
        np.minimum.at(mine, rows, theirs[columns])
        np.minimum.at(theirs, columns, mine[rows])
        if (mine == before[0]).all() and (theirs == before[1]).all():
            break
    found = pd.DataFrame({"vec_id": [*ids, *others], "links": [*links, *back], "root": [*mine, *theirs]})
    return found[(found["links"] > 0) | (found["root"] < found["vec_id"])]


def cell_centres(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of the vectors, the number of its first cell and the centres of its cells."""
    found, cells = {}, 0
    for length, count in sorted(vectors.groupBy(F.size("embedding")).count().collect()):
        centres = np.eye(1, length)
        if count > CELL_ROWS:
            alike = vectors.where(F.size("embedding") == length).orderBy("hash", "check")
            training = alike.limit(TRAINING_ROWS).select("embedding").toPandas()["embedding"]
            centres = spherical_kmeans(_units(training), min(MAX_CELLS, -(-count // CELL_ROWS)))
        found[length] = cells, centres
        cells += len(centres)
    return found


def near_duplicate_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """Link embeddings (``vec_id``, ``embedding``) with a cosine of at least ``least``, a positive number.

    Returns vec_id, n_links (other rows linked to it), component_id (the smallest
    id that links lead to) and kept, one row per row. Vectors that are null,
    empty, zero, or hold null or non-finite numbers link with nothing. Vectors of
    different lengths don't link. Neither do rows without an id, which have no
    component and are kept.
    """
    rows = stored(
        vectors.select(
            "vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
            F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("check"),
        ),
        "vectors",
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    # Equal vectors are compared once, however many there are.
    distinct = stored(
        usable.groupBy("hash", "check").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    centres = cell_centres(distinct)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                part = whole.iloc[start : start + 1000]
                for length, batch in part.groupby(part["embedding"].str.len()):
                    units = _units(batch["embedding"])
                    first, known = centres[length]
                    own, reach = cells_in_reach(units, known, least)
                    # Of two cells that links can join, vectors of the first visit the second.
                    cells = [np.flatnonzero(x[home:]) + home + first for x, home in zip(reach, own)]
                    data = {"unit": [x.tobytes() for x in units], "own": own + first, "cells": cells}
                    yield pd.DataFrame({"vec_id": batch["vec_id"], "copies": batch["copies"], **data})

    assigned = stored(distinct.select("vec_id", "copies", "embedding").mapInPandas(assign, "vec_id long, copies long, unit binary, own int, cells array<int>"), "cells")
    # At most one row per cell, and cells are bounded.
    visits = assigned.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("lefts"))
    homes = assigned.groupBy(F.col("own").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rights"))
    blocks = F.broadcast(visits.join(homes, "cell"))
    block_of = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = assigned.withColumn("cell", F.explode("cells")).join(blocks, "cell").select(
        "cell", "vec_id", "copies", "unit", (F.col("cell") != F.col("own")).alias("visitor"),
        block_of(F.col("lefts")).alias("left"), every("rights").alias("right"),
    )
    right = assigned.withColumn("cell", F.col("own")).join(blocks, "cell").select(
        "cell", "vec_id", "copies", "unit", every("lefts").alias("left"), block_of(F.col("rights")).alias("right")
    )
    right = right.toDF(*right.columns)  # columns of its own: both sides come from one table
    keys = ["cell", "left", "right"]

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return compare_blocks(a, b, least) if len(a) and len(b) else pd.DataFrame({"vec_id": [], "links": [], "root": []})

    compared = stored(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "vec_id long, links long, root long"), "compared-vectors")
    components = connected_components(compared.select("vec_id", "root"))
    # Each vector has met itself once.
    links = compared.groupBy(F.col("vec_id").alias("first_id")).agg((F.sum("links") - 1).alias("n_links"))
    classes = (
        distinct.select("hash", "check", F.col("vec_id").alias("first_id"))
        .join(links, "first_id")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("hash", "check", "n_links", F.coalesce("component", "first_id").alias("component"))
    )
    component_id = F.coalesce("component", "vec_id")
    linked = F.when(F.col("vec_id").isNotNull(), F.col("n_links"))
    return (
        rows.select("vec_id", "hash", "check")
        .join(small_side(stored(classes, "vector-classes"), 80), ["hash", "check"], "left")
        .select("vec_id", F.coalesce(linked, F.lit(0)).alias("n_links"), F.when(F.col("vec_id").isNotNull(), component_id).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
