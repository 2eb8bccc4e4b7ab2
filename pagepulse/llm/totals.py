"""Sums of one fixed-size array over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLOCKS = 64


def corpus_totals(rows: DataFrame, size: int, add: Callable[[np.ndarray, pd.DataFrame], None]) -> np.ndarray:
    """Let ``add`` count each batch into an array of ``size`` numbers, and sum the arrays of all tasks.

    The size is a multiple of ``BLOCKS``. Blocks of the arrays are summed in
    parallel, so the caller receives one array however many rows there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(size)
        for batch in batches:
            add(totals, batch)
        yield pd.DataFrame({"block": range(BLOCKS), "sums": [x.astype("<f4").tobytes() for x in np.split(totals, BLOCKS)]})

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"], batch["sums"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(data, "<f4").astype(float)
        yield pd.DataFrame({"block": list(sums), "sums": [x.tobytes() for x in sums.values()]})

    schema = "block int, sums binary"
    blocks = rows.mapInPandas(count, schema).repartition("block").mapInPandas(combine, schema).collect()
    totals = np.zeros((BLOCKS, size // BLOCKS))
    for block, data in blocks:
        totals[block] = np.frombuffer(data)
    return totals.ravel()
