"""Batches of texts cut to a size that fits a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

#: Characters of a part unless told otherwise, not counting its last text.
PART_CHARS = 4 << 20


def by_length(batches: Iterator[pd.DataFrame], most: int | None = None) -> Iterator[pd.DataFrame]:
    """The batches in parts of about ``most`` characters of text; a longer text is a part by itself."""
    most = most or PART_CHARS
    for batch in batches:
        lengths = batch["text"].str.len()
        for _, part in batch.groupby((lengths.cumsum() - lengths) // most, sort=False):
            yield part
