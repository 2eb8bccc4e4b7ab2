from __future__ import annotations

import random

import pytest

from pagepulse.llm.components import connected_components
from tests.llm.plain import components


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1)],
        [(i, i + 1) for i in range(40)],
        [(0, i) for i in range(1, 60)] + [(59, 100)],
        random.Random(1).choices([(a, b) for a in range(90) for b in range(90)], k=60),
    ],
    ids=["none", "loop", "path", "star", "random"],
)
def test_smallest_reachable_ids(spark, links):
    ids = {i for link in links for i in link}
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {i: found.get(i, i) for i in ids} == components(ids, links)
