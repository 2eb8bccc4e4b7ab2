"""Groups found by following links one by one."""

from __future__ import annotations


def components(ids, links) -> dict:
    """The smallest id each one reaches."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}
