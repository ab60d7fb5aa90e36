"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from eventlens.llm.components import components


def smallest_reachable(links):
    """The smallest node reachable from each node, found by relabelling until nothing changes."""
    low = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


LINKS = {
    "chain": [(i, i + 1) for i in range(40)],
    "star below its largest": [(99, i) for i in range(50)],
    "ring with repeats": [(i, (i + 1) % 9) for i in range(9)] * 2,
    "random": [(random.Random(i).randrange(200), random.Random(-i - 7).randrange(200)) for i in range(150)],
}


@pytest.mark.parametrize("links", LINKS.values(), ids=LINKS.keys())
def test_components_match_a_plain_search(spark, links):
    found = components(spark.createDataFrame(links, "a long, b long"))
    want = smallest_reachable([p for p in links if p[0] != p[1]])
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and dict(rows) == want


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()
