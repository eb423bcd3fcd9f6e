"""Connected components against a union-find over the same links."""

import random

from meterbill.llm.components import connected_components


def _smallest_reachable(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if None not in (a, b) and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    chance = random.Random(4)
    links = [(100, i) for i in range(50, 150)]  # a node with many links, and one to itself
    links += [(i + 1, i) for i in range(200, 230)]  # a chain
    links += [tuple(chance.sample(range(300, 400), 2)) for _ in range(60)]
    links += [(7, 7), (None, 8), (9, None), (1, 2), (2, 1), (1, 2)]
    found = connected_components(spark.createDataFrame(links, "first long, second long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _smallest_reachable(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([(3, 3), (None, 1)], "a long, b long")).collect() == []
