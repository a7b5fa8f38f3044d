"""Connected components against a union-find over small graphs."""

import random

from menuscope.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)]
    assert set(found(spark, links).values()) == {0}


def test_random_graph_and_odd_links(spark):
    rng = random.Random(7)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(500, 500), (3, 3)]
    assert found(spark, links + [(None, 1), (2, None)]) == union_find(links)


def test_no_links(spark):
    assert found(spark, []) == {}
