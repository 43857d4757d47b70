"""Connected components against a union-find over the same edges."""

import random

from lakecurate.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent if root(x) != x}


def components(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}


def test_random_graph_and_star(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges = [(a, b) for a, b in edges if a != b] + [(1000, n) for n in range(1001, 1300)]
    assert components(spark, edges) == union_find(edges)


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(7).shuffle(order)
    assert set(components(spark, list(zip(order, order[1:]))).values()) == {0}


def test_no_links(spark):
    assert components(spark, [(1, 1), (None, 2)]) == {}
