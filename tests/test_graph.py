"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from raretrace.functions.graph import component_roots, connected_components


def _expected(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_long_chain_is_one_component(spark):
    n = 590
    order = random.Random(3).sample(range(n), n)
    edges = list(zip(order, order[1:]))
    got = connected_components(spark.range(n).toDF("node"), spark.createDataFrame(edges, "src long, dst long"))
    assert {r["component"] for r in got.collect()} == {0} and got.count() == n


def test_random_graph_with_loops_and_repeats(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += edges[:20] + [(7, 7)]
    got = connected_components(spark.range(300).toDF("node"), spark.createDataFrame(edges, "src long, dst long"))
    assert {r["node"]: r["component"] for r in got.collect()} == _expected(range(300), edges)


def test_groups_do_not_mix_and_empty_edges(spark):
    edges = spark.createDataFrame([("a", 1, 2), ("b", 2, 3)], "g string, src long, dst long")
    assert {tuple(r) for r in component_roots(edges).collect()} == {("a", 2, 1), ("b", 3, 2)}
    assert component_roots(edges.where("false")).count() == 0
