"""Budgets against a step-by-step hand-out, and the chosen prefixes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from raretrace.llm import mixing
from tests.llm.rows import SCHEMA, documents


def _fill(budget, nodes):
    """Hand out by weight; whoever is full drops out and the rest is handed out again."""
    share, open_nodes = dict.fromkeys(nodes, 0.0), {k for k, (cap, w) in nodes.items() if w > 0}
    while open_nodes and budget > 1e-9:
        total = sum(nodes[k][1] for k in open_nodes)
        step = min(budget / total, min((nodes[k][0] - share[k]) / nodes[k][1] for k in open_nodes))
        for k in open_nodes:
            share[k] += step * nodes[k][1]
        budget -= step * total
        open_nodes = {k for k in open_nodes if nodes[k][0] - share[k] > 1e-9}
    return share


def test_budgets_go_to_siblings_before_ancestors(spark):
    rng = random.Random(6)
    leaves = {(d, s): rng.randint(1, 900) for d in "abc" for s in "uvwxyz"}
    weight = {k: rng.randint(0, 5) for k in "abcuvwxyz"} | {"a": 1, "b": 2, "u": 1}
    table = spark.createDataFrame([(*k, n) for k, n in leaves.items()], "d string, s string, tokens long")
    named = F.create_map(*[F.lit(x) for pair in weight.items() for x in pair])
    for total in (100.0, 4000.0, 1e6):
        got = mixing.leaf_budgets(table, {"d": named[F.col("d")], "s": named[F.col("s")]}, F.lit(total), 1.5).collect()
        top = _fill(total, {d: (1.5 * sum(n for k, n in leaves.items() if k[0] == d), weight[d]) for d in "abc"})
        want = {(d, s): x for d in "abc" for s, x in _fill(
            top[d], {s: (1.5 * leaves[d, s], weight[s]) for s in "uvwxyz"}).items()}
        assert {(r["d"], r["s"]): round(r["budget"], 4) for r in got} == {k: round(v, 4) for k, v in want.items()}


def test_prefixes_fill_the_budgets(spark):
    docs = spark.createDataFrame(documents(400), SCHEMA).withColumn("copies", F.lit("old"))
    got = mixing.mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"lang": F.lit(1.0), "source": F.lit(1.0)},
                     total_tokens=9000.0, max_epochs=2.0)
    rows = got.withColumn("n", mixing.word_count(F.col("text"))).collect()
    assert sorted(got.columns) == sorted(docs.columns)
    taken = sum(r["n"] * r["copies"] for r in rows)
    assert 9000 - 20 * 80 <= taken <= 9000 and {r["copies"] for r in rows} <= {1, 2}
    assert not any(r["doc_id"] == 404 for r in rows)  # one very long text does not fit its source's budget


def test_without_documents_and_with_room_for_all(spark):
    docs = spark.createDataFrame(documents(30), SCHEMA)
    level, weight = {"lang": F.col("lang")}, {"lang": F.lit(1.0)}
    assert mixing.mix(docs.where("false"), level, weight).count() == 0
    every = mixing.mix(docs.where("text is not null"), level, weight, total_tokens=1e9, max_epochs=1.0)
    assert {r["copies"] for r in every.where("lang is not null").collect()} == {1}
