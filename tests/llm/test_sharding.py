"""Exact shard sizes, and counts that follow the law of a uniform shuffle."""

from __future__ import annotations

import random
from math import comb

import pytest

from raretrace.llm import sharding
from tests.llm.rows import SCHEMA, documents


def test_hypergeometric_law():
    rng, n = random.Random(1), 20_000
    draws = [sharding.hypergeometric(rng, 7, 12, 6) for _ in range(n)]
    for k in range(7):
        p = comb(7, k) * comb(12, 6 - k) / comb(19, 6)
        assert abs(draws.count(k) / n - p) < 0.015
    assert sharding.hypergeometric(rng, 5, 0, 3) == 3 and sharding.hypergeometric(rng, 0, 5, 3) == 0
    big = [sharding.hypergeometric(rng, 10**10, 3 * 10**10, 10**9) for _ in range(30)]
    assert all(abs(x - 25 * 10**7) < 10**5 for x in big) and len(set(big)) > 25


def test_matrix_margins():
    blocks, shards = [0, 5, 17, 1, 40], [21, 21, 21]
    matrix = sharding.communication_matrix(blocks, shards, seed=3)
    assert [sum(line) for line in matrix] == blocks and [sum(c) for c in zip(*matrix)] == shards


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_every_row_gets_its_own_slot(spark, shards):
    docs = spark.createDataFrame(documents(), SCHEMA)
    got = sharding.shuffle_into_shards(docs, shards, seed=2).collect()
    sizes = {}
    for r in got:
        sizes.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in sizes.values())
    counts = [len(sizes.get(s, [])) for s in range(shards)]
    assert sum(counts) == docs.count() and max(counts) - min(counts) <= 1
    assert sorted(map(str, ([r[c] for c in docs.columns] for r in got))) == sorted(map(str, (list(r) for r in docs.collect())))


def test_empty_table_and_files(spark, tmp_path):
    docs = spark.createDataFrame(documents(20), SCHEMA)
    assert sharding.shuffle_into_shards(docs.where("false"), 3).count() == 0
    sharding.write_shards(sharding.shuffle_into_shards(docs, 3), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()
