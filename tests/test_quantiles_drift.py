"""Distributed exact quantiles, PSI and the Spearman summary."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from raretrace.functions.quantiles import exact_quantiles


def test_median_of_even_count_is_mean_of_middle(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 3.0), (0, 10.0), (0, None)], "g int, v double")
    r = exact_quantiles(df, ["g"], "v", [0.5], method="midpoint").first()
    assert r["m"] == 4 and r["q_0"] == 2.5


def test_quantiles_match_numpy_small_and_large_groups(spark):
    rng = np.random.default_rng(3)
    small = np.round(rng.normal(size=57), 2)
    large = np.round(rng.normal(size=12000), 3)  # large enough for the sketch bracket path
    rows = [(0, float(x)) for x in small] + [(1, float(x)) for x in large]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    probs = [i * 0.1 for i in range(1, 10)]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, data in ((0, small), (1, large)):
        expected = np.quantile(data, probs)
        assert [got[g][f"q_{i}"] for i in range(9)] == list(expected)


def test_band_stays_small_when_the_sketch_accuracy_grows(spark, monkeypatch):
    from raretrace.functions import quantiles

    monkeypatch.setattr(quantiles, "BAND_CAP", 10)
    assert quantiles.band_accuracy(60000) == 48000
    rng = np.random.default_rng(5)
    data = rng.normal(size=60000)
    df = spark.createDataFrame([(0, float(x)) for x in data], "g int, v double").repartition(4)
    probs = [0.01, 0.5, 0.99]
    got = exact_quantiles(df, ["g"], "v", probs).first()
    assert got["m"] == 60000
    assert [got[f"q_{i}"] for i in range(3)] == list(np.quantile(data, probs))


def test_binning_with_repeated_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 1.0, 1.0, 2.0, 3.0]], "value double")
    edges = F.array(F.lit(1.0), F.lit(1.0), F.lit(2.0))
    binned = df.select(F.size(F.filter(edges, lambda e: e <= F.col("value"))).alias("bin"))
    counts = {r["bin"]: r["count"] for r in binned.groupBy("bin").count().collect()}
    assert [counts.get(i, 0) for i in range(4)] == [1, 0, 3, 2]


def test_heavily_repeated_value_is_counted_not_gathered(spark, monkeypatch):
    from raretrace.functions import quantiles

    monkeypatch.setattr(quantiles, "BAND_CAP", 1000)
    rng = np.random.default_rng(9)
    data = np.concatenate([np.zeros(30000), np.round(rng.normal(size=20000), 4), np.full(5, np.inf)])
    df = spark.createDataFrame([(0, float(x)) for x in data], "g int, v double").repartition(4)
    probs = [0.1, 0.3, 0.59, 0.6, 0.61, 0.9]
    got = exact_quantiles(df, ["g"], "v", probs).first()
    assert [got[f"q_{i}"] for i in range(len(probs))] == list(np.quantile(data, probs))
    med = exact_quantiles(df, ["g"], "v", [0.5], method="midpoint").first()
    assert med["q_0"] == float(np.median(data))


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_a_long_group_is_not_gathered(spark):
    data = np.random.default_rng(11).normal(size=30000)
    df = spark.createDataFrame([(0, float(x)) for x in data], "g int, v double").repartition(4)
    got = exact_quantiles(df, ["g"], "v", [0.05, 0.5])
    assert "collect_list" not in plan_of(got)
    row = got.first()
    assert [row["q_0"], row["q_1"]] == list(np.quantile(data, [0.05, 0.5]))


def test_quantiles_are_exact_where_the_brackets_miss(spark, monkeypatch):
    from raretrace.functions import quantiles

    monkeypatch.setattr(quantiles, "SPREAD", 0.0)
    monkeypatch.setattr(quantiles, "values_to_draw", lambda largest, wanted: 50)
    data = np.random.default_rng(12).normal(size=(2, 12000))
    df = spark.createDataFrame([(g, float(x)) for g in (0, 1) for x in data[g]], "g int, v double").repartition(4)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.0, 0.3, 1.0]).collect()}
    assert [[got[g][f"q_{i}"] for i in range(3)] for g in (0, 1)] == [
        list(np.quantile(data[g], [0.0, 0.3, 1.0])) for g in (0, 1)]
