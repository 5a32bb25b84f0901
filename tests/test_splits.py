"""Time index, walk-forward and rolling folds, stratified folds and drift windows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from raretrace.operators import splits


def count_df(spark, n):
    return spark.createDataFrame([(n,)], "n long")


def fold_rows(spark, n, **kw):
    return [tuple(r) for r in splits.walk_forward_folds(count_df(spark, n), **kw).orderBy("fold").collect()]


def test_walk_forward_defaults_match_published_bounds(spark):
    rows = fold_rows(spark, 1567)
    assert [r[3] for r in rows] == [626, 814, 1002, 1190, 1378]
    assert rows[-1][4] == 1567
    assert all(r[1] == 0 and r[2] == r[3] for r in rows)


@settings(max_examples=12, deadline=None)
@given(n=st.integers(min_value=40, max_value=3000), k=st.sampled_from([3, 4, 5, 6, 8]),
       embargo=st.sampled_from([0, 10]))
def test_walk_forward_invariants(spark, n, k, embargo):
    rows = fold_rows(spark, n, k=k, embargo=embargo)
    assert len(rows) == k
    start = int(n * 0.4)
    assert rows[0][3] == start and rows[-1][4] == n
    for i, (fold, tr0, tr1, te0, te1) in enumerate(rows):
        assert fold == i and tr0 == 0 and tr1 == te0 - embargo and te0 < te1
        if i:
            assert te0 == rows[i - 1][4]
            assert tr1 > rows[i - 1][2]


def test_invalid_fold_arguments_fail(spark):
    with pytest.raises(ValueError):
        splits.walk_forward_folds(count_df(spark, 100), k=0)
    with pytest.raises(ValueError):
        splits.walk_forward_folds(count_df(spark, 100), frac=1.0)
    with pytest.raises(Exception):
        splits.walk_forward_folds(count_df(spark, 3), k=5).collect()


def test_rolling_window(spark):
    rows = {r["fold"]: r for r in splits.rolling_folds(count_df(spark, 1567)).collect()}
    assert (rows[0]["train_start"], rows[0]["train_end"]) == (156, 626)
    assert all(r["train_end"] - r["train_start"] == 470 for r in rows.values())


def test_row_count_windows(spark):
    idx = spark.range(1567).select(F.col("id").alias("unit_id"), F.col("id").alias("row_idx"))
    out = splits.row_count_windows(idx, F.lit(1567).cast("long"))
    counts = {r["window"]: r["count"] for r in out.groupBy("window").count().collect()}
    assert len(counts) == 12 and set(counts.values()) == {130}
    assert out.count() == 1560


def test_dense_index_orders_ties_by_unit_and_ignores_partitioning(spark):
    base = dt.datetime(2031, 3, 3, 6, 0)
    # tied timestamps on purpose, rows shuffled across partitions
    rows = [(u, base + dt.timedelta(seconds=(u * 7919) % 13)) for u in range(500)]
    df = spark.createDataFrame(rows, "unit_id long, ts timestamp_ntz").repartition(7)
    got = {r["unit_id"]: r["row_idx"] for r in splits.time_index(df).collect()}
    expected = {u: i for i, (u, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_stratified_folds_are_balanced_per_class(spark):
    rows = [(u, 1 if u % 9 == 0 else -1) for u in range(403)]
    df = spark.createDataFrame(rows, "unit_id long, label int")
    a = splits.stratified_folds(df, k=5, seed=42).join(df, "unit_id")
    sizes = a.groupBy("label", "fold").count().collect()
    for label in (1, -1):
        c = [r["count"] for r in sizes if r["label"] == label]
        assert len(c) == 5 and max(c) - min(c) <= 1
    again = splits.stratified_folds(df.repartition(3), k=5, seed=42)
    assert sorted(map(tuple, a.select("unit_id", "fold").collect())) == sorted(map(tuple, again.collect()))


def test_index_is_right_when_columns_are_carried_and_pruned(spark):
    n = 200_000
    t = F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(n // 3))).cast("timestamp_ntz")
    units = spark.range(n).select(F.col("id").alias("unit_id"), t.alias("ts"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    got = splits.time_index(units)
    plain = units.selectExpr("unit_id", "row_number() over (order by ts, unit_id) - 1 as want")
    assert got.join(plain, "unit_id").where("row_idx != want").count() == 0
    by_third = got.groupBy(F.floor(F.col("row_idx") * 3 / n)).count().collect()
    assert sorted(r["count"] for r in by_third) == [66666, 66667, 66667]


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_units_with_sensors_are_joined_without_a_broadcast(spark, capsys):
    units = spark.range(50).select(F.col("id").alias("unit_id"), F.array_repeat(F.lit(1.5), 600).alias("sensors"))
    homes = spark.range(50).select(F.col("id").alias("unit_id"), F.pmod("id", F.lit(5)).cast("int").alias("fold"))
    joined = splits.stratified_membership(units, homes, 5)
    plan = plan_of(joined, capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert joined.count() == 250 and joined.where("role = 'test'").count() == 50


def test_time_index_broadcasts_no_sensors(spark, capsys):
    units = spark.range(50).select(
        F.col("id").alias("unit_id"), F.timestamp_seconds(100 - F.col("id")).cast("timestamp_ntz").alias("ts"),
        F.array_repeat(F.lit(1.5), 600).alias("sensors"))
    indexed = splits.time_index(units)
    plan = plan_of(indexed, capsys)
    assert "SortMergeJoin [unit_id" in plan
    assert {r["unit_id"]: r["row_idx"] for r in indexed.collect()} == {i: 49 - i for i in range(50)}
