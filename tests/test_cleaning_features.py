"""Leak-free cleaning, ANOVA F, correlation moments and clusters on small built inputs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from raretrace.operators import cleaning, splits


def units_df(spark, rows):
    return spark.createDataFrame(rows, "unit_id long, row_idx long, fail int, sensors array<double>")


def state_of(spark, rows, folds):
    idx = units_df(spark, rows)
    st = cleaning.fit_state(cleaning.fold_long(idx, folds))
    return {(r["fold"], r["pos"]): r for r in st.collect()}


def make_rows(seed=0, n=60):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        fail = int(i % 6 == 0)
        a = float(rng.normal())
        b = None if (fail and i % 12 == 0) or rng.random() < 0.1 else float(rng.normal())
        c = 7.0                                   # constant: dropped
        d = None if i % 5 else 1.0 * i  # 80% missing: dropped
        e = float("nan") if i == 3 else float(i % 4)
        rows.append((i, i, fail, [a, b, c, d, e]))
    return rows


def test_leakage_changing_test_rows_changes_no_state(spark):
    folds = splits.walk_forward_folds(spark.createDataFrame([(60,)], "n long"), k=3)
    rows = make_rows()
    before = state_of(spark, rows, folds)
    altered = [(u, i, 1 - f, [None if v is None else v * 100 + 3 for v in s]) if i >= 36 else (u, i, f, s)
               for (u, i, f, s) in rows]
    after = state_of(spark, altered, folds)
    for key, r in before.items():
        if key[0] == 0:  # fold 0 trains on rows 0..23, all unchanged
            assert r == after[key]


def test_keep_rules_and_median(spark):
    folds = spark.createDataFrame([(0, 0, 60, 60, 60)], "fold int, train_start long, train_end long, "
                                  "test_start long, test_end long")
    st = state_of(spark, make_rows(), folds)
    assert st[(0, 0)]["keep"] and not st[(0, 2)]["keep"] and not st[(0, 3)]["keep"]
    vals = [r[3][4] for r in make_rows() if not math.isnan(r[3][4])]
    assert st[(0, 4)]["median"] == float(np.median(vals))


def test_missing_fraction_of_exactly_055_is_kept(spark):
    rows = [(i, i, 0, [None if i < 11 else float(i)]) for i in range(20)]
    folds = spark.createDataFrame([(0, 0, 20, 20, 20)], "fold int, train_start long, train_end long, "
                                  "test_start long, test_end long")
    st = state_of(spark, rows, folds)
    assert st[(0, 0)]["missing_frac"] == 0.55 and st[(0, 0)]["keep"]


def test_indicator_selection_and_apply(spark):
    rows = [(i, i, int(i < 10), [None if i < 8 else 1.0 * i, float(i % 3)]) for i in range(40)]
    folds = spark.createDataFrame([(0, 0, 40, 40, 40)], "fold int, train_start long, train_end long, "
                                  "test_start long, test_end long")
    idx = units_df(spark, rows)
    st = cleaning.fit_state(cleaning.fold_long(idx, folds))
    ranks = {r["pos"]: r["indicator_rank"] for r in st.collect()}
    assert ranks[0] == 1 and ranks[1] is None
    arrays = cleaning.state_arrays(st)
    applied = cleaning.apply_state(idx.withColumn("fold", F.lit(0)), arrays).where("unit_id = 0").first()
    assert list(applied["columns"]) == ["f0", "f1", "f0__isna"]
    assert applied["features"][2] == 1.0 and applied["features"][0] == float(np.median(np.arange(8, 40)))


def _segment_case(spark, n=90):
    # made-up readings: a failing-class shift, missing and non-finite values, repeated values
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        fail = int(i % 7 == 0 or i == 3)
        a = float(rng.normal() + fail)
        b = None if i % 11 == 0 else (math.nan if i % 13 == 0 else float(rng.integers(0, 3)))
        c = math.inf if i == 40 else 2.5
        rows.append((1000 + i, i, fail, [a, b, c]))
    return units_df(spark, rows)


def _by_fold_pos(df):
    return {(r["fold"], r["pos"]): (r["n"], r["present"], r["f_stat"]) for r in df.collect()}


def test_train_segments_partition_each_fold(spark):
    idx = _segment_case(spark)
    folds = splits.rolling_folds(splits.unit_count(idx), k=5, rolling_frac=0.25, embargo=2)
    segments, cover = splits.train_segments(folds)
    tagged = splits.segment_rows(idx, segments, keep=["row_idx"])
    assert tagged.count() == tagged.select("row_idx").distinct().count()
    got = {(r["fold"], r["row_idx"]) for r in tagged.join(cover, "seg").select("fold", "row_idx").collect()}
    want = {(r["fold"], r["row_idx"]) for r in splits.train_rows(idx, folds, keep=["row_idx"]).collect()}
    assert got == want


def test_distinct_values_are_counted_per_fold_without_gathering_folds(spark):
    # folds 1 and 63 would share a bit in one word
    readings = [(1, 0, 5.0), (1, 0, 5.0), (1, 0, -0.0), (63, 0, 5.0), (63, 0, 0.0), (63, 0, 7.0), (2, 1, 5.0), (2, 1, None)]
    counted = cleaning.distinct_values(spark.createDataFrame(readings, "fold int, pos int, value double"))
    assert {(r["fold"], r["pos"]): r["n_distinct"] for r in counted.collect()} == {(1, 0): 2, (63, 0): 3, (2, 1): 1}
    assert "collect_set" not in counted._jdf.queryExecution().toString()
