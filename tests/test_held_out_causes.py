"""Held-out alert thresholds, root causes by line and screened readings, on rows counted by hand."""

from __future__ import annotations

import math
from raretrace.plans import backtest_jobs, score_jobs


def test_thresholds_come_from_earlier_folds_only(spark):
    rows = [("r", 0, 1, 0.8), ("r", 0, 0, 0.6), ("r", 0, 0, 0.1),  # 0.6 and 0.8 keep precision, 0.1 still has 1 in 3
            ("r", 1, 1, 0.05), ("r", 1, 0, 0.7), ("r", 1, 1, 0.2),
            ("r", 3, 0, 0.9), ("none", 0, 0, 0.9), ("none", 1, 1, 0.4), ("one fold", 2, 1, 0.9)]
    scored = spark.createDataFrame(rows, "run_id string, fold int, label int, score double")
    got = {(r["run_id"], r["fold"]): tuple(r)[2:] for r in score_jobs.held_out_thresholds(scored).collect()}
    assert got == {("r", 1): (0.1, 2, 0.5, 0.5, 0.0, 0.0), ("r", 3): (0.05, 1, 0.0, 0.0, 0.0, 0.0),
                   ("none", 1): (math.inf, 0, 0.0, 0.0, 0.0, 0.0)}


def test_attribution_masses_cover_every_unit_and_column(spark, sf0001, tmp_path):
    got = backtest_jobs.tree_attribution_mass(spark, sf0001, str(tmp_path)).collect()
    rows = spark.read.parquet(str(tmp_path / "attributions")).toPandas()
    base = spark.read.parquet(str(tmp_path / "base_values")).toPandas().set_index("fold")["base_value"]
    odds = spark.read.parquet(str(tmp_path / "log_odds")).toPandas().set_index(["fold", "unit_id"])["log_odds"]
    assert not rows.duplicated(["fold", "unit_id", "feature"]).any()
    sums = rows.groupby(["fold", "unit_id"])["phi"].sum()
    assert (abs(sums + base.reindex(sums.index, level="fold") - odds.reindex(sums.index)) < 1e-6).all()
    for fold in base.index:
        mine, here = [r for r in got if r["fold"] == fold], rows[rows["fold"] == fold]
        assert sum(r["n_features"] for r in mine) == here["feature"].nunique()
        assert {r["n_units"] for r in mine} == {here["unit_id"].nunique()}
        assert math.isclose(sum(r["mass"] for r in mine), here["phi"].abs().sum(), rel_tol=1e-9, abs_tol=1e-9)
