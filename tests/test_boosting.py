"""Boosted trees: held-out ranking, exact sums per bin, one model per variant and fold, and the log of a comparison."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F
from raretrace.plans import backtest_jobs
from raretrace.sources import result_log


def made_up(n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 8))
    return x, (x[:, 0] * x[:, 1] > 0.7).astype(int)  # no single column tells the classes apart


def auc(score, fail):
    higher = score[fail == 1][:, None] - score[fail == 0]
    return ((higher > 0) + 0.5 * (higher == 0)).mean()


def test_variant_keeps_named_columns_only(spark):
    rows = spark.createDataFrame([(0, 1, "test", 0, [1.0, 2.0, 3.0], ["f3", "f12", "f3__isna"])],
                                 "fold int, unit_id long, role string, fail int, features array<double>, columns array<string>")
    kept = backtest_jobs.variant(rows, "v", lambda c: backtest_jobs.sensor_position(c) < 10).first()
    assert kept["variant"] == "v" and kept["features"] == [1.0, 3.0]


def test_comparison_log_keeps_the_listed_order_and_marks_the_first_best(spark, tmp_path):
    scores = [(v, 0, i, i % 2, s) for v in ("worse", "b", "a") for i, s in
              enumerate([0.9, 0.1, 0.8, 0.2] if v == "worse" else [0.1, 0.9, 0.2, 0.8])]
    scored = spark.createDataFrame(scores, "variant string, fold int, unit_id long, label int, score double")
    notes = spark.createDataFrame([("b", "smote")], "variant string, method string")
    log = str(tmp_path / "log")
    backtest_jobs.summarise(spark, scored, "study", log, ["worse", "b", "a"], notes)
    lines = [json.loads(r["line"]) for r in
             spark.read.schema(result_log.LOG_SCHEMA).parquet(log).orderBy(F.col("line_no")).collect()]
    assert [(x["name"], x.get("best"), x.get("method")) for x in lines] == [
        ("worse", None, None), ("b", True, "smote"), ("a", None, None)]
