"""Jobs over a few invented units, scores, attributions and log lines, with results worked out by hand."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta

import pytest

from raretrace.plans import backtest_jobs, cleaning_jobs, report_jobs, score_jobs
from raretrace.session import work_path

START = datetime(2031, 3, 3, 6)
NAN, INF = math.nan, math.inf


def write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def write_units(spark, folder, labels, *sensors):
    """One load for each unit, numbered from 1 in time order."""
    names = "".join(f", f{i} double" for i in range(len(sensors)))
    write(spark, folder, "unit_sensors",
          f"unit_id long, lot_id string, line_id string, ts timestamp_ntz, label int, loaded_at timestamp_ntz{names}",
          [(i + 1, "lot", "line", START + timedelta(minutes=i), label, START, *map(float, readings))
           for i, (label, *readings) in enumerate(zip(labels, *sensors))])


@pytest.fixture(scope="module")
def tables(spark):
    folder = work_path(spark, "test")
    write_units(spark, folder, [-1, 1, -1, -1, 1, -1, 1, -1], [1, 2, 3, 4, 5, 6, 7, NAN], [1] * 8,
                [NAN] * 5 + [1, 2, 3], [NAN, NAN, 0, INF, 2, 2, 0, 2])
    write(spark, folder, "process_stages", "stage string, stage_order int, first_sensor int, last_sensor int",
          [("inspection", 3, 3, 3), ("deposition", 1, 0, 1), ("etch", 2, 2, 2)])
    scores = [("wf_gbt", None, 0, u, s) for u, s in ((1, 0.9), (2, 0.8), (3, 0.3), (4, 0.1))]
    scores += [("wf_gbt", None, 1, u, s) for u, s in ((5, 0.4), (6, 0.6), (7, 0.4), (8, 0.2))]
    for fold, unit, steps in ((0, 1, {"deposition": 0.2, "etch": 0.7, "inspection": 0.6}),
                              (0, 2, {"deposition": 0.9, "inspection": 0.6}), (1, 5, {"deposition": 0.3, "etch": 0.3}),
                              (1, 6, {"deposition": 0.8, "etch": 0.1})):
        scores += [(f"stage_{stage}", stage, fold, unit, s) for stage, s in steps.items()]
    write(spark, folder, "oof_scores",
          "run_id string, stage string, fold int, unit_id long, seed int, score double, scored_at timestamp_ntz",
          [(*row[:4], 42, row[4], START) for row in scores])
    phi = [(1, "f0", 2.0), (1, "f0", 2.0), (1, "f2", -1.0), (2, "f0", -1.0), (2, "f3", 0.5), (2, "f2__isna", 1.0)]
    write(spark, folder, "unit_attributions", "run_id string, fold int, unit_id long, feature string, phi double",
          [("wf_gbt", 0, *row) for row in phi])
    lines = ['{"hypothesis": "s1", "mean_recall_at_target": 0.1, "name": "a", "pooled_pr_auc": 0.4}', " ",
             '{"name": "b", "pooled_pr_auc": NaN}', '{"hypothesis": "s1", "name": "c ", "pooled_pr_auc": 0.4}',
             '{"hypothesis": "s2", "pooled_pr_auc": "0.7"}', '{"hypothesis": "s2", "pooled_']
    write(spark, folder, "result_log", "line_no long, line string", list(enumerate(lines, 1)))
    return folder


CONFIDENCE = {"deposition": 3 / 5.5, "etch": 1 / 5.5, "other": 1 / 5.5, "inspection": 0.5 / 5.5}
CASES = [(0, 2, 2, 0.8, ["deposition", "etch", "other"], ["f0", "f2", "f2__isna", "f3"], CONFIDENCE),
         (1, 5, 2, 0.4, [], [], {}), (1, 7, 3, 0.4, [], [], {})]
NARRATIVES = [(0, 1, "etch", {"deposition": 0.2, "etch": 0.7, "inspection": 0.6}, 0.6),
              (1, 5, "deposition", {"deposition": 0.3, "etch": 0.3}, 0.3)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_result_log_reports(spark, tables):
    assert [tuple(r) for r in report_jobs.leaderboard(spark, tables).orderBy("rank").collect()] == [
        (1, 5, "s2:run", 0.7, 0.0), (2, 1, "s1:a", 0.4, 0.1), (3, 4, "s1:c ", 0.4, 0.0), (4, 3, "H:b", 0.0, 0.0)]
    assert rows(report_jobs.best_variant_per_study(spark, tables)) == [
        ("s1", 1, "a", 0.4, 2), ("s2", 5, None, 0.7, 1), ("unknown", 3, "b", 0.0, 1)]
    studies = {r["study"]: (r["n_runs"], [tuple(x) for x in r["runs"]])
               for r in report_jobs.results_by_study(spark, tables).collect()}
    assert studies["s1"] == (2, [(1, "a", 0.4, 0.1), (4, "c ", 0.4, None)]) and studies["s2"] == (1, [(5, None, 0.7, None)])
    n, ((seq, name, value, recall),) = studies.pop("unknown")
    assert (n, seq, name, recall) == (1, 3, "b", None) and math.isnan(value) and len(studies) == 2


def test_thresholds(spark, tables):
    assert rows(score_jobs.threshold_tuning_comparison(spark, tables)) == [
        ("cutoff_0.5", 0.5, 1 / 3, 1 / 3), ("tuned_p25", 0.1, 3 / 8, 1.0)]


def test_cleaned_export(spark, tables):
    path = work_path(spark, "test")
    long = cleaning_jobs.cleaned_dataset_export(spark, tables, path)
    names = ["f0", "f3", "f0__isna", "f3__isna"]  # f1 is constant, f2 too sparse; f0 has the larger gap
    values = [(1, 2, 0, 1), (2, 2, 0, 1), (3, 0, 0, 0), (4, INF, 0, 0), (5, 2, 0, 0), (6, 2, 0, 0), (7, 0, 0, 0), (4, 2, 1, 0)]
    fails = {2, 5, 7}
    assert {(r["unit_id"], r["position"]): (r["column"], r["value"], r["label"], r["timestamp"]) for r in long.collect()} == {
        (unit, i): (names[i], float(v), int(unit in fails), START + timedelta(minutes=unit - 1))
        for unit, line in enumerate(values, 1) for i, v in enumerate(line)}
    assert spark.read.parquet(path).columns == ["unit_id", *names, "timestamp", "label"]


def test_shuffled_folds_look_better_than_they_are(spark):
    """Every third lot fails as a whole and has a sensor of its own: shuffled folds know each lot, past units do not."""
    folder, log = work_path(spark, "test"), work_path(spark, "test")
    lots = [i // 15 for i in range(180)]
    write_units(spark, folder, [1 if lot % 3 == 1 else -1 for lot in lots], *[[float(lot == k) for lot in lots] for k in range(12)])
    got = {r["variant"]: r for r in backtest_jobs.validation_optimism_gap(spark, folder, log).collect()}
    assert got["random_kfold"]["pooled_roc_auc"] > 0.99 and got["walk_forward"]["pooled_roc_auc"] < 0.85
    assert got["random_kfold"]["n_test"] == 180 and got["walk_forward"]["n_test"] == 180 - 72
    assert [json.loads(r["line"])["name"] for r in spark.read.parquet(log).orderBy("line_no").collect()] == [
        "walk_forward", "random_kfold"]
