"""Rare-event metrics against hand values and a brute-force NumPy calculation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from raretrace.operators import metrics


def brute(labels, scores, target=0.25):
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    p, n = labels.sum(), (1 - labels).sum()
    roc = None
    if p and n:
        wins = sum((s1 > s0) + 0.5 * (s1 == s0) for s1 in scores[labels == 1] for s0 in scores[labels == 0])
        roc = wins / (p * n)
    ap, best, thr = None, 0.0, math.inf
    if p:
        ap = 0.0
        for t in sorted(set(scores), reverse=True):
            hit = scores >= t
            tp, fp = (hit & (labels == 1)).sum(), (hit & (labels == 0)).sum()
            prec, rec = tp / (tp + fp), tp / p
            ap += ((scores == t) & (labels == 1)).sum() / p * prec
            if prec >= target and (rec > best or (rec == best and t < thr)):
                best, thr = rec, t
        if best == 0.0 and thr == math.inf:
            best = 0.0
    return roc, ap, best, thr


def card(spark, rows):
    df = spark.createDataFrame(rows, "g int, label int, score double")
    return {r["g"]: r for r in metrics.scorecard(df, ["g"]).collect()}


def test_published_example(spark):
    c = card(spark, [(0, 0, 0.1), (0, 0, 0.4), (0, 1, 0.35), (0, 1, 0.8)])[0]
    assert math.isclose(c["pr_auc"], 0.833333, abs_tol=1e-6)
    assert math.isclose(c["roc_auc"], 0.75)
    assert c["recall_at_target"] == 1.0 and c["threshold"] == 0.1


def test_matches_brute_force_with_ties_and_one_class_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(6):
        n = int(rng.integers(5, 60))
        labels = (rng.random(n) < 0.2).astype(int) if g < 4 else np.full(n, g - 4)
        scores = np.floor(rng.random(n) * 8) / 8 + labels * 0.1
        rows += [(g, int(a), float(b)) for a, b in zip(labels, scores)]
    got = card(spark, rows)
    for g in range(6):
        lab = [r[1] for r in rows if r[0] == g]
        sc = [r[2] for r in rows if r[0] == g]
        roc, ap, rec, thr = brute(lab, sc)
        c = got[g]
        assert c["n_test"] == len(lab) and c["n_fail_test"] == sum(lab)
        assert (c["roc_auc"] is None) == (roc is None)
        if roc is not None:
            assert math.isclose(c["roc_auc"], roc, abs_tol=1e-12)
        assert (c["pr_auc"] is None) == (ap is None)
        if ap is not None:
            assert math.isclose(c["pr_auc"], ap, abs_tol=1e-12)
        assert math.isclose(c["recall_at_target"], rec) and c["threshold"] == thr


def test_no_failures_gives_zero_recall_and_infinite_threshold(spark):
    c = card(spark, [(0, 0, 0.2), (0, 0, 0.9)])[0]
    assert c["recall_at_target"] == 0.0 and c["threshold"] == math.inf and c["roc_auc"] is None


def test_cross_fold_summary_uses_population_deviation(spark):
    cards = spark.createDataFrame([("r", 0, 0.6, 0.2, 0.5), ("r", 1, 0.8, None, 0.0)],
                                  "run_id string, fold int, roc_auc double, pr_auc double, recall_at_target double")
    s = metrics.cross_fold_summary(cards, ["run_id"]).first()
    assert math.isclose(s["mean_roc_auc"], 0.7) and math.isclose(s["std_roc_auc"], 0.1)
    assert s["mean_pr_auc"] == 0.2 and s["std_pr_auc"] == 0.0 and s["mean_recall_at_target"] == 0.25


def test_fixed_cutoff_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0, 0.1), (0, 1, 0.2)], "g int, label int, score double")
    r = metrics.fixed_cutoff(df, ["g"]).first()
    assert (r["tp"], r["fp"], r["fn"], r["precision"], r["recall"]) == (0, 0, 1, 0.0, 0.0)


def test_crowded_and_wide_scores_spread_over_buckets_and_stay_exact(spark):
    rng = np.random.default_rng(11)
    n = 400
    labels = (rng.random(n) < 0.15).astype(int)
    crowded = 1000.0 + rng.random(n) * 1e-3 + labels * 2e-4  # all inside one bucket of a fixed map
    wide = np.concatenate([rng.normal(size=n - 4) * 1e6, [math.inf, -math.inf, 0.0, 0.0]])
    rows = [(0, int(a), float(b)) for a, b in zip(labels, crowded)] + [
        (1, int(a), float(b)) for a, b in zip(labels, wide)]
    got = card(spark, rows)
    for g, sc in ((0, crowded), (1, wide)):
        roc, ap, rec, thr = brute(labels, sc)
        assert math.isclose(got[g]["roc_auc"], roc, abs_tol=1e-12)
        assert math.isclose(got[g]["pr_auc"], ap, abs_tol=1e-12)
        assert math.isclose(got[g]["recall_at_target"], rec) and got[g]["threshold"] == thr
    df = spark.createDataFrame(rows, "g int, label int, score double")
    pts = df.where("g = 0").groupBy("g", F.col("score").alias("threshold")).count()
    scale = metrics._bucket_scale(pts, ["g"])
    used = pts.join(scale, "g").select(
        metrics.score_bucket(F.col("threshold"), centre=F.col("_centre"), scale=F.col("_scale")).alias("b")
    ).distinct().count()
    assert used > 100


def test_curve_with_no_group_and_with_any_group_name(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]
    df = spark.createDataFrame(rows, "label int, score double")
    whole = metrics.curve_metrics(metrics.pr_curve(df, []), []).first()
    named = df.withColumn("_all", F.lit(1))
    grouped = metrics.curve_metrics(metrics.pr_curve(named, ["_all"]), ["_all"]).first()
    assert math.isclose(whole["pr_auc"], 0.833333, abs_tol=1e-6) and whole["roc_auc"] == 0.75
    assert grouped["pr_auc"] == whole["pr_auc"] and grouped["_all"] == 1
