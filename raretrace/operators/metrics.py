"""Rare-event metrics over scored units.

Every metric is computed from the precision-recall curve: one point per group
and distinct score ``t`` with ``pos``/``neg`` = units at exactly ``t`` and
``tp``/``fp`` = units scoring at or above ``t``.  From it:

* average precision  = sum(pos / P * precision)
* ROC-AUC            = sum(neg * (tp - pos / 2)) / (P * N)   (ties count one half)
* recall at a floor  = max recall, lowest threshold, over points with
  precision >= target; ``(0, +inf)`` when no point qualifies.

The running sums ``tp``/``fp`` need a global order of scores within each
group.  A window over a whole group runs in one task, and a run or fold may
hold a large share of all rows.  So scores are first reduced to distinct
values (map-side), then cut into score buckets by a monotone map fitted to
each group (centred on the group's median and scaled by its interquartile
range, so a group whose scores crowd into a narrow range still spreads over
all buckets); the per-bucket totals are small and their running sums give
each bucket's offset; only the distinct scores inside one bucket share a
window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 4096
TARGET_PRECISION = 0.25
SCORECARD_COLUMNS = ["n_test", "n_fail_test", "roc_auc", "pr_auc", "recall_at_target", "threshold"]


def score_bucket(score: Column, buckets: int = SCORE_BUCKETS, centre: Column | None = None,
                 scale: Column | None = None) -> Column:
    """A non-decreasing bucket number of a score, valid for any double.

    ``0.5 + atan((s - centre) / scale)/pi`` maps the real line monotonically
    into [0, 1] for a positive ``scale``, so equal scores share a bucket and a
    higher bucket always holds higher scores.  NaN, which Spark orders above
    every number, goes to the last bucket.
    """
    z = score if centre is None else (score - centre) / scale
    unit = F.lit(0.5) + F.atan(z) / F.lit(math.pi)
    bucket = F.least(F.floor(unit * F.lit(float(buckets))), F.lit(buckets - 1)).cast("int")
    return F.when(F.isnan(score), F.lit(buckets - 1)).otherwise(bucket)


def _bucket_scale(pts: DataFrame, g: list[str]) -> DataFrame:
    """Per group: median and spread of its distinct scores, for ``score_bucket``.

    One row per group.  The spread is the interquartile range, else the range,
    else 1, so it is always positive.
    """
    finite = F.when(~F.isnan("threshold") & (F.abs(F.col("threshold")) != F.lit(math.inf)), F.col("threshold"))
    stats = pts.groupBy(*g).agg(F.percentile_approx(finite, [0.25, 0.5, 0.75], 1000).alias("_q"),
                                F.min(finite).alias("_lo"), F.max(finite).alias("_hi"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    spread = F.coalesce(F.when(iqr > 0, iqr), F.when(F.col("_hi") > F.col("_lo"), F.col("_hi") - F.col("_lo")),
                        F.lit(1.0))
    return stats.select(*g, F.coalesce(F.col("_q")[1], F.lit(0.0)).alias("_centre"), spread.alias("_scale"))


def pr_curve(scores: DataFrame, group_cols: list[str], score_col: str = "score",
             label_col: str = "label", buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Precision-recall curve per group: one row per distinct score.

    Columns: group columns, ``threshold, pos, neg, tp, fp, precision, recall``
    plus ``P`` and ``N`` (the group's failure and pass counts).  Rows with a
    NULL score are ignored.
    """
    g = list(group_cols)
    pts = (
        scores.where(F.col(score_col).isNotNull())
        .groupBy(*g, F.col(score_col).alias("threshold"))
        .agg(F.count_if(F.col(label_col) == 1).alias("pos"),
             F.count_if(F.col(label_col) != 1).alias("neg"))
    )
    keys = g or ["_one_group"]
    if not g:
        pts = pts.withColumn("_one_group", F.lit(0))
    # one row per group: bounded by the number of groups, not by rows
    scale = F.broadcast(_bucket_scale(pts, keys))
    pts = pts.join(scale, keys).withColumn(
        "_b", score_bucket(F.col("threshold"), buckets, F.col("_centre"), F.col("_scale"))).drop(
        "_centre", "_scale")
    if not g:
        pts = pts.drop("_one_group")
    per_bucket = pts.groupBy(*g, "_b").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    above = Window.partitionBy(*g).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "_b",
        F.coalesce(F.sum("_bpos").over(above), F.lit(0)).alias("_pos_above"),
        F.coalesce(F.sum("_bneg").over(above), F.lit(0)).alias("_neg_above"),
        F.sum("_bpos").over(whole).alias("P"),
        F.sum("_bneg").over(whole).alias("N"),
    )
    within = Window.partitionBy(*g, "_b").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    curve = pts.join(offsets, [*g, "_b"]).select(
        *g, "threshold", "pos", "neg",
        (F.col("_pos_above") + F.sum("pos").over(within)).alias("tp"),
        (F.col("_neg_above") + F.sum("neg").over(within)).alias("fp"),
        "P", "N",
    )
    return curve.select(
        *g, "threshold", "pos", "neg", "tp", "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp"), F.col("P")).alias("recall"),
        "P", "N",
    )


def curve_metrics(curve: DataFrame, group_cols: list[str], target: float = TARGET_PRECISION) -> DataFrame:
    """Scorecard per group from a curve: counts, both AUCs, recall at the floor."""
    g = list(group_cols)
    P, N = F.first("P"), F.first("N")
    qualifies = F.col("precision") >= F.lit(target)
    agg = curve.groupBy(*g).agg(
        P.alias("P"), N.alias("N"),
        F.sum(F.try_divide(F.col("pos"), F.col("P")) * F.col("precision")).alias("_ap"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_roc_num"),
        F.max(F.when(qualifies, F.col("recall"))).alias("_rec"),
        F.min(F.when(qualifies & F.col("recall").isNotNull(), F.col("threshold"))).alias("_thr"),
    )
    return agg.select(
        *g,
        (F.col("P") + F.col("N")).cast("long").alias("n_test"),
        F.col("P").cast("long").alias("n_fail_test"),
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.try_divide(F.col("_roc_num"), F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap")).alias("pr_auc"),
        F.when(F.col("_thr").isNotNull(), F.col("_rec")).otherwise(F.lit(0.0)).alias("recall_at_target"),
        F.coalesce(F.col("_thr"), F.lit(math.inf)).alias("threshold"),
    )


def scorecard(scores: DataFrame, group_cols: list[str], target: float = TARGET_PRECISION,
              score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Fold scorecard: ``n_test, n_fail_test, roc_auc, pr_auc, recall_at_target, threshold``."""
    return curve_metrics(pr_curve(scores, group_cols, score_col, label_col), group_cols, target)


def pooled_metrics(scores: DataFrame, group_cols: list[str], target: float = TARGET_PRECISION) -> DataFrame:
    """Metrics over all rows of each group together; undefined AUCs become 0."""
    card = scorecard(scores, group_cols, target)
    return card.select(
        *group_cols, "n_test", "n_fail_test",
        F.coalesce("roc_auc", F.lit(0.0)).alias("pooled_roc_auc"),
        F.coalesce("pr_auc", F.lit(0.0)).alias("pooled_pr_auc"),
        F.col("recall_at_target").alias("pooled_recall_at_target"),
        F.col("threshold").alias("pooled_threshold"),
    )


def cross_fold_summary(cards: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mean and population deviation of fold AUCs, mean fold recall; 0 over no values."""
    z = F.lit(0.0)
    return cards.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.coalesce(F.avg("roc_auc"), z).alias("mean_roc_auc"),
        F.coalesce(F.stddev_pop("roc_auc"), z).alias("std_roc_auc"),
        F.coalesce(F.avg("pr_auc"), z).alias("mean_pr_auc"),
        F.coalesce(F.stddev_pop("pr_auc"), z).alias("std_pr_auc"),
        F.coalesce(F.avg("recall_at_target"), z).alias("mean_recall_at_target"),
    )


def fixed_cutoff(scores: DataFrame, group_cols: list[str], cutoff: float | F.Column = 0.5) -> DataFrame:
    """Precision and recall when predicting failure at ``score >= cutoff``, a number or a column."""
    hit = F.col("score") >= F.lit(cutoff)
    fail = F.col("label") == 1
    out = scores.where(F.col("score").isNotNull()).groupBy(*group_cols).agg(
        F.count_if(hit & fail).alias("tp"),
        F.count_if(hit & ~fail).alias("fp"),
        F.count_if(~hit & fail).alias("fn"),
    )
    return out.select(
        *group_cols, "tp", "fp", "fn",
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"),
    )


def variant_summary(scores: DataFrame, variant_col: str = "variant", fold_col: str = "fold",
                    target: float = TARGET_PRECISION) -> DataFrame:
    """Per variant: fold summary plus pooled metrics over its out-of-fold scores.

    ``scores`` holds ``variant, fold, unit_id, label, score``.  This is the row
    every detector comparison reports.
    """
    cards = scorecard(scores, [variant_col, fold_col], target)
    summary = cross_fold_summary(cards, [variant_col])
    pooled = pooled_metrics(scores, [variant_col], target)
    return summary.join(pooled, variant_col).select(
        variant_col, "n_folds", "n_test", "n_fail_test",
        "mean_roc_auc", "std_roc_auc", "mean_pr_auc", "std_pr_auc", "mean_recall_at_target",
        "pooled_roc_auc", "pooled_pr_auc", "pooled_recall_at_target")
