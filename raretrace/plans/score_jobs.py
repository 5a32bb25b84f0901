"""Jobs over stored out-of-fold scores: cleaning, blending and rare-event metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raretrace.operators import metrics
from raretrace.plans.common import labels, materialize
from raretrace.sources import tables


def average_seeds(raw_scores: DataFrame, unit_labels: DataFrame) -> DataFrame:
    """Drop NULL scores and exact repeats, average each unit's score over its seeds.

    A ``(run_id, fold, unit_id)`` holds one score per seed, so the distinct
    ``(seed, score)`` pairs are collected per unit (a handful at most) in the
    same aggregation that groups the unit, keeping this to one shuffle.
    """
    per_unit = (
        raw_scores.where(F.col("score").isNotNull())
        .groupBy("run_id", "fold", "unit_id")
        .agg(F.collect_set(F.struct("seed", "score")).alias("_s"), F.max("stage").alias("stage"))
    )
    averaged = per_unit.select(
        "run_id", "fold", "unit_id", "stage",
        F.size("_s").cast("int").alias("n_seeds"),
        # sorted, so that equal sets of scores have equal sums
        (F.aggregate(F.array_sort("_s"), F.lit(0.0), lambda acc, x: acc + x["score"]) / F.size("_s")).alias("score"),
    )
    return averaged.join(unit_labels.select("unit_id", F.col("fail").alias("label")), "unit_id").select(
        "run_id", "fold", "unit_id", "stage", "n_seeds", "label", "score")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_seeds(tables.oof_scores(spark, data_dir), labels(spark, data_dir))


def seed_averaged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned stored scores averaged over seeds, with each unit's failure label."""
    return scores(spark, data_dir)


def blend_runs(scored: DataFrame, run_a: str = "wf_logreg", run_b: str = "wf_gbt",
               name: str = "blend") -> DataFrame:
    """Equal-weight blend of two runs per fold and unit scored by both."""
    a = scored.where(F.col("run_id") == run_a).select("fold", "unit_id", "label", F.col("score").alias("_a"))
    b = scored.where(F.col("run_id") == run_b).select("fold", "unit_id", F.col("score").alias("_b"))
    return a.join(b, ["fold", "unit_id"]).select(
        F.lit(name).alias("run_id"), "fold", "unit_id", "label",
        ((F.col("_a") + F.col("_b")) / 2.0).alias("score"))


def model_blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of the stored logistic and boosted detector scores."""
    return blend_runs(scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and fold, one precision-recall point per distinct score."""
    curve = metrics.pr_curve(scores(spark, data_dir), ["run_id", "fold"])
    return curve.select("run_id", "fold", "threshold", "pos", "neg", "tp", "fp", "precision", "recall")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and fold, step-wise average precision (PR-AUC)."""
    return fold_scorecard(spark, data_dir).select("run_id", "fold", "pr_auc")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and fold, ROC-AUC with ties counting one half."""
    return fold_scorecard(spark, data_dir).select("run_id", "fold", "roc_auc")


def recall_at_precision_floor(spark: SparkSession, data_dir: str, target: float = 0.25) -> DataFrame:
    """Per run and fold, the best recall at precision >= target and its threshold."""
    return fold_scorecard(spark, data_dir, target).select("run_id", "fold", "recall_at_target", "threshold")


def fixed_cutoff_precision_recall(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Per run and fold, precision and recall at a fixed score cutoff."""
    return metrics.fixed_cutoff(scores(spark, data_dir), ["run_id", "fold"], cutoff)


def fold_scorecard(spark: SparkSession, data_dir: str, target: float = 0.25) -> DataFrame:
    """Per run and fold: counts, ROC-AUC, PR-AUC, recall at the precision floor."""
    return metrics.scorecard(scores(spark, data_dir), ["run_id", "fold"], target)


def cross_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, mean and population deviation of fold AUCs and mean fold recall."""
    return metrics.cross_fold_summary(fold_scorecard(spark, data_dir), ["run_id"])


def pooled_oof_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, metrics over all out-of-fold scores pooled across folds."""
    return metrics.pooled_metrics(scores(spark, data_dir), ["run_id"])


def line_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, fold and production line, the rare-event scorecard."""
    lab = labels(spark, data_dir).select("unit_id", "line_id")
    scored = scores(spark, data_dir).join(lab, "unit_id")
    return metrics.scorecard(scored, ["run_id", "fold", "line_id"])


def threshold_tuning_comparison(spark: SparkSession, data_dir: str, run: str = "wf_gbt",
                                cutoff: float = 0.5, target: float = 0.25) -> DataFrame:
    """Recall at the default cutoff against recall at the cutoff tuned for the precision floor.

    The tuned cutoff is chosen on the same rows it is scored on (in-sample).
    """
    pooled = scores(spark, data_dir).where(F.col("run_id") == run).withColumn("_all", F.lit(1))
    fixed = metrics.fixed_cutoff(pooled, ["_all"], cutoff).select(
        F.lit("cutoff_0.5").alias("method"), F.lit(float(cutoff)).alias("threshold"), "precision", "recall")
    curve = metrics.pr_curve(pooled, ["_all"])
    card = metrics.curve_metrics(curve, ["_all"], target)
    at_thr = card.join(curve.select("_all", "threshold", "precision"), ["_all", "threshold"], "left")
    tuned = at_thr.select(
        F.lit("tuned_p25").alias("method"), "threshold",
        F.coalesce(F.col("precision"), F.lit(0.0)).alias("precision"),
        F.col("recall_at_target").alias("recall"))
    return fixed.unionByName(tuned)


def held_out_thresholds(scored: DataFrame, cutoff: float = 0.5, target: float = 0.25) -> DataFrame:
    """What an alert threshold tuned on a run's earlier folds delivers on the next one.

    ``scored``: ``run_id, fold, label, score``.  Every fold but a run's first has a row; its own scores and those of
    later folds have no part in its ``threshold``.  A ratio without a denominator is 0.
    """
    keys = ["run_id", "fold"]
    # one short list of folds per run
    folds = scored.groupBy("run_id").agg(F.collect_set("fold").alias("_folds"))
    earlier = scored.join(F.broadcast(folds), "run_id").select(
        "run_id", F.explode(F.filter("_folds", lambda f: f > F.col("fold"))).alias("fold"), "label", "score")
    tuned = metrics.scorecard(earlier, keys, target).select(*keys, "threshold")
    held_out = scored.join(F.broadcast(tuned), keys)  # one row per run and fold
    at_tuned = metrics.fixed_cutoff(held_out, [*keys, "threshold"], F.col("threshold"))
    at_default = metrics.fixed_cutoff(held_out, keys, cutoff).select(
        *keys, F.col("precision").alias("default_precision"), F.col("recall").alias("default_recall"))
    return at_tuned.join(at_default, keys).select(
        *keys, "threshold", (F.col("tp") + F.col("fp")).alias("n_alerts"), "precision", "recall",
        "default_precision", "default_recall")


def held_out_alert_threshold(spark: SparkSession, data_dir: str, shuffled_run: str = "rnd_logreg") -> DataFrame:
    """Alert thresholds tuned on earlier folds, measured on the next, against the 0.5 cutoff.

    ``shuffled_run`` is left out: its folds are not in time order, so none of them is earlier than another.
    """
    return held_out_thresholds(materialize(scores(spark, data_dir).where(F.col("run_id") != shuffled_run)))


def stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the cumulative-stage runs joined to the stage order."""
    stages = tables.process_stages(spark, data_dir).select("stage", "stage_order")
    return scores(spark, data_dir).where(F.col("stage").isNotNull()).join(F.broadcast(stages), "stage")


def stage_risk_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean out-of-fold score of each stage's detector, in process order."""
    return stage_scores(spark, data_dir).groupBy("stage", "stage_order").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))


def stage_pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process stage, pooled metrics of the stored cumulative-stage scores."""
    pooled = metrics.pooled_metrics(stage_scores(spark, data_dir), ["stage", "stage_order"])
    return pooled.select("stage", "stage_order", "n_test", "n_fail_test",
                         "pooled_roc_auc", "pooled_pr_auc", "pooled_recall_at_target")
