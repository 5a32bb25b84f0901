"""Result-log jobs: loading the log, leaderboards, study summaries and appending run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raretrace.operators import metrics
from raretrace.plans.score_jobs import scores
from raretrace.session import work_path
from raretrace.sources import result_log, tables


def _zero_if_missing(c: str) -> F.Column:
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    results, _ = result_log.parse_log(tables.read_table(spark, data_dir, "result_log"))
    return results


def result_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON Lines result log parsed into typed rows in log order (malformed lines set aside)."""
    return load_results(spark, data_dir)


def result_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the result log that are not one complete JSON object, with a reason."""
    _, rejects = result_log.parse_log(tables.read_table(spark, data_dir, "result_log"))
    return rejects


def leaderboard(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top logged runs by pooled PR-AUC with recall at target and a study:name label."""
    res = load_results(spark, data_dir).select(
        "seq",
        F.concat(F.coalesce("hypothesis", F.lit("H")), F.lit(":"), F.coalesce("name", F.lit("run"))).alias("label"),
        _zero_if_missing("pooled_pr_auc").alias("pooled_pr_auc"),
        _zero_if_missing("mean_recall_at_target").alias("mean_recall_at_target"))
    ranked = res.orderBy(F.desc("pooled_pr_auc"), F.asc("seq")).limit(top)
    w = Window.orderBy(F.desc("pooled_pr_auc"), F.asc("seq"))
    # at most ``top`` rows reach this window
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "seq", "label",
                         "pooled_pr_auc", "mean_recall_at_target")


def best_variant_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study, the variant with the highest pooled PR-AUC, earliest logged winning ties."""
    res = load_results(spark, data_dir).select(
        F.coalesce("hypothesis", F.lit("unknown")).alias("study"), "seq", "name",
        _zero_if_missing("pooled_pr_auc").alias("pooled_pr_auc"))
    best = res.groupBy("study").agg(
        F.max_by(F.struct("seq", "name", "pooled_pr_auc"), F.struct(F.col("pooled_pr_auc"), -F.col("seq"))).alias("b"),
        F.count(F.lit(1)).alias("n_runs"))
    return best.select("study", "b.seq", "b.name", "b.pooled_pr_auc", "n_runs")


def results_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged results grouped by study in log order, with run counts."""
    res = load_results(spark, data_dir).select(
        F.coalesce("hypothesis", F.lit("unknown")).alias("study"),
        F.struct("seq", "name", "pooled_pr_auc", "mean_recall_at_target").alias("run"))
    return res.groupBy("study").agg(
        F.count(F.lit(1)).alias("n_runs"), F.array_sort(F.collect_list("run")).alias("runs"))


def run_summaries(scored: DataFrame) -> DataFrame:
    """Per run: pooled metrics over all its scores and its fold count."""
    pooled = metrics.pooled_metrics(scored, ["run_id"])
    folds = scored.groupBy("run_id").agg(F.count_distinct("fold").cast("int").alias("n_folds"))
    return pooled.join(folds, "run_id").select(
        F.col("run_id").alias("name"), "pooled_pr_auc", "pooled_roc_auc", "pooled_recall_at_target", "n_folds")


def log_run_results(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Pooled metrics per stored run, each appended as one JSON line to the result log."""
    rows = run_summaries(scores(spark, data_dir)).checkpoint()
    result_log.append(spark, log_path or work_path(spark, "result_log"), rows)
    return rows
