"""Detector backtests and the paired comparisons built on them.

Every job cleans each fold on its own training rows, fits a detector per fold
(``operators.detectors``; comparisons of boosted variants ``operators.boosting``), scores the fold's test rows,
and reports either one scorecard row per fold or one summary row per variant.
Comparison jobs append one line per variant to the result log, in the order in
which the job lists its variants.  Variants that differ only in their columns
share one cleaning pass, and all boosted models of a job are fitted together.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raretrace.functions.columns import cycle_features, sensor_columns
from raretrace.functions.quantiles import exact_quantiles
from raretrace.operators import boosting, cleaning, correlation, detectors, iforest, metrics, rca, smote, splits, treeshap
from raretrace.operators.cleaning import CleanerParams
from raretrace.plans.common import indexed_units, materialize
from raretrace.plans.feature_jobs import screened_clusters
from raretrace.session import saved, work_path
from raretrace.sources import result_log, tables

SCORECARD = ["variant", "fold", "n_test", "n_fail_test", "roc_auc", "pr_auc", "recall_at_target", "threshold"]


def _width(spark: SparkSession, data_dir: str) -> int:
    return len(sensor_columns(tables.unit_loads(spark, data_dir)))


def clean_members(members: DataFrame, params: CleanerParams = CleanerParams(),
                  model_input: bool = True) -> DataFrame:
    """Fit the cleaner on each fold's train rows and apply it to all of the fold's rows.

    ``members``: ``fold, unit_id, role, fail, sensors``.  Returns the same rows
    with ``features`` (cleaned array) and ``columns`` (its names).
    """
    train_long = members.where(F.col("role") == "train").select(
        "fold", "unit_id", "fail", "role", F.posexplode("sensors").alias("pos", "value"))
    arrays = cleaning.state_arrays(cleaning.fit_state(train_long, params))
    return cleaning.apply_state(members, arrays, model_input).drop("sensors")


def walk_forward_members(idx: DataFrame, folds: DataFrame | None = None) -> DataFrame:
    folds = folds if folds is not None else splits.walk_forward_folds(splits.unit_count(idx))
    return splits.fold_membership(idx, folds, keep=["unit_id", "fail", "sensors"])


def oof_scores(members: DataFrame, spec: detectors.DetectorSpec, params: CleanerParams = CleanerParams(),
               seeds: tuple[int, ...] = (42,)) -> DataFrame:
    cleaned = materialize(clean_members(members, params))
    oof, _ = detectors.backtest(cleaned, spec, seeds)
    return oof


def fold_cards(oof: DataFrame, variant: str) -> DataFrame:
    card = metrics.scorecard(oof, ["fold"])
    return card.select(F.lit(variant).alias("variant"), "fold", *metrics.SCORECARD_COLUMNS).select(*SCORECARD)


def write_oof(oof: DataFrame, spark: SparkSession, name: str, out_dir: str | None) -> DataFrame:
    """Persist the out-of-fold scores table ``fold, unit_id, label, score``."""
    path = os.path.join(out_dir or work_path(spark, "oof"), name)
    oof.select("fold", "unit_id", "label", "score").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def single_backtest(spark: SparkSession, data_dir: str, spec: detectors.DetectorSpec, variant: str,
                    out_dir: str | None = None) -> DataFrame:
    oof = write_oof(oof_scores(walk_forward_members(indexed_units(spark, data_dir)), spec), spark, variant, out_dir)
    return fold_cards(oof, variant)


def logistic_walk_forward_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Walk-forward backtest of the class-balanced logistic detector: one scorecard row per fold."""
    return single_backtest(spark, data_dir, detectors.LOGREG, "logreg", out_dir)


def random_forest_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Walk-forward backtest of the class-balanced random forest: one scorecard row per fold."""
    return single_backtest(spark, data_dir, detectors.FOREST, "forest", out_dir)


def boosted_tree_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Walk-forward backtest of the class-balanced boosted trees: one scorecard row per fold."""
    return single_backtest(spark, data_dir, detectors.GBT, "gbt", out_dir)


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, isolation-forest scores of the test units from a forest fitted on train rows."""
    members = walk_forward_members(indexed_units(spark, data_dir))
    cleaned = materialize(clean_members(members))
    return iforest.isolation_forest(cleaned)


def importance_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each input column in each fold's boosted detector, repeated for every test unit."""
    cleaned, models = boosted_detectors(spark, data_dir)
    columns = fold_columns(cleaned)
    rows = []
    for fold, model in models.items():
        weights = model.featureImportances.toArray()
        if len(weights) != len(columns[fold]):
            weights = [1.0] * len(columns[fold])
        rows += [(fold, name, abs(float(w))) for name, w in zip(columns[fold], weights)]
    # one row per fold and model input column: bounded by the model, not the data
    table = spark.createDataFrame(rows, "fold int, feature string, phi double")
    test = cleaned.where(F.col("role") == "test").select("fold", "unit_id")
    return test.join(F.broadcast(table), "fold").select("fold", "unit_id", "feature", "phi")


def boosted_detectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[int, GBTClassificationModel]]:
    """The cleaned walk-forward rows and each fold's boosted detector, as ``boosted_tree_backtest`` fits it."""
    cleaned = materialize(clean_members(walk_forward_members(indexed_units(spark, data_dir))))
    _, models = detectors.backtest(cleaned, detectors.GBT)
    return cleaned, {fold: model for (fold, _), model in models.items()}


def fold_columns(cleaned: DataFrame) -> dict[int, list[str]]:
    """Names of each fold's input columns: one short list per fold."""
    return {r["fold"]: list(r["columns"]) for r in cleaned.groupBy("fold").agg(F.first("columns").alias("columns")).collect()}


def summarise(spark: SparkSession, scored: DataFrame, study: str, log_path: str | None, listed: list[str],
              notes: DataFrame | None = None) -> DataFrame:
    """Variant summary rows; each is appended to the result log as one JSON line.

    ``listed`` is the order of the lines.  The line of the variant with the
    highest pooled PR-AUC, the first listed of equals, also holds ``"best":
    true``.  ``notes`` (``variant`` and further columns) adds fields to lines.
    """
    summary = metrics.variant_summary(scored).checkpoint()
    place = F.array_position(F.array(*map(F.lit, listed)), F.col("variant"))
    # one row per variant
    best = summary.agg(F.max_by("variant", F.struct(F.coalesce("pooled_pr_auc", F.lit(-1.0)), -place)).alias("v"))
    lines = summary.select(
        F.lit(study).alias("hypothesis"), "variant", F.col("variant").alias("name"), "pooled_pr_auc",
        "pooled_roc_auc", "mean_recall_at_target", "n_folds", place.alias("_place"),
        F.when(F.col("variant") == best.scalar(), F.lit(True)).alias("best"))
    if notes is not None:
        lines = lines.join(F.broadcast(notes), "variant", "left")
    result_log.append(spark, log_path or work_path(spark, "result_log"), lines.drop("variant"), order="_place")
    return summary


def variant(cleaned: DataFrame, name: str, keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Cleaned rows as input of one variant's detector, with only the columns whose name ``keep`` accepts."""
    features = F.col("features")
    if keep is not None:
        pairs = F.filter(F.arrays_zip("columns", "features"), lambda c: keep(c["columns"]))
        features = F.transform(pairs, lambda c: c["features"])
    return cleaned.select(F.lit(name).alias("variant"), F.col("fold").cast("int").alias("fold"), "unit_id", "role",
                          F.col("fail").cast("int").alias("fail"), features.alias("features"))


def sensor_position(column: Column) -> Column:
    """Position of the sensor that a cleaned column or indicator comes from."""
    return F.regexp_extract(column, r"^f(\d+)", 1).cast("int")


def tag(oof: DataFrame, variant: str) -> DataFrame:
    return oof.select(F.lit(variant).alias("variant"), "fold", "unit_id", "label", "score")


def validation_optimism_gap(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Logistic detector under walk-forward folds against shuffled stratified folds."""
    idx = indexed_units(spark, data_dir)
    wf = oof_scores(walk_forward_members(idx), detectors.LOGREG)
    assignment = splits.stratified_folds(idx, k=5, seed=42)
    rnd_members = splits.stratified_membership(idx.select("unit_id", "fail", "sensors"), assignment, 5)
    rnd = oof_scores(rnd_members, detectors.LOGREG)
    return summarise(spark, tag(wf, "walk_forward").unionByName(tag(rnd, "random_kfold")),
                     "validation_optimism_gap", log_path, ["walk_forward", "random_kfold"])


def missing_indicator_ablation(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Boosted detector without and with missing-value indicator columns."""
    cleaned = materialize(clean_members(walk_forward_members(indexed_units(spark, data_dir))))
    off = variant(cleaned, "indicators_off", lambda c: ~c.endswith("__isna"))
    scored = boosting.backtest(off.unionByName(variant(cleaned, "indicators_on")))
    return summarise(spark, scored, "missing_indicator_ablation", log_path, ["indicators_off", "indicators_on"])


def _pad(features: Column, width: int) -> Column:
    """Pad an array with NULLs (missing) to a fixed width."""
    return F.concat(features, F.array_repeat(F.lit(None).cast("double"), F.lit(width) - F.size(features)))


def cluster_reduce_per_fold(cleaned: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Replace each fold's cleaned columns by the means of their correlation clusters.

    Clusters are found on the fold's train rows only; the same members are
    averaged on its test rows.  Columns of different folds have different
    counts, so arrays are padded to the widest fold for the moment job.
    """
    width = cleaned.agg(F.max(F.size("features"))).first()[0] or 0
    train = cleaned.where(F.col("role") == "train").select("fold", _pad(F.col("features"), width).alias("vec"))
    shift = correlation.column_means(train, "vec", width)
    pairs = correlation.pair_table(correlation.pair_moments(train, ["fold"], "vec", width, shift), ["fold"])
    nodes = cleaned.select("fold", F.posexplode("columns").alias("node", "_c")).select("fold", "node").distinct()
    edges = pairs.where(F.col("abs_r") >= F.lit(threshold)).select("fold", F.col("a").alias("src"),
                                                                 F.col("b").alias("dst"))
    comp = correlation.connected_components(nodes, edges)
    members = correlation.cluster_members(comp, ["fold"])
    spec = members.groupBy("fold").agg(F.array_sort(F.collect_list(F.struct("cluster_id", "members"))).alias("_cl"))

    def mean_of(c):
        vals = F.transform(c["members"], lambda p: F.get(F.col("features"), p))
        return F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / F.size(vals)

    # one row per fold
    joined = cleaned.join(F.broadcast(spec), "fold")
    return joined.withColumn("features", F.transform("_cl", mean_of)).withColumn(
        "columns", F.transform("_cl", lambda c: F.concat(F.lit("cluster_"), c["cluster_id"].cast("string"),
                                                         F.lit("_mean")))).drop("_cl")


def cluster_reduction_ablation(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Boosted detector on all cleaned sensors against the same data reduced to cluster means."""
    cleaned = materialize(clean_members(walk_forward_members(indexed_units(spark, data_dir))))
    reduced = materialize(variant(cluster_reduce_per_fold(cleaned), "clustered"))
    scored = boosting.backtest(variant(cleaned, "all_features").unionByName(reduced))
    return summarise(spark, scored, "cluster_reduction_ablation", log_path, ["all_features", "clustered"])


def imbalance_strategy_comparison(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Class-weighted boosting against boosting on SMOTE-augmented train rows.

    Augmented folds have equal classes, so their rows all weigh the same.  A
    fold with too few failures to oversample is trained with class weights;
    ``method`` in the result log names what was used.
    """
    cleaned = materialize(clean_members(walk_forward_members(indexed_units(spark, data_dir))))
    train = cleaned.where(F.col("role") == "train").select("fold", "unit_id", "fail", "features")
    augmented = materialize(smote.smote(train))
    smoted = augmented.select(
        "fold", F.coalesce("unit_id", -F.col("sample").cast("long") - 1).alias("unit_id"),
        F.lit("train").alias("role"), F.col("label").alias("fail"), "features")
    test = cleaned.where(F.col("role") == "test").select(smoted.columns)
    scored = boosting.backtest(variant(cleaned, "class_weight").unionByName(
        variant(smoted.unionByName(test), "smote")))
    used = augmented.groupBy("fold").agg(F.bool_or("synthetic").alias("_s")).agg(F.array_join(F.array_sort(
        F.collect_set(F.when(F.col("_s"), "smote").otherwise("class_weight"))), "+").alias("method"))
    notes = used.select(F.lit("smote").alias("variant"), "method").unionByName(
        spark.range(1).select(F.lit("class_weight").alias("variant"), F.lit("class_weight").alias("method")))
    return summarise(spark, scored, "imbalance_strategy_comparison", log_path, ["class_weight", "smote"], notes)


def screened_features(idx: DataFrame, folds: DataFrame, width: int) -> DataFrame:
    """Per fold: means of the screened sensor clusters (top 120 by F, clustered at 0.98), median-filled."""
    sc = screened_clusters(idx, folds, width)
    spec = correlation.cluster_members(
        sc.select("fold", F.col("pos").alias("node"), F.col("cluster_id").alias("component")), ["fold"])
    per_fold = spec.groupBy("fold").agg(F.array_sort(F.collect_list(F.struct("cluster_id", "members"))).alias("_cl"))
    members = splits.fold_membership(idx, folds, keep=["unit_id", "fail", "sensors"])

    def mean_of(c):
        vals = F.filter(F.transform(c["members"], lambda p: F.get(F.col("sensors"), p)), lambda x: x.isNotNull())
        return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / F.size(vals))

    # one row per fold
    reduced = members.join(F.broadcast(per_fold), "fold").select(
        "fold", "unit_id", "role", "fail", F.transform("_cl", mean_of).alias("raw"),
        F.transform("_cl", lambda c: F.concat(F.lit("cluster_"), c["cluster_id"].cast("string"),
                                              F.lit("_mean"))).alias("columns"))
    reduced = materialize(reduced)
    long = reduced.where(F.col("role") == "train").select("fold", F.posexplode("raw").alias("pos", "value"))
    finite = F.abs(F.col("value")) != F.lit(float("inf"))
    med = exact_quantiles(long, ["fold", "pos"], "value", [0.5], method="midpoint")
    bounds = long.where(finite).groupBy("fold", "pos").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    fills = med.join(bounds, ["fold", "pos"], "left").groupBy("fold").agg(
        F.array_sort(F.collect_list(F.struct("pos", "q_0", "lo", "hi"))).alias("_f"))
    inf = F.lit(float("inf"))

    def fill(x, i):
        f = F.get(F.col("_f"), i)
        v = F.coalesce(x, f["q_0"], F.lit(0.0))
        return F.when(v == inf, F.coalesce(f["hi"], F.lit(0.0))).when(v == -inf, F.coalesce(f["lo"], F.lit(0.0))).otherwise(v)

    # one row per fold
    return reduced.join(F.broadcast(fills), "fold", "left").select(
        "fold", "unit_id", "role", "fail", F.transform("raw", fill).alias("features"), "columns")


def detector_family_selection(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Logistic, forest, boosted and screened-boosted detectors; the log names the best by pooled PR-AUC."""
    idx = indexed_units(spark, data_dir)
    folds = splits.walk_forward_folds(splits.unit_count(idx))
    cleaned = materialize(clean_members(walk_forward_members(idx, folds)))
    screened = materialize(screened_features(idx, folds, _width(spark, data_dir)))
    scored = boosting.backtest(variant(cleaned, "gbt_all").unionByName(variant(screened, "gbt_screened")))
    for name, spec in [("logreg_all", detectors.LOGREG), ("forest_all", detectors.FOREST)]:
        oof, _ = detectors.backtest(cleaned, spec)
        scored = scored.unionByName(tag(oof, name))
    return summarise(spark, scored, "detector_family_selection", log_path,
                     ["logreg_all", "forest_all", "gbt_all", "gbt_screened"])


def retraining_policy_comparison(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Boosted detector retrained on an expanding window against a rolling 30% window."""
    idx = indexed_units(spark, data_dir)
    n = splits.unit_count(idx)
    expanding, rolling = (materialize(clean_members(walk_forward_members(idx, folds)))
                          for folds in (splits.walk_forward_folds(n), splits.rolling_folds(n)))
    scored = boosting.backtest(variant(expanding, "expanding").unionByName(variant(rolling, "rolling30")))
    return summarise(spark, scored, "retraining_policy_comparison", log_path, ["expanding", "rolling30"])


def time_feature_ablation(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Boosted detector without and with the six cyclic time features added before cleaning."""
    width = _width(spark, data_dir)
    idx = indexed_units(spark, data_dir)
    timed = idx.withColumn("sensors", F.concat("sensors", F.array(*cycle_features(F.col("ts")))))
    cleaned = materialize(clean_members(walk_forward_members(timed)))
    without = variant(cleaned, "without_time", lambda c: sensor_position(c) < width)
    scored = boosting.backtest(without.unionByName(variant(cleaned, "with_time")))
    return summarise(spark, scored, "time_feature_ablation", log_path, ["without_time", "with_time"])


def blend_comparison(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Logistic, boosted and their equal-weight blend (seed 0, no indicators)."""
    members = walk_forward_members(indexed_units(spark, data_dir))
    cleaned = materialize(clean_members(members, cleaning.NO_INDICATORS))
    lr, _ = detectors.backtest(cleaned, detectors.LOGREG, seeds=(0,))
    gb, _ = detectors.backtest(cleaned, detectors.GBT, seeds=(0,))
    blend = lr.alias("a").join(gb.alias("b"), ["fold", "unit_id", "label"]).select(
        "fold", "unit_id", "label", ((F.col("a.score") + F.col("b.score")) / 2.0).alias("score"))
    scored = tag(lr, "logreg").unionByName(tag(gb, "gbt")).unionByName(tag(blend, "blend"))
    return summarise(spark, scored, "blend_comparison", log_path, ["logreg", "gbt", "blend"])


def cumulative_stage_backtest(spark: SparkSession, data_dir: str, log_path: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Per stage, a boosted detector on the sensors of that stage and all earlier ones, pooled.

    The folds are cleaned once; each stage then takes its columns.  Indicator
    columns belong to no stage and are off.  A stage without sensors is left out.
    """
    # the caller's stage table: a handful of rows
    stages = tables.process_stages(spark, data_dir).orderBy("stage_order").collect()
    members = walk_forward_members(indexed_units(spark, data_dir))
    cleaned = materialize(clean_members(members, cleaning.NO_INDICATORS))

    def up_to(order: int) -> Callable[[Column], Column]:
        ranges = [(s["first_sensor"], s["last_sensor"]) for s in stages if s["stage_order"] <= order]
        return lambda c: reduce(or_, (sensor_position(c).between(*r) for r in ranges))

    rows = reduce(DataFrame.unionByName, (variant(cleaned, s["stage"], up_to(s["stage_order"])) for s in stages))
    order = F.broadcast(tables.process_stages(spark, data_dir).select(F.col("stage").alias("variant"), "stage_order"))
    scored = boosting.backtest(rows.where(F.size("features") > 0)).join(order, "variant").withColumnRenamed(
        "variant", "stage")
    path = os.path.join(out_dir or work_path(spark, "stage_scores"), "stage_scores")
    scored.select("stage", "fold", "unit_id", "score").write.mode("overwrite").parquet(path)
    pooled = metrics.pooled_metrics(scored, ["stage", "stage_order"]).checkpoint()
    result_log.append(spark, log_path or work_path(spark, "result_log"), pooled.select(
        F.lit("cumulative_stage_backtest").alias("hypothesis"), F.col("stage").alias("name"), "pooled_pr_auc",
        "pooled_roc_auc", "stage_order"), order="stage_order")
    return pooled.select("stage", F.col("stage_order").cast("int").alias("stage_order"), "n_test", "n_fail_test",
                         "pooled_roc_auc", "pooled_pr_auc", "pooled_recall_at_target")


def smote_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, cleaned train rows plus synthetic failing rows, one row per row and column."""
    members = walk_forward_members(indexed_units(spark, data_dir))
    # columns of readings take far less room as Parquet than as a checkpoint's rows
    train = saved(clean_members(members.where(F.col("role") == "train"), model_input=False))
    # one row per fold
    names = saved(train.groupBy("fold").agg(F.first("columns").alias("columns")))
    out = smote.smote(train.select("fold", "unit_id", "fail", "features")).join(F.broadcast(names), "fold")
    return out.select("fold", "unit_id", "sample", "synthetic", "label",
                      F.explode(F.arrays_zip(F.col("columns").alias("column"),
                                             F.col("features").alias("value"))).alias("c")).select(
        "fold", "unit_id", "sample", "synthetic", "label", "c.column", "c.value")


def explained_units(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact attributions of each fold's boosted detector for its test units, written under ``out_dir``.

    ``attributions``: ``fold, unit_id, feature, phi``, one row per input column.  ``base_values``: ``fold,
    base_value``.  ``log_odds``: ``fold, unit_id, log_odds``.  For every unit the fold's base value and the
    unit's attributions add up to its log-odds of failure.  The detectors themselves are saved under ``detectors``.
    """
    cleaned, fitted = boosted_detectors(spark, data_dir)
    models = {}
    for fold, model in fitted.items():
        path = os.path.join(out_dir, "detectors", str(fold))
        model.save(path)
        models[fold] = treeshap.read_trees(spark, path)
    explained = materialize(treeshap.attribute(cleaned.where(F.col("role") == "test"), models))
    # one row per fold
    names = spark.createDataFrame([(fold, columns) for fold, columns in fold_columns(cleaned).items()],
                                  "fold int, columns array<string>")
    pairs = explained.join(F.broadcast(names), "fold").select(
        "fold", "unit_id", F.inline(F.arrays_zip(F.col("columns").alias("feature"), F.col("phi").alias("phi"))))
    base = spark.createDataFrame([(fold, treeshap.base_value(model)) for fold, model in models.items()],
                                 "fold int, base_value double")
    written = []
    for name, table in (("attributions", pairs.toDF("fold", "unit_id", "feature", "phi")), ("base_values", base),
                        ("log_odds", explained.select("fold", "unit_id", "log_odds"))):
        path = os.path.join(out_dir, name)
        table.write.parquet(path)
        written.append(spark.read.parquet(path))
    return written[0], written[1], written[2]


def tree_attributions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per test unit, exact TreeSHAP attributions of its fold's boosted detector to every input column."""
    return explained_units(spark, data_dir, out_dir or work_path(spark, "explained"))[0]


def tree_attribution_mass(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per fold, how much each process tool's columns move the freshly fitted boosted detector's scores.

    ``mass`` adds up the absolute attributions of the tool's input columns over the fold's test units and
    ``confidence`` is its share of the fold.  The attributions are written as ``explained_units`` says.
    """
    attributions, _, log_odds = explained_units(spark, data_dir, out_dir or work_path(spark, "explained"))
    mass = materialize(rca.feature_mass(attributions, ["fold"]))
    stages = tables.process_stages(spark, data_dir)
    columns = rca.tool_of(mass.select("fold", "feature"), stages).groupBy("fold", "tool").agg(
        F.count(F.lit(1)).cast("int").alias("n_features"))
    units = log_odds.groupBy("fold").agg(F.count(F.lit(1)).alias("n_units"))
    return rca.tool_masses(mass, stages, ["fold"]).join(columns, ["fold", "tool"], "left").join(units, "fold").select(
        "fold", "tool", "n_units", F.coalesce("n_features", F.lit(0)).alias("n_features"), "mass", "confidence", "rank")
