"""Per-fold leak-free cleaning jobs and the cleaned export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raretrace.functions.columns import sensor_name
from raretrace.functions.quantiles import accuracy_for, approx_quantiles
from raretrace.operators import cleaning, splits
from raretrace.plans.common import indexed_units, materialize, units
from raretrace.session import work_path



def _train_long(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = indexed_units(spark, data_dir)
    return cleaning.fold_long(idx, splits.walk_forward_folds(splits.unit_count(idx)))


def fitted_state(spark: SparkSession, data_dir: str,
                 params: cleaning.CleanerParams = cleaning.CleanerParams()) -> DataFrame:
    return cleaning.fit_state(_train_long(spark, data_dir), params)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and sensor on the training rows: distinct values and missing fraction."""
    prof = cleaning.column_profile(_train_long(spark, data_dir))
    return prof.select("fold", sensor_name(F.col("pos")).alias("feature"), "n_distinct", "missing_frac")


def kept_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, whether each sensor survives cleaning."""
    prof = cleaning.column_profile(_train_long(spark, data_dir))
    keep = (F.col("n_distinct") > 1) & (F.col("missing_frac") <= F.lit(cleaning.CleanerParams().max_missing_frac))
    return prof.select("fold", sensor_name(F.col("pos")).alias("feature"), keep.alias("keep"))


def train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, the exact training median of each kept sensor."""
    return fitted_state(spark, data_dir).where("keep").select("fold", "feature", "median")


def missingness_gap_ranking(spark: SparkSession, data_dir: str,
                            params: cleaning.CleanerParams = cleaning.CleanerParams()) -> DataFrame:
    """Per fold, kept sensors by fail/pass missing-rate gap, with the selected indicators."""
    state = fitted_state(spark, data_dir, params).where("keep")
    return state.select("fold", "feature", "gap", F.col("indicator_rank").isNotNull().alias("selected"),
                        F.col("indicator_rank").alias("rank"))


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, 0/1 missing indicators of the selected sensors for every train and test unit."""
    idx = indexed_units(spark, data_dir)
    folds = splits.walk_forward_folds(splits.unit_count(idx))
    state = cleaning.fit_state(cleaning.fold_long(idx, folds))
    chosen = state.where(F.col("indicator_rank").isNotNull()).select("fold", "pos", "feature", "indicator_rank")
    members = splits.fold_membership(idx, folds, keep=["unit_id", "sensors"])
    # chosen holds at most folds x 30 rows
    rows = members.join(F.broadcast(chosen), "fold")
    return rows.select(
        "fold", "unit_id", F.concat(F.col("feature"), F.lit("__isna")).alias("indicator"),
        F.col("indicator_rank").alias("rank"),
        F.when(F.get(F.col("sensors"), F.col("pos")).isNull(), F.lit(1)).otherwise(F.lit(0)).alias("value"))


def leak_free_cleaner_state(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The frozen per-fold cleaner state, persisted for reuse on later rows.

    The stored table also holds the finite range of every sensor, which model inputs need.
    """
    state = fitted_state(spark, data_dir).select(
        "fold", "feature", "n_distinct", "missing_frac", "keep", "median", "gap", "indicator_rank",
        "finite_min", "finite_max")
    path = out_path or work_path(spark, "cleaner_state")
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("finite_min", "finite_max")


def cleaned_matrix(idx: DataFrame, folds: DataFrame,
                   params: cleaning.CleanerParams = cleaning.CleanerParams(),
                   model_input: bool = False) -> DataFrame:
    """Per fold and train/test unit: ``features`` array, ``columns`` names, ``role``."""
    state = cleaning.fit_state(cleaning.fold_long(idx, folds), params)
    arrays = cleaning.state_arrays(state)
    members = splits.fold_membership(idx, folds, keep=["unit_id", "row_idx", "ts", "fail", "sensors"])
    return cleaning.apply_state(members, arrays, model_input).drop("sensors")


def cleaned_fold_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's cleaner applied to its train and test units, in long layout."""
    idx = indexed_units(spark, data_dir)
    folds = splits.walk_forward_folds(splits.unit_count(idx))
    wide = cleaned_matrix(idx, folds)
    return wide.select("fold", "unit_id", "role",
                       F.explode(F.arrays_zip(F.col("columns").alias("column"),
                                              F.col("features").alias("value"))).alias("c")
                       ).select("fold", "unit_id", "role", "c.column", "c.value")


def cleaned_dataset_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the cleaner on all units and export the cleaned matrix with timestamp and label.

    The Parquet export is wide (one column per kept sensor and indicator, then
    ``timestamp`` and ``label``); the returned rows are its long form.  The
    column list is bounded by the sensor count, so it is read on the driver to
    name the export's columns.
    """
    u = materialize(units(spark, data_dir)).withColumn("fold", F.lit(0))
    all_rows = u.select("fold", "unit_id", "fail", F.lit("train").alias("role"),
                        F.posexplode("sensors").alias("pos", "value"))
    arrays = cleaning.state_arrays(cleaning.fit_state(all_rows))
    cleaned = cleaning.apply_state(u.select("fold", "unit_id", "ts", "fail", "sensors"), arrays)
    names = arrays.select("columns").first()["columns"]
    path = out_path or work_path(spark, "cleaned_export")
    cleaned.select("unit_id", *[F.col("features")[i].alias(c) for i, c in enumerate(names)],
                   F.col("ts").alias("timestamp"), F.col("fail").alias("label"),
                   ).write.mode("overwrite").parquet(path)
    exported = spark.read.parquet(path)
    long = exported.select(
        "unit_id", "timestamp", "label",
        F.posexplode(F.array(*[F.col(f"`{c}`") for c in names])).alias("position", "value"))
    column = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("position") + 1)
    return long.select("unit_id", "timestamp", "label", column.alias("column"), "position", "value")


def approx_column_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per fold and sensor: sketch distinct count (exact for 0 and 1) and exact missing fraction."""
    prof = cleaning.approx_profile(_train_long(spark, data_dir), rsd)
    return prof.select("fold", sensor_name(F.col("pos")).alias("feature"), "n_distinct_approx", "missing_frac")


def approx_train_medians(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Per fold, sketch medians of kept sensors within ``rank_error`` of the middle rank."""
    train_long = _train_long(spark, data_dir)
    prof = cleaning.approx_profile(train_long)
    keep = (F.col("n_distinct_approx") > 1) & (F.col("missing_frac") <= F.lit(0.55))
    kept = prof.where(keep).select("fold", "pos")
    values = train_long.join(F.broadcast(kept), ["fold", "pos"], "left_semi")
    med = approx_quantiles(values, ["fold", "pos"], "value", [0.5], accuracy_for(rank_error))
    return med.select("fold", sensor_name(F.col("pos")).alias("feature"), F.col("m").alias("n_values"), F.col("q_0").alias("median"))
