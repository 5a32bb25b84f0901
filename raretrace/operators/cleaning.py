"""Leak-free cleaning, fitted per fold on training rows only.

The fitted state of a fold is a small table with one row per sensor:
``n_distinct, missing_frac, keep, median, gap, indicator_rank``.  It is
computed from the long layout ``(fold, unit_id, fail, pos, value)`` of the
fold's training rows, so the test rows of a fold never reach it.  Applying
the state to any rows (train, test, or later data) is a broadcast join
against that table, which is bounded by folds x sensors.

Rules (defaults in ``CleanerParams``):

* keep a sensor when it has more than one distinct non-missing value and a
  missing fraction of at most 0.55;
* fill a kept sensor's missing values with its exact training median;
* among kept sensors, ``gap`` = |missing rate among failures - among passes|;
  the (at most 30) largest gaps of at least 0.05 get a 0/1 indicator
  ``<sensor>__isna``, ranked by gap, ties by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raretrace.functions.columns import nan_to_null
from raretrace.functions.quantiles import approx_quantiles, exact_quantiles
from raretrace.operators import splits
from raretrace.session import checkpoint_root


@dataclass(frozen=True)
class CleanerParams:
    max_missing_frac: float = 0.55
    min_gap: float = 0.05
    max_indicators: int = 30


NO_INDICATORS = CleanerParams(min_gap=2.0)


def fold_long(indexed_units: DataFrame, folds: DataFrame, role: str = "train") -> DataFrame:
    """Long readings of each fold's train rows (or train and test rows with ``role='all'``)."""
    if role == "train":
        rows = splits.train_rows(indexed_units, folds, keep=["unit_id", "fail", "sensors"])
        rows = rows.withColumn("role", F.lit("train"))
    else:
        rows = splits.fold_membership(indexed_units, folds, keep=["unit_id", "fail", "sensors"])
    long = rows.select("fold", "unit_id", "fail", "role", F.posexplode("sensors").alias("pos", "value"))
    return long.withColumn("value", nan_to_null(F.col("value")))


def distinct_values(train_long: DataFrame) -> DataFrame:
    """Per fold and sensor, the number of distinct non-missing values: ``fold, pos, n_distinct``.

    A training row belongs to several overlapping folds.  Readings are first
    grouped by sensor and value, with one bit for each fold the value occurs
    in, so each distinct value crosses the shuffle once rather than once per
    fold.  Values with the same folds are then counted together.
    """
    bits = 62
    present = train_long.where(F.col("value").isNotNull())
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("fold", F.lit(bits)).cast("int"))
    per_value = present.groupBy("pos", (F.col("value") + F.lit(0.0)).alias("value"),
                                F.floor(F.col("fold") / bits).alias("_block")).agg(F.bit_or(bit).alias("_folds"))
    alike = per_value.groupBy("pos", "_block", "_folds").agg(F.count(F.lit(1)).alias("_n"))
    places = F.filter(F.sequence(F.lit(0), F.lit(bits - 1)), lambda i: F.getbit("_folds", i) == 1)
    return alike.select("pos", "_n", "_block", F.explode(places).alias("_bit")).groupBy(
        (F.col("_block") * bits + F.col("_bit")).cast(train_long.schema["fold"].dataType).alias("fold"), "pos").agg(
            F.sum("_n").alias("n_distinct"))


def _profile(train_long: DataFrame) -> DataFrame:
    """Per fold and sensor: distinct values, missing rates by class and finite range.

    The counts and extremes are ordinary aggregates, combined map-side into
    one row per fold and sensor per task; the distinct count comes from
    ``distinct_values``.  Splitting them avoids the row expansion Spark uses
    to mix distinct and ordinary aggregates.
    """
    missing = F.col("value").isNull()
    fail = F.col("fail") == 1
    finite = F.when(F.abs(F.col("value")) != F.lit(float("inf")), F.col("value"))
    stats = train_long.groupBy("fold", "pos").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(missing).alias("_m"),
        F.count_if(fail).alias("_nf"),
        F.count_if(~fail).alias("_np"),
        F.count_if(fail & missing).alias("_mf"),
        F.count_if(~fail & missing).alias("_mp"),
        F.min(finite).alias("finite_min"),
        F.max(finite).alias("finite_max"),
    )
    out = stats.join(distinct_values(train_long), ["fold", "pos"], "left")
    return out.select("fold", "pos", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
                      (F.col("_m") / F.col("_n")).alias("missing_frac"),
                      (F.col("_n") - F.col("_m")).alias("n_present"),
                      "_nf", "_np", "_mf", "_mp", "finite_min", "finite_max")


def column_profile(train_long: DataFrame) -> DataFrame:
    """Per fold and sensor: distinct non-missing values and missing fraction."""
    return _profile(train_long).select("fold", "pos", "n_distinct", "missing_frac")


def _decisions(profile: DataFrame, params: CleanerParams) -> DataFrame:
    keep = (F.col("n_distinct") > 1) & (F.col("missing_frac") <= F.lit(params.max_missing_frac))
    gap = F.when((F.col("_nf") > 0) & (F.col("_np") > 0),
                 F.abs(F.col("_mf") / F.col("_nf") - F.col("_mp") / F.col("_np")))
    d = profile.select("fold", "pos", "n_distinct", "missing_frac", keep.alias("keep"),
                       F.when(keep, gap).alias("gap"), "finite_min", "finite_max", "n_present")
    eligible = F.col("keep") & F.col("gap").isNotNull() & (F.col("gap") >= F.lit(params.min_gap))
    # one row per sensor within a fold: the ranking window is bounded by the schema
    by_gap = Window.partitionBy("fold", eligible).orderBy(F.desc("gap"), F.asc("pos"))
    ranked = d.withColumn("_r", F.row_number().over(by_gap))
    return ranked.withColumn(
        "indicator_rank",
        F.when(eligible & (F.col("_r") <= params.max_indicators), F.col("_r")).cast("int")).drop("_r")


def fit_state(train_long: DataFrame, params: CleanerParams = CleanerParams(),
              median_accuracy: int | None = None) -> DataFrame:
    """Frozen cleaner state per fold and sensor.

    Columns: ``fold, pos, feature, n_distinct, missing_frac, keep, median, gap, indicator_rank``.
    ``median_accuracy`` switches the medians to a sketch with that accuracy.
    """
    # folds x sensors rows, used three times below: written once
    checkpoint_root(train_long.sparkSession)
    decisions = _decisions(_profile(train_long), params).checkpoint()
    kept = decisions.where("keep").select("fold", "pos")
    kept_values = train_long.join(F.broadcast(kept), ["fold", "pos"], "left_semi")
    if median_accuracy:
        med = approx_quantiles(kept_values, ["fold", "pos"], "value", [0.5], median_accuracy)
    else:
        med = exact_quantiles(kept_values, ["fold", "pos"], "value", [0.5], method="midpoint")
    med = med.select("fold", "pos", F.col("q_0").alias("median"))
    state = decisions.join(med, ["fold", "pos"], "left")
    return state.select(
        "fold", "pos", F.concat(F.lit("f"), F.col("pos").cast("string")).alias("feature"),
        "n_distinct", "missing_frac", "keep", "median", "gap", "indicator_rank", "finite_min", "finite_max")


def state_arrays(state: DataFrame) -> DataFrame:
    """One row per fold with the applied columns as arrays, in output order.

    ``kept_pos``/``kept_median``: kept sensors by position with their fill
    values; ``ind_pos``: indicator sensors by rank; ``columns``: output names.
    """
    kept = F.array_sort(F.collect_list(F.when(F.col("keep"), F.struct("pos", "median", "finite_min", "finite_max"))))
    ind = F.array_sort(F.collect_list(F.when(F.col("indicator_rank").isNotNull(),
                                             F.struct("indicator_rank", "pos"))))
    rows = state.groupBy("fold").agg(kept.alias("_k"), ind.alias("_i"))
    names = F.concat(
        F.transform("_k", lambda s: F.concat(F.lit("f"), s["pos"].cast("string"))),
        F.transform("_i", lambda s: F.concat(F.lit("f"), s["pos"].cast("string"), F.lit("__isna"))))
    return rows.select(
        "fold",
        F.transform("_k", lambda s: s["pos"]).alias("kept_pos"),
        F.transform("_k", lambda s: s["median"]).alias("kept_median"),
        F.transform("_k", lambda s: s["finite_min"]).alias("kept_lo"),
        F.transform("_k", lambda s: s["finite_max"]).alias("kept_hi"),
        F.transform("_i", lambda s: s["pos"]).alias("ind_pos"),
        names.alias("columns"))


def cleaned_values(sensors, kept_pos, kept_median, ind_pos):
    """Array expression: kept sensors filled with medians, then 0/1 indicators."""
    filled = F.transform(kept_pos, lambda p, i: F.coalesce(nan_to_null(F.get(sensors, p)), F.get(kept_median, i)))
    flags = F.transform(ind_pos, lambda p: F.when(nan_to_null(F.get(sensors, p)).isNull(), F.lit(1.0))
                        .otherwise(F.lit(0.0)))
    return F.concat(filled, flags)


def bounded(features, kept_lo, kept_hi):
    """Infinite readings replaced by the training range's finite extremes (model input only).

    Model fitters reject infinities; a reading of +inf is read as "above every
    finite training value", so it becomes the training maximum, and -inf the
    minimum.  Indicator columns are 0/1 and pass through.
    """
    inf = F.lit(float("inf"))
    return F.transform(features, lambda x, i: F.when(
        (x == inf) & (i < F.size(kept_hi)), F.coalesce(F.get(kept_hi, i), F.lit(0.0))).when(
        (x == -inf) & (i < F.size(kept_lo)), F.coalesce(F.get(kept_lo, i), F.lit(0.0))).otherwise(x))


def apply_state(rows: DataFrame, arrays: DataFrame, model_input: bool = False) -> DataFrame:
    """Rows with ``fold`` and ``sensors`` get ``features`` (the cleaned array) and ``columns``.

    ``arrays`` has one row per fold (``state_arrays``), so it is broadcast.
    With ``model_input`` infinite readings are bounded (see ``bounded``).
    """
    joined = rows.join(F.broadcast(arrays), "fold")
    values = cleaned_values(F.col("sensors"), F.col("kept_pos"), F.col("kept_median"), F.col("ind_pos"))
    if model_input:
        values = bounded(values, F.col("kept_lo"), F.col("kept_hi"))
    return joined.withColumn("features", values).drop("kept_pos", "kept_median", "ind_pos", "kept_lo", "kept_hi")


def approx_profile(train_long: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``column_profile`` but with a HyperLogLog distinct count.

    Constant and empty sensors are still found exactly: a sensor whose minimum
    equals its maximum has one distinct value, one with no values has none.
    """
    out = train_long.groupBy("fold", "pos").agg(
        F.count("value").alias("_m"), F.min("value").alias("_lo"), F.max("value").alias("_hi"),
        F.approx_count_distinct(F.col("value") + F.lit(0.0), rsd).alias("_hll"),
        F.avg(F.col("value").isNull().cast("double")).alias("missing_frac"))
    approx = (F.when(F.col("_m") == 0, F.lit(0))
              .when(F.col("_lo") == F.col("_hi"), F.lit(1))
              .otherwise(F.greatest(F.col("_hll"), F.lit(2)))).cast("long")
    return out.select("fold", "pos", approx.alias("n_distinct_approx"), "missing_frac")
