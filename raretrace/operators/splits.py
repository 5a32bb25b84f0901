"""Time axis, folds and windows.

The time axis is ``row_idx``: the 0-based position of a unit in
``(ts, unit_id)`` order.  A global position needs a global order, which a
plain un-partitioned window computes in one task.  ``dense_index`` instead
range-partitions on the (unique) order key, numbers rows inside each sorted
partition, and adds the row counts of all earlier partitions, which come from
a table with one row per partition.  Range partitioning samples the key, so a
burst of units at one timestamp is still split evenly, because ``unit_id`` is
part of the key.

Folds are tiny tables (one row per fold) derived from the unit count by a
lazy aggregate, so nothing reaches the driver.  Joining units to folds is a
broadcast range join against k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raretrace.functions.columns import fail_flag
from raretrace.session import saved

LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def dense_index(df: DataFrame, order: list[Column | str], name: str = "row_idx",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order`` (which must be unique)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # written once: a second run of the range partitioning could draw other boundaries
    tagged = saved(ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)).alias("_local"),
    ).drop("_mid"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    # one row per range partition: the size of this table is the partition count
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def join_units(units: DataFrame, other: DataFrame) -> DataFrame:
    """Join units that hold the ``sensors`` array to ``other`` by ``unit_id``, through a shuffle.

    Spark sizes an array column as if it had one element.  Units then look
    hundreds of times smaller than they are, and without the hint they would
    be gathered on the driver and broadcast.
    """
    return units.hint("merge").join(other, "unit_id")


def time_index(units: DataFrame) -> DataFrame:
    """Units with ``row_idx`` in ``(ts, unit_id)`` order; only these two columns are ordered."""
    order = dense_index(units.select("ts", "unit_id"), [F.col("ts"), F.col("unit_id")])
    return join_units(units, order.select("unit_id", "row_idx")).select(*units.columns, "row_idx")


def unit_count(units: DataFrame) -> DataFrame:
    return units.agg(F.count(F.lit(1)).cast("long").alias("n"))


def walk_forward_folds(n_df: DataFrame, k: int = 5, frac: float = 0.4, embargo: int = 0) -> DataFrame:
    """Expanding walk-forward folds over ``row_idx`` from a one-row count table.

    ``start = floor(n * frac)``, ``size = floor((n - start) / k)``; fold ``i``
    tests ``[start + i*size, start + (i+1)*size)`` (the last fold runs to n)
    and trains on ``[0, test_start - embargo)``.  Invalid inputs fail the job.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if not 0.0 < frac < 1.0:
        raise ValueError("frac must lie strictly between 0 and 1")
    if embargo < 0:
        raise ValueError("embargo must not be negative")
    n = F.col("n")
    start = F.floor(n.cast("double") * F.lit(float(frac))).cast("long")
    size = F.floor((n - start).cast("double") / F.lit(float(k))).cast("long")
    folds = n_df.select(
        n, start.alias("start"), size.alias("size"),
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    test_start = F.col("start") + F.col("fold") * F.col("size")
    test_end = F.when(F.col("fold") == k - 1, n).otherwise(test_start + F.col("size"))
    folds = folds.select(
        F.col("fold").cast("int").alias("fold"),
        F.lit(0).cast("long").alias("train_start"),
        (test_start - F.lit(embargo)).cast("long").alias("train_end"),
        test_start.cast("long").alias("test_start"),
        test_end.cast("long").alias("test_end"),
        n,
    )
    bad = (F.col("n") <= 0) | (F.col("train_end") <= F.col("train_start")) | (
        F.col("test_end") <= F.col("test_start"))
    checked = F.when(bad, F.raise_error(F.lit("walk-forward folds: empty train or test range")))
    return folds.select(
        F.coalesce(checked.cast("int"), F.col("fold")).alias("fold"),
        "train_start", "train_end", "test_start", "test_end")


def rolling_folds(n_df: DataFrame, k: int = 5, frac: float = 0.4, rolling_frac: float = 0.3,
                  embargo: int = 0) -> DataFrame:
    """Walk-forward test ranges; train on the last ``max(1, floor(n*rolling_frac))`` rows
    before ``train_end``.  Folds whose train range is empty are left out."""
    n = F.col("n")
    window = F.greatest(F.lit(1).cast("long"), F.floor(n.cast("double") * F.lit(float(rolling_frac))).cast("long"))
    test_start = F.floor(n.cast("double") * F.lit(float(frac))).cast("long")
    size = F.floor((n - test_start).cast("double") / F.lit(float(k))).cast("long")
    if k < 1 or not 0.0 < frac < 1.0:
        raise ValueError("k must be >= 1 and frac strictly between 0 and 1")
    base = n_df.select(n, window.alias("w"), test_start.alias("start"), size.alias("size"),
                       F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    ts_ = F.col("start") + F.col("fold") * F.col("size")
    te_ = F.when(F.col("fold") == k - 1, n).otherwise(ts_ + F.col("size"))
    train_end = ts_ - F.lit(embargo)
    bad = (n <= 0) | (te_ <= ts_)
    out = base.select(
        F.coalesce(F.when(bad, F.raise_error(F.lit("rolling folds: empty test range"))).cast("int"),
                   F.col("fold").cast("int")).alias("fold"),
        F.greatest(F.lit(0).cast("long"), train_end - F.col("w")).cast("long").alias("train_start"),
        train_end.cast("long").alias("train_end"),
        ts_.cast("long").alias("test_start"),
        te_.cast("long").alias("test_end"),
    )
    return out.where(F.col("train_end") > F.col("train_start"))


def fold_membership(indexed: DataFrame, folds: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per fold and unit inside the fold's train or test range, with ``role``.

    ``folds`` has one row per fold, so it is broadcast and the range test runs
    next to the scan of units without shuffling them.
    """
    keep = keep if keep is not None else [c for c in indexed.columns]
    idx = F.col("row_idx")
    in_train = (idx >= F.col("train_start")) & (idx < F.col("train_end"))
    in_test = (idx >= F.col("test_start")) & (idx < F.col("test_end"))
    joined = indexed.join(F.broadcast(folds), in_train | in_test)
    return joined.select(
        "fold", *keep,
        F.when(in_test, F.lit("test")).otherwise(F.lit("train")).alias("role"))


def train_rows(indexed: DataFrame, folds: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each fold's training rows: ``fold`` plus the kept unit columns."""
    keep = keep if keep is not None else list(indexed.columns)
    idx = F.col("row_idx")
    cond = (idx >= F.col("train_start")) & (idx < F.col("train_end"))
    return indexed.join(F.broadcast(folds), cond).select("fold", *keep)


def train_segments(folds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut the time axis at every train boundary of ``folds``.

    Returns ``segments`` (``seg, seg_start, seg_end``), the ranges between
    consecutive boundaries, and ``cover`` (``fold, seg``), the segments whose
    union is each fold's training range.  Each unit lies in at most one
    segment, so statistics that merge (counts, sums, class moments) can be
    taken once per segment and then combined per fold, instead of copying
    each unit into every expanding fold that trains on it.  Both tables have
    at most ``2k`` and ``2k * k`` rows for ``k`` folds.
    """
    bounds = folds.select(F.explode(F.array("train_start", "train_end")).alias("b")).distinct()
    # one row per distinct boundary: at most 2k rows in the single window task
    nxt = F.lead("b").over(Window.orderBy("b"))
    segments = (bounds.select(F.col("b").alias("seg_start"), nxt.alias("seg_end"))
                .where(F.col("seg_end").isNotNull())
                .select(F.col("seg_start").alias("seg"), "seg_start", "seg_end"))
    inside = (F.col("seg_start") >= F.col("train_start")) & (F.col("seg_end") <= F.col("train_end"))
    cover = segments.join(F.broadcast(folds.select("fold", "train_start", "train_end")), inside).select("fold", "seg")
    return segments, cover


def segment_rows(indexed: DataFrame, segments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Units inside some training range, each once, tagged with its ``seg``."""
    keep = keep if keep is not None else list(indexed.columns)
    idx = F.col("row_idx")
    cond = (idx >= F.col("seg_start")) & (idx < F.col("seg_end"))
    return indexed.join(F.broadcast(segments), cond).select("seg", *keep)


def row_count_windows(indexed: DataFrame, n: Column, min_size: int = 120, per: int = 12,
                      min_windows: int = 3, fail_if_few: bool = True) -> DataFrame:
    """Tumbling windows of ``w = max(min_size, floor(n/per))`` rows; the partial tail is dropped.

    ``n`` is the unit count as a column expression (a scalar subquery, or a
    column of ``indexed`` when windows are cut per group).
    """
    w = F.greatest(F.lit(min_size).cast("long"), F.floor(n.cast("double") / F.lit(float(per))).cast("long"))
    n_windows = F.floor(n / w).cast("long")
    if fail_if_few:
        n_windows = F.coalesce(
            F.when(n_windows < min_windows,
                   F.raise_error(F.lit("drift windows: fewer than 3 windows"))).cast("long"),
            n_windows)
    win = F.floor(F.col("row_idx") / w).cast("int")
    return indexed.withColumn("window", win).where(F.col("window") < n_windows)


def stratified_folds(units: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled, label-stratified k folds.

    Units are ordered within their class by a hash of ``seed`` and ``unit_id``
    (a seeded shuffle that does not depend on partitioning), numbered, and dealt
    out round-robin, so fold sizes within a class differ by at most one.
    """
    if k < 2:
        raise ValueError("stratified folds need k >= 2")
    keyed = units.select(
        "unit_id", fail_flag(F.col("label")).alias("fail"),
        F.xxhash64(F.lit(seed), F.col("unit_id")).alias("_shuffle"))
    indexed = dense_index(keyed, [F.col("fail"), F.col("_shuffle"), F.col("unit_id")], name="_pos")
    per_class = keyed.groupBy("fail").agg(F.count(F.lit(1)).alias("_n_class"))
    before = Window.orderBy("fail").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_class.select(
        "fail", F.coalesce(F.sum("_n_class").over(before), F.lit(0)).alias("_class_start"),
        F.sum("_n_class").over(Window.partitionBy(F.lit(1))).alias("_n"))
    checked = F.when(F.col("_n") < k, F.raise_error(F.lit("stratified folds: fewer units than folds")))
    out = indexed.join(F.broadcast(offsets), "fail").select(
        "unit_id",
        F.coalesce(checked.cast("int"),
                   F.pmod(F.col("_pos") - F.col("_class_start"), F.lit(k)).cast("int")).alias("fold"))
    return out


def stratified_membership(units: DataFrame, assignment: DataFrame, k: int) -> DataFrame:
    """One row per fold and unit: test in its own fold, train in every other."""
    joined = join_units(units, assignment.withColumnRenamed("fold", "_home"))
    return joined.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).select(
        "fold", *units.columns,
        F.when(F.col("fold") == F.col("_home"), F.lit("test")).otherwise(F.lit("train")).alias("role"))
