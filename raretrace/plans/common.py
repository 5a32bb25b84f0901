"""Inputs shared by the jobs: current units, their time index and the folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raretrace.operators import splits
from raretrace.session import checkpoint_root
from raretrace.sources import tables
from raretrace.sources.units import unit_labels, upsert_units, with_fail


def units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current units with the sensor array and ``fail``."""
    return with_fail(upsert_units(tables.unit_loads(spark, data_dir)))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ``unit_id, line_id, ts, label, fail`` without scanning sensors."""
    return unit_labels(tables.unit_loads(spark, data_dir))


def count_of(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery (computed once, lazily)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n")).select("n").scalar()


def indexed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current units (sensors included) with ``row_idx``.

    The global order is computed on the narrow ``(unit_id, ts)`` table and
    joined back by ``unit_id``; the wide units are already partitioned by
    ``unit_id`` after the merge, so only the narrow side moves.
    """
    order = splits.time_index(labels(spark, data_dir).select("unit_id", "ts")).select("unit_id", "row_idx")
    return materialize(splits.join_units(units(spark, data_dir), order))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Jobs that scan their input several times (fold statistics, quantile
    brackets, drift windows) start from one written copy instead of repeating
    the merge and the global ordering, and a lost executor only costs the
    re-read of that copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def indexed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current unit labels with ``row_idx``, without scanning sensors."""
    return splits.time_index(labels(spark, data_dir))
