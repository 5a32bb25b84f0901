"""Readers for the input tables.

Every table is one Parquet data set named ``<data_dir>/<name>.parquet``.  The
readers declare nothing about row order: all jobs order explicitly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def unit_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw unit loads: one row per load of one unit, sensors as wide columns."""
    return read_table(spark, data_dir, "unit_sensors")


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored out-of-fold detector scores."""
    return read_table(spark, data_dir, "oof_scores")


def unit_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-unit signed attributions of the boosted detector."""
    return read_table(spark, data_dir, "unit_attributions")


def process_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-supplied map of sensor position ranges to process stages."""
    return read_table(spark, data_dir, "process_stages")
