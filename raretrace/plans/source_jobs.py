"""Ingest and fingerprint jobs over delivered files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raretrace.operators import splits
from raretrace.plans.common import materialize
from raretrace.session import work_path
from raretrace.sources import deliveries, fingerprints, landed, tables

DELIVERY_COLUMNS = ["batch_id", "position", "ts", "label", "sensors"]
DELIVERY_SCHEMA = "position int, ts timestamp_ntz, label int, sensors array<double>, batch_id long"


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table read with its declared schema."""
    return spark.read.schema(deliveries.LINE_SCHEMA).parquet(tables.table_path(data_dir, name))


def write_batches(rows: DataFrame, rejected: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted rows partitioned by batch and the rejected batches with reasons.

    Partitions are overwritten per batch (dynamic partition overwrite), so a
    rerun after a failure writes each batch exactly once.
    """
    spark = rows.sparkSession
    units_path = os.path.join(out_dir, "units")
    dynamic = {"partitionOverwriteMode": "dynamic"}
    rows.write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(units_path)
    rejected.write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(
        os.path.join(out_dir, "quarantine"))
    return read_batches(spark, units_path)


def read_batches(spark: SparkSession, units_path: str) -> DataFrame:
    """Accepted delivery rows as written, with ``batch_id`` back as a long."""
    written = spark.read.schema(DELIVERY_SCHEMA).parquet(units_path)
    return written.select(*DELIVERY_COLUMNS)


def ingest_sensor_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             width: int = 590) -> DataFrame:
    """Parse, validate and align delivered sensor and label files; reject bad batches whole."""
    rows, rejected = deliveries.ingest(read_lines(spark, data_dir, "sensor_lines"),
                                       read_lines(spark, data_dir, "label_lines"), width)
    return write_batches(rows, rejected, out_dir or work_path(spark, "deliveries"))


def input_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each expected input file has landed, and the SHA-256 of its content."""
    return fingerprints.fingerprint(tables.read_table(spark, data_dir, "expected_files"),
                                    tables.read_table(spark, data_dir, "raw_files").select("path", "content"))


def landed_file_fingerprints(expected: DataFrame, folder: str) -> DataFrame:
    """``path, exists, size, sha256`` of every file in ``folder`` and of every expected ``path`` that is missing there.

    A file's name is its path in URL encoding, so that any path, also one with slashes or odd white space, is one file.
    """
    found = landed.digests(landed.list_files(expected.sparkSession, folder), folder)
    named = found.withColumn("path", F.coalesce(F.try_url_decode("path"), "path"))
    return expected.select("path").distinct().join(named, "path", "full_outer").select(
        "path", F.col("sha256").isNotNull().alias("exists"), "size", "sha256")


def text_file_load(spark: SparkSession, folder: str, out_dir: str | None = None, width: int = 590) -> DataFrame:
    """Unit rows in time order from the text files ``sensors/batch_id=<n>/*`` and ``labels/batch_id=<n>/*`` in ``folder``.

    Batches are accepted or rejected whole, as in ``ingest_sensor_deliveries``.  The accepted rows are written to
    ``units`` and the rejected batches, with the reason, to ``rejected`` under ``out_dir``.
    """
    batch = F.regexp_extract("path", r"batch_id=(\d+)/[^/]*$", 1).cast("long")
    rows, rejected = deliveries.ingest(*(materialize(landed.text_lines(spark, os.path.join(folder, kind), batch))
                                         for kind in ("sensors", "labels")), width)
    out = out_dir or work_path(spark, "text_files")
    rows.write.parquet(os.path.join(out, "units"))
    rejected.write.parquet(os.path.join(out, "rejected"))
    units = spark.read.parquet(os.path.join(out, "units"))
    keys = ["ts", "batch_id", "position"]
    return splits.dense_index(units.select(keys), keys).join(units, keys).select(
        "row_idx", "batch_id", "position", "ts", "label", "sensors")
