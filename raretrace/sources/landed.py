"""Files as they lie in a folder: which there are, their digests, and the lines of text files.

``list_files`` and ``digests`` open files in the tasks themselves, as Spark's own file sources leave out hidden and
empty files and hold a file whole.  The folder must be one that every executor can reach, on a file system that
``pyarrow.fs`` knows (a mounted folder, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raretrace.session import saved

CHUNK = 8 << 20  # bytes of a file in memory at once


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` below ``folder`` of every file in it, also empty ones and those whose name starts with a dot or a line.

    Folders of one level are listed side by side, level after level.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        root = root.rstrip("/")
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = files.get_file_info(fs.FileSelector(f"{root}/{path}" if path else root))
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([f.path[len(root) + 1:] for f in found], pa.string()),
                    "is_folder": pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())})

    level = spark.createDataFrame([("",)], "path string")
    all_files = None
    while True:
        entries = saved(level.mapInArrow(listed, "path string, is_folder boolean"))
        here = entries.where("not is_folder").select("path")
        all_files = here if all_files is None else all_files.unionByName(here)
        level = entries.where("is_folder").select("path").repartition("path")
        if level.isEmpty():
            return all_files


def digests(files: DataFrame, folder: str) -> DataFrame:
    """``path, size, sha256`` of each of ``files`` (``path`` below ``folder``), read in pieces of ``CHUNK`` bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                size, digest = 0, hashlib.sha256()
                with store.open_input_stream(f"{root.rstrip('/')}/{path}") as file:
                    while part := file.read(CHUNK):
                        size += len(part)
                        digest.update(part)
                yield pa.RecordBatch.from_pydict({"path": [path], "size": pa.array([size], pa.int64()),
                                                  "sha256": [digest.hexdigest()]})

    return files.select("path").repartition("path").mapInArrow(read, "path string, size long, sha256 string")


def text_lines(spark: SparkSession, folder: str, batch_id: Column) -> DataFrame:
    """``batch_id, position, body`` of the lines of all text files below ``folder`` that are not blank.

    ``position`` counts the lines of one batch from 0 and ``body`` is the line without white space at its ends.  Only
    a line feed ends a line.  Large files are read in pieces by many tasks: lines are numbered within their piece, and
    the pieces' line counts give each its start.  ``batch_id`` is an expression of ``path``, the file's full path; a
    batch has one file.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"),
        F.regexp_replace("value", r"^\s+|\s+$", "").alias("body"), F.monotonically_increasing_id().alias("order"))
    kept = lines.where("body != ''").select(batch_id.alias("batch_id"), "piece", "order", "body")
    within = F.row_number().over(Window.partitionBy("batch_id", "piece").orderBy("order")) - 1
    before = Window.partitionBy("batch_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("batch_id", "piece").count().select(  # one row per piece of a file
        "batch_id", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return kept.withColumn("within", within).join(starts, ["batch_id", "piece"]).select(
        "batch_id", (F.col("start") + F.col("within")).cast("int").alias("position"), "body")
