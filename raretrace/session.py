"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "raretrace", driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are wall-clock (``timestamp_ntz``) so the session time zone only
    matters for conversions; it is pinned to UTC so that results do not depend
    on the host.  AQE stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if shuffle_partitions or (master or "").startswith("local["):  # a cluster has its own setting
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    if master:
        builder = builder.master(master)
    spark = (
        builder
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can reach,
    so a missing setting is an error there.  Only a ``local`` master, where
    driver and executors are one process, gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="raretrace-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint root.

    Jobs that write tables (exports, logs, streaming sinks) default to such a
    path so that a run never touches output of another run.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, "raretrace", *parts, uuid.uuid4().hex)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    For results that several later steps read: the work before it is done once,
    and a lost executor only costs reading the table again.
    """
    path = work_path(df.sparkSession, "saved")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.saved_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` wrote, once everything that reads them is written itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.saved_path)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
