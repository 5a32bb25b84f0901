"""Input fingerprints: which expected files have landed, and the SHA-256 of their content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per distinct expected path: ``path, exists, sha256``.

    ``landed`` has ``path`` and ``content`` (binary), for example the output
    of ``spark.read.format('binaryFile')`` or a table of landed files; ``landed``
    (the module) reads digests off files of any size and name.  Paths
    match exactly.  The digest is computed next to the content, and only the
    64-character digest travels through the join.
    """
    digests = landed.select("path", F.sha2(F.col("content"), 256).alias("sha256"))
    wanted = expected.select("path").distinct()
    joined = wanted.join(digests, "path", "left")
    return joined.select("path", F.col("sha256").isNotNull().alias("exists"), "sha256")
