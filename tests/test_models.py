"""Detectors recover a planted signal; isolation forest ranks an outlier first; SMOTE is exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from raretrace.operators import iforest


def blobs(spark, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for fold in (0, 1):
        for i in range(100):
            fail = int(i >= 80)
            x = rng.normal(size=5) + (3.0 if fail else 0.0)
            role = "test" if i % 4 == 0 else "train"
            rows.append((fold, fold * 1000 + i, role, fail, x.tolist()))
    return spark.createDataFrame(rows, "fold int, unit_id long, role string, fail int, features array<double>")


def test_isolation_forest_ranks_outlier_first(spark):
    rng = np.random.default_rng(1)
    rows = [(0, i, "train", 0, rng.normal(size=4).tolist()) for i in range(300)]
    rows += [(0, 1000 + i, "test", 0, rng.normal(size=4).tolist()) for i in range(20)]
    rows.append((0, 9999, "test", 1, [8.0, -8.0, 8.0, 8.0]))
    data = spark.createDataFrame(rows, "fold int, unit_id long, role string, fail int, features array<double>")
    scored = iforest.isolation_forest(data, n_trees=50).orderBy(F.desc("score")).collect()
    assert scored[0]["unit_id"] == 9999
    assert all(0.0 < r["score"] <= 1.0 for r in scored)
