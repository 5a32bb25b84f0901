"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

* Sampling: every tree of every fold draws ``psi = min(256, n)`` training rows
  without replacement: the rows with the smallest hash of (seed, fold, tree,
  unit).  A Bernoulli pre-filter on the same hash keeps the candidate set to
  a few times ``psi`` per tree before the top-``psi`` selection, so rows are
  never copied once per tree.
* Growing: ``groupBy(fold, tree).applyInPandas`` grows each tree from its
  ``psi`` rows with NumPy: a random column that varies in the node, a random
  split between its minimum and maximum, until one row is left or the depth
  reaches ``ceil(log2 psi)``.
* Scoring: the forest is a table bounded by folds x trees x 2 psi nodes; it is
  gathered once and shipped to ``mapInArrow``, which walks every test row down
  every tree with vectorised NumPy.  ``score = 2 ** (-E[h] / c(psi))`` with
  ``h`` the depth plus ``c(size)`` of the leaf reached.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER = 0.5772156649015329
NODE_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()), T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()), T.StructField("size", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])


def sample_rows(train: DataFrame, n_trees: int, psi_max: int, seed: int) -> DataFrame:
    """``fold, tree, unit_id`` of each tree's sample (``min(psi_max, n)`` rows per fold and tree)."""
    sizes = train.groupBy("fold").agg(F.count(F.lit(1)).alias("_n"))
    rate = F.least(F.lit(1.0), F.lit(4.0 * psi_max) / F.col("_n"))
    psi = F.least(F.lit(psi_max), F.col("_n"))

    def draw(t):
        return F.xxhash64(F.lit(seed), F.col("fold"), t, F.col("unit_id"))

    # one row per fold
    tagged = train.select("fold", "unit_id").join(F.broadcast(sizes), "fold")
    chosen = tagged.select(
        "fold", "unit_id", psi.alias("_psi"),
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                           lambda t: F.pmod(draw(t), F.lit(1 << 30)) / F.lit(float(1 << 30)) < rate)).alias("tree"))
    w = Window.partitionBy("fold", "tree").orderBy(draw(F.col("tree")), "unit_id")
    return chosen.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_psi")).select(
        "fold", "tree", "unit_id")


def grow_forest(samples: DataFrame, train: DataFrame, seed: int) -> DataFrame:
    """Nodes of every tree, grown from its sampled rows."""
    # samples hold at most folds x trees x psi rows, so the training rows are
    # matched where they lie instead of being shuffled to the samples
    rows = train.select("fold", "unit_id", "features").join(F.broadcast(samples), ["fold", "unit_id"])

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        fold = int(pdf["fold"].iloc[0])
        tree = int(pdf["tree"].iloc[0])
        x = np.vstack(pdf["features"].to_numpy()).astype(np.float64)
        rng = np.random.default_rng([seed, fold, tree])
        limit = int(math.ceil(math.log2(max(len(x), 2))))
        nodes = []
        stack = [(np.arange(len(x)), 0, 0)]
        nodes.append(None)
        while stack:
            idx, depth, node_id = stack.pop()
            sub = x[idx]
            lo = sub.min(axis=0) if len(idx) else np.zeros(x.shape[1])
            hi = sub.max(axis=0) if len(idx) else np.zeros(x.shape[1])
            varying = np.flatnonzero(hi > lo)
            if len(idx) <= 1 or depth >= limit or len(varying) == 0:
                nodes[node_id] = (node_id, -1, 0.0, -1, -1, len(idx), depth)
                continue
            feat = int(rng.choice(varying))
            thr = float(rng.uniform(lo[feat], hi[feat]))
            go_left = sub[:, feat] < thr
            left_id, right_id = len(nodes), len(nodes) + 1
            nodes.extend([None, None])
            nodes[node_id] = (node_id, feat, thr, left_id, right_id, len(idx), depth)
            stack.append((idx[go_left], depth + 1, left_id))
            stack.append((idx[~go_left], depth + 1, right_id))
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", tree)
        out.insert(0, "fold", fold)
        return out

    return rows.groupBy("fold", "tree").applyInPandas(grow, NODE_SCHEMA)


def score(test: DataFrame, forest_rows: list, psi_by_fold: dict) -> DataFrame:
    """``fold, unit_id, label, score`` for test rows, walking every tree of the row's fold."""
    forests: dict = {}
    for r in forest_rows:
        forests.setdefault(r["fold"], {}).setdefault(r["tree"], []).append(
            (r["node"], r["feature"], r["threshold"], r["left"], r["right"], r["size"], r["depth"]))
    packed = {}
    for fold, trees in forests.items():
        arrays = []
        for tree_id in sorted(trees):
            t = sorted(trees[tree_id])
            arr = np.array(t, dtype=np.float64)
            arrays.append(arr)
        packed[fold] = arrays
    out_schema = T.StructType([T.StructField("fold", T.IntegerType()), T.StructField("unit_id", T.LongType()),
                               T.StructField("label", T.IntegerType()), T.StructField("score", T.DoubleType())])

    def c_of(n):
        n = np.asarray(n, dtype=np.float64)
        res = np.zeros_like(n)
        res[n == 2] = 1.0
        big = n > 2
        res[big] = 2.0 * (np.log(n[big] - 1.0) + 0.5772156649015329) - 2.0 * (n[big] - 1.0) / n[big]
        return res

    def run(batches):
        for batch in batches:
            tbl = pa.Table.from_batches([batch])
            if tbl.num_rows == 0:
                continue
            folds = np.asarray(tbl.column("fold").to_numpy(zero_copy_only=False))
            lists = tbl.column("features").combine_chunks()
            starts = lists.offsets.to_numpy()[:-1]
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.values.to_numpy(zero_copy_only=False).astype(np.float64)
            result = np.full(tbl.num_rows, np.nan)
            for fold in np.unique(folds):
                rows = np.flatnonzero(folds == fold)
                trees = packed.get(int(fold), [])
                if not trees:
                    continue
                # rows of one fold share the fold's column count
                width = int(lengths[rows].max()) if len(rows) else 0
                xs = flat[starts[rows][:, None] + np.arange(width)[None, :]]
                total = np.zeros(len(rows))
                for arr in trees:
                    node = np.zeros(len(rows), dtype=np.int64)
                    while True:
                        feat = arr[node, 1].astype(np.int64)
                        leaf = feat < 0
                        if leaf.all():
                            break
                        val = xs[np.arange(len(rows)), np.where(leaf, 0, feat)]
                        nxt = np.where(val < arr[node, 2], arr[node, 3], arr[node, 4]).astype(np.int64)
                        node = np.where(leaf, node, nxt)
                    total += arr[node, 6] + c_of(arr[node, 5])
                mean_path = total / len(trees)
                result[rows] = np.power(2.0, -mean_path / c_of(np.array([psi_by_fold[int(fold)]]))[0])
            yield pa.RecordBatch.from_pydict({
                "fold": pa.array(folds.astype(np.int32)),
                "unit_id": tbl.column("unit_id").combine_chunks(),
                "label": tbl.column("label").combine_chunks().cast(pa.int32()),
                "score": pa.array(result)})

    return test.select("fold", "unit_id", "label", "features").mapInArrow(run, out_schema)


def isolation_forest(cleaned: DataFrame, n_trees: int = 300, psi_max: int = 256, seed: int = 42) -> DataFrame:
    """Fit a forest per fold on the train rows (labels unused) and score the test rows."""
    train = cleaned.where(F.col("role") == "train").select("fold", "unit_id", "features")
    test = cleaned.where(F.col("role") == "test").select("fold", "unit_id", F.col("fail").alias("label"), "features")
    samples = sample_rows(train, n_trees, psi_max, seed)
    forest = grow_forest(samples, train, seed)
    # the forest is bounded by folds x trees x 2 psi nodes, independent of the row count
    forest_rows = forest.collect()
    psi: dict = {}
    for r in forest_rows:
        if r["node"] == 0:
            # a tree's root holds its whole sample
            psi[r["fold"]] = max(psi.get(r["fold"], 0), r["size"])
    return score(test, forest_rows, psi)
