"""A uniform random shuffle into shards of exact size.

Rows lie in blocks.  How many rows of each block go to each shard is drawn first,
from the multivariate hypergeometric law that a uniform shuffle of all rows has:
the matrix has the blocks' row counts as one margin and the exact shard sizes as
the other.  Each block then orders its rows at random and deals them out by its
line of the matrix, and each shard orders what it got at random again.

Only the matrix (blocks x shards, whatever the number of rows) is drawn on the
driver.  The placement moves row numbers, not texts.
"""

from __future__ import annotations

import json
import random

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raretrace.llm.texts import numbered
from raretrace.session import saved


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, drawn without putting back, are among ``good`` of ``good + bad``.

    Inverts the distribution over twelve deviations around its mode; what lies beyond is less likely than 1e-30.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    share = good / (good + bad)
    reach = int(12 * (draws * share * (1 - share)) ** 0.5) + 40
    mode = (draws + 1) * (good + 1) // (good + bad + 2)
    low, high = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], side="right").clip(0, len(sums) - 1))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that go from each block to each shard; line and column sums are exactly ``blocks`` and ``shards``."""
    rng, left, matrix = random.Random(seed), list(shards), []
    for size in blocks:
        line, rest = [], sum(left)
        for s, room in enumerate(left):
            rest -= room
            line.append(hypergeometric(rng, room, rest, size))
            left[s] -= line[-1]
            size -= line[-1]
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, each row's place in its shard, from 0 without gaps.

    Shard sizes differ by one row at most; the lower shards take the odd rows.  Every row counts for itself, so nulls
    and repeated rows are placed like any others.  Existing columns ``shard`` and ``slot`` are replaced.
    """
    spark = df.sparkSession
    rows, row = numbered(df.drop("shard", "slot"))
    n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.col(row).alias("_row"), F.pmod(F.xxhash64(row, F.lit(seed)), F.lit(n_blocks)).cast("int").alias("block"))
    sizes = {r["block"]: r["count"] for r in keys.groupBy("block").count().collect()}
    total = sum(sizes.values())
    matrix = communication_matrix([sizes.get(b, 0) for b in range(n_blocks)],
                                  [total // shards + (s < total % shards) for s in range(shards)], seed)
    ends = F.from_json(F.lit(json.dumps(np.cumsum(matrix, axis=1).tolist())), "array<array<bigint>>")

    rank = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("_row", F.lit(seed + 1)), "_row"))
    dealt = saved(keys.withColumn("rank", rank).select(
        "_row", F.size(F.filter(F.get(ends, F.col("block")), lambda end: end < F.col("rank"))).alias("shard"),
        F.xxhash64("_row", F.lit(seed + 2)).alias("place")).withColumn(
            "span", F.pmod("place", F.lit(n_blocks)).cast("int")))
    before = Window.partitionBy("shard").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(dealt.groupBy("shard", "span").count().select(
        "shard", "span", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "span").orderBy("place", "_row"))
    slots = dealt.withColumn("within", within).join(starts, ["shard", "span"]).select(
        "_row", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
    return rows.join(slots.withColumnRenamed("_row", row), row).drop(row)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its files in the order of ``slot``."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)
