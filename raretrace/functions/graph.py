"""Connected components of large edge tables.

The edges are rewritten into stars by two alternating steps.  The large step
points every larger neighbour of a node at the node's smallest neighbour; the
small step does the same with the smaller neighbours.  Both keep the components
as they are, and a chain of any length becomes one star in a number of rounds
that grows with its logarithm.  Each round is grouped and joined on the node,
with the minimum taken before the shuffle, and is written to the shared
checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raretrace.session import saved


def _large_star(edges: DataFrame, group: list[str]) -> DataFrame:
    both = edges.select(*group, "u", "v").union(edges.select(*group, F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy(*group, "u").agg(F.min("v").alias("m")).select(*group, "u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, [*group, "u"]).select(*group, F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame, group: list[str]) -> DataFrame:
    low = edges.groupBy(*group, "u").agg(F.min("v").alias("m"))
    moved = edges.join(low, [*group, "u"]).where("v != m").select(*group, F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select(*group, "u", F.col("m").alias("v"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``group..., node, component`` for every node that has an edge to another.

    ``edges`` holds ``src``, ``dst`` (any orderable type) and optional grouping
    columns; direction, repeats and loops do not matter.  The component is the
    smallest node that can be reached.
    """
    group = [c for c in edges.columns if c not in ("src", "dst")]
    stars = saved(edges.where("src != dst").select(
        *group, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*group, "u", "v")),
                        F.bit_xor(F.xxhash64("v", *group, "u"))).first()
        if now == state or now[0] == 0:
            return stars.select(*group, F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        stars = saved(_small_star(_large_star(stars, group), group))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``group..., node, component`` for every row of ``nodes``, lone nodes included.

    ``nodes`` holds ``group..., node``; ``edges`` holds ``group..., src, dst``.
    """
    group = [c for c in nodes.columns if c != "node"]
    roots = component_roots(edges.select(*group, "src", "dst"))
    return nodes.join(roots, [*group, "node"], "left").select(
        *group, "node", F.coalesce("component", "node").alias("component"))
