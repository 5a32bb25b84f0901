"""Mixing sources to target weights under a token budget.

Sources form the leaves of a tree such as domain > language > source.  The
budget is handed down level by level in proportion to target weights.  A node
cannot take more than its documents offer in the allowed number of epochs; what
it leaves goes to its siblings in proportion to their weights, and only what a
whole subtree cannot use goes back to the level above.

A leaf reads its documents in a seeded random order, once per epoch, up to its
budget: whole epochs first, then a prefix of the next one.  The prefix ends at a
hash value found from sums over hash ranges, so no leaf is ever sorted whole and
the texts are not shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raretrace.session import saved

RANGES = 4096  # hash ranges per leaf; only the range in which a prefix ends is sorted


def word_count(text: Column) -> Column:
    """Number of blank-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Add ``share``: each node's part of its parent's ``budget``, by ``weight`` and at most its ``capacity``.

    With nodes in order of capacity per weight, those that fill up come first.  The level (tokens per unit of weight)
    that the others reach is the largest of ``(budget - capacities before) / weights from here on``.
    """
    family = Window.partitionBy(*parents)
    order = family.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), *[
        c for c in nodes.columns if c not in ("budget", "capacity", "weight", *parents)])
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = nodes.withColumn("level", F.try_divide(F.col("budget") - before, rest))
    return levels.withColumn("share", F.coalesce(F.least(
        F.col("capacity"), F.max("level").over(family) * F.col("weight")), F.lit(0.0))).drop("level")


def leaf_budgets(supply: DataFrame, weights: dict[str, Column], total: Column, max_epochs: float) -> DataFrame:
    """Hand ``total`` tokens down the tree: one row per leaf with its ``tokens`` and ``budget``.

    ``supply`` has one column per level, named as the keys of ``weights`` from the top down, and ``tokens``.  A
    weight is an expression over the level columns; only its ratio to those of the siblings counts.
    """
    levels = list(weights)
    grown = supply.select(F.lit(0).alias("root"), *levels, "tokens", total.cast("double").alias("budget"))
    for i, level in enumerate(levels):
        parents, path = ["root", *levels[:i]], levels[:i + 1]
        nodes = grown.groupBy("root", *path).agg(
            (F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"), F.first("budget").alias("budget"))
        shares = share_out(nodes.withColumn("weight", weights[level].cast("double")), parents)
        grown = grown.drop("budget").join(shares.select("root", *path, F.col("share").alias("budget")), ["root", *path])
    return grown.drop("root")


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, Column], total_tokens: float | None = None,
        max_epochs: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``copies``, how often the mixture reads each document, for those that it reads.

    ``levels`` gives each level's node as an expression over ``docs``; a null node is a node of its own, named ''.
    The budget is ``total_tokens``, or as many tokens as ``docs`` has.  The last document of a prefix that would
    exceed the budget is left out.  Documents without words cost nothing and go with their place in the order; a
    source without any word gives nothing.
    Rows with the same id stand at the same place, and an existing column ``copies`` is replaced.
    """
    key = {name: F.coalesce(node.cast("string"), F.lit("")) for name, node in levels.items()}
    place = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    narrow = saved(docs.select(*[node.alias(name) for name, node in key.items()], place.alias("place"),
                               word_count(F.col(text_col)).alias("tokens")))
    span = F.shiftrightunsigned("place", 64 - (RANGES.bit_length() - 1))
    by_range = saved(narrow.groupBy(*levels, span.alias("span")).agg(F.sum("tokens").alias("tokens")))
    supply = by_range.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = F.lit(total_tokens) if total_tokens is not None else by_range.agg(F.sum("tokens").alias("n")).scalar()
    epochs = F.floor(F.coalesce(F.try_divide("budget", "tokens"), F.lit(0.0)) + 1e-9)
    budgets = saved(leaf_budgets(supply, weights, total, max_epochs).withColumn("epochs", epochs).withColumn(
        "rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0))).drop("tokens"))

    running = Window.partitionBy(*levels).orderBy("span")
    ends = by_range.join(budgets, list(levels)).withColumn("until", F.sum("tokens").over(running))
    # the range in which the prefix ends, and what is left of the budget when it begins
    last = ends.where("until > rest").groupBy(*levels).agg(
        F.min("span").alias("span"), F.min_by(F.col("rest") - F.col("until") + F.col("tokens"), "span").alias("left"))
    edge = narrow.withColumn("span", span).join(last, [*levels, "span"]).groupBy(
        *levels, "span", "left", "place").agg(F.sum("tokens").alias("tokens"))
    within = Window.partitionBy(*levels).orderBy(unsigned(F.col("place")))
    own = "_" * (1 + max(map(len, docs.columns)))  # names that begin so are in no document
    cut = edge.withColumn("until", F.sum("tokens").over(within)).groupBy(*levels).agg(
        F.min(F.when(F.col("until") > F.col("left"), unsigned(F.col("place")))).alias("cut"))
    plan = saved(budgets.join(cut, list(levels), "left").select(
        *[F.col(name).alias(own + name) for name in levels], F.col("epochs").alias(f"{own}epochs"),
        F.when(F.col("rest") > 0, F.col("cut")).alias(f"{own}cut")))

    taken = F.when(unsigned(place) < F.col(f"{own}cut"), 1).otherwise(0)
    found = docs.drop("copies").join(plan, [node == F.col(own + name) for name, node in key.items()])
    return found.withColumn("copies", (F.col(f"{own}epochs") + taken).cast("int")).where("copies > 0").drop(*plan.columns)


def unsigned(place: Column) -> Column:
    """A long whose signed order is the unsigned order of ``place``."""
    return place.bitwiseXOR(F.lit(-(1 << 63)))
