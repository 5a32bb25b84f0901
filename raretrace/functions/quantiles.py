"""Exact and approximate quantiles per group, without holding a group in one task.

``F.percentile`` is exact but keeps every distinct value of a group in one
aggregation buffer, which does not scale to long groups.  ``exact_quantiles``
counts each group first.  A group of at most ``WHOLE`` values is sorted
whole.  A longer group runs two more passes:

1. a mergeable sketch (``percentile_approx``) of a few values drawn at random
   brackets each wanted order statistic between two values ``lo`` and ``hi``
   that almost surely lie just below and just above it;
2. all values are compared with the brackets: those below ``lo`` are counted,
   and each distinct value inside ``[lo, hi]`` is counted (combined map-side,
   so a value repeated a billion times is one row).

A running count over the band's distinct values, ordered within the group
and wanted quantile, gives each value its span of ranks, and the order
statistics are read off those spans.  The drawn values only decide how many
values the band holds, never the result: the bracket is verified from the
exact counts, and a group whose bracket missed is picked from all of its
distinct values instead.  The number of drawn values and the accuracy of the
sketch grow with the largest group so that a band never holds more than about
``BAND_CAP`` distinct values, however long the group is.

Quantiles interpolate linearly between order statistics, as NumPy does by
default: with ``h = (m - 1) * p`` and ``t = h - floor(h)`` between ``a = x[floor(h)]``
and ``b = x[ceil(h)]``, ``q = a + (b - a) * t`` for ``t < 0.5`` and
``q = b - (b - a) * (1 - t)`` otherwise (the same floating-point steps, so edges
equal to data values land the same way).  ``method="midpoint"`` gives the
median convention instead: the mean of the two middle values.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raretrace.session import checkpoint_root

DEFAULT_ACCURACY = 10000
MARGIN = 3.0  # bracket half-width, in units of the sketch's rank error
BAND_CAP = 200_000  # most values one group's band may gather into one task
WHOLE = 10_000  # most values of a group that is sorted whole
SPREAD = 2.5  # five standard deviations of a median's rank among n drawn values, times sqrt(n) / n


def _interpolate(lo_val, hi_val, frac, method: str = "linear"):
    """Value between two order statistics; exact when they are equal or ``frac`` is 0."""
    if method == "midpoint":
        between = (lo_val + hi_val) / 2.0
    else:
        diff = hi_val - lo_val
        between = F.when(frac >= 0.5, hi_val - diff * (F.lit(1.0) - frac)).otherwise(lo_val + diff * frac)
    return F.when((frac == 0) | (lo_val == hi_val), lo_val).otherwise(between)


def band_accuracy(largest_group: int) -> int:
    """Sketch accuracy whose bracket around a quantile holds at most about ``BAND_CAP`` values."""
    return max(DEFAULT_ACCURACY, int(math.ceil(2.0 * (MARGIN + 1.0) * largest_group / BAND_CAP)))


def values_to_draw(largest_group: int, wanted: int) -> int:
    """How many values of a group to draw for the brackets of ``wanted`` quantiles.

    The first term has the fewest values drawn and in bands together, the second keeps each band within ``BAND_CAP``.
    """
    return math.ceil(max((SPREAD * wanted * largest_group) ** (2 / 3), (2 * SPREAD * largest_group / BAND_CAP) ** 2))


def exact_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float],
                    accuracy: int | None = None, method: str = "linear") -> DataFrame:
    """Per group: ``m`` (non-NULL count) and ``q_0 .. q_{len(probs)-1}``.

    NULL values are ignored; groups without values are absent.  Groups of at
    most ``WHOLE`` values are sorted whole; longer groups are bracketed by a
    sketch whose ``accuracy`` defaults to ``band_accuracy`` of the largest group.
    """
    v = values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    checkpoint_root(values.sparkSession)
    # one row per group, read several times below: written once
    sizes = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"), F.min("_v").alias("_min"),
                                 F.max("_v").alias("_max")).checkpoint()
    most = min(WHOLE, BAND_CAP)
    least, largest = sizes.agg(F.min("m"), F.max("m")).first()
    whole, long = sizes.where(F.col("m") <= most), sizes.where(F.col("m") > most)
    small = v.join(F.broadcast(whole.select(*keys)), keys, "left_semi").groupBy(*keys).agg(
        F.sort_array(F.collect_list("_v")).alias("_all")).withColumn("m", F.size("_all").cast("long"))
    out = small.select(*keys, "m", *[_pick(F.col("_all"), F.lit(0), p, method)[0].alias(f"q_{i}")
                                     for i, p in enumerate(probs)])
    if (largest or 0) <= most:
        return out
    banded = _banded_quantiles(v, long, keys, probs, accuracy or band_accuracy(largest), largest, method)
    return banded if least > most else out.unionByName(banded)


def _brackets(v: DataFrame, sizes: DataFrame, keys: list[str], probs: list[float], accuracy: int,
              largest: int) -> DataFrame:
    """Per group of ``sizes``: ``m`` and a likely bracket ``_lo{i}, _hi{i}`` of every wanted quantile."""
    draw = values_to_draw(largest, len(probs))
    delta = MARGIN / accuracy + SPREAD / math.sqrt(draw)
    at = sorted({x for p in probs for x in (p - delta, p + delta) if 0 < x < 1})
    drawn = v.join(F.broadcast(sizes.select(*keys, "m")), keys).where(F.rand(42) * F.col("m") < draw)
    sketch = drawn.groupBy(*keys).agg(F.percentile_approx("_v", at or [0.5], accuracy).alias("_at"))

    def bound(x: float, end: str):
        return F.coalesce(F.col("_at")[at.index(x)], F.col(end)) if x in at else F.col(end)

    return sizes.join(sketch, keys, "left").select(
        *keys, "m", *[bound(p - delta, "_min").alias(f"_lo{i}") for i, p in enumerate(probs)],
        *[bound(p + delta, "_max").alias(f"_hi{i}") for i, p in enumerate(probs)])


def _banded_quantiles(v: DataFrame, sizes: DataFrame, keys: list[str], probs: list[float], accuracy: int,
                      largest: int, method: str) -> DataFrame:
    """Brackets, counted bands and running counts, for the long groups in ``sizes``."""
    k = len(probs)
    # one row per group and a handful of doubles; written once, as another draw gives other brackets
    brackets = _brackets(v, sizes, keys, probs, accuracy, largest).checkpoint()
    placed = v.join(F.broadcast(brackets), keys)
    below = placed.groupBy(*keys).agg(
        F.first("m").alias("m"), *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(k)])
    inside = [F.col("_v").between(F.col(f"_lo{i}"), F.col(f"_hi{i}")) for i in range(k)]
    bands = F.array_compact(F.array(*[F.when(held, F.lit(i)) for i, held in enumerate(inside)]))
    band = placed.where(reduce(or_, inside)).select(*keys, F.explode(bands).alias("_i"), "_v").groupBy(
        *keys, "_i", "_v").agg(F.count(F.lit(1)).alias("_c"))
    picked = _pick_from_counts(band, below, keys, probs, method).checkpoint()
    missed = picked.where(~F.col("_ok")).select(*keys)
    good = picked.where("_ok").drop("_ok")
    if missed.isEmpty():
        return good
    # the few groups whose bracket missed are picked from all their distinct values, the same way
    rest = v.join(F.broadcast(missed), keys, "left_semi")
    whole = rest.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_i", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    rest_rows = sizes.join(F.broadcast(missed), keys, "left_semi").select(
        *keys, "m", *[F.lit(0).cast("long").alias(f"_below{i}") for i in range(k)])
    return good.unionByName(_pick_from_counts(whole, rest_rows, keys, probs, method).drop("_ok"))


def _pick(band, below, p: float, method: str):
    """The quantile ``p`` from a sorted array that starts after ``below`` smaller values.

    Returns ``(value, valid)``; ``valid`` is false when the array does not hold
    both order statistics the interpolation needs.
    """
    h = (F.col("m") - 1).cast("double") * F.lit(float(p))
    r_lo = F.floor(h).cast("long")
    r_hi = F.ceil(h).cast("long")
    valid = (below <= r_lo) & (below + F.size(band) > r_hi)
    x_lo = F.element_at(band, (r_lo - below + 1).cast("int"))
    x_hi = F.element_at(band, (r_hi - below + 1).cast("int"))
    return _interpolate(x_lo, x_hi, h - F.floor(h), method), valid


def _pick_from_counts(band: DataFrame, rows: DataFrame, keys: list[str], probs: list[float],
                      method: str) -> DataFrame:
    """Order statistics from counted distinct values.

    ``band``: ``keys..., _i, _v, _c`` (distinct values of the band of quantile
    ``_i`` and their counts); ``rows``: ``keys..., m, _below0..``.  A running
    count orders each band; the value whose rank span covers rank ``r`` is
    the order statistic ``x[r]``.  Returns ``keys..., m, q_i..., _ok``.
    """
    k = len(probs)
    order = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    spans = band.select(*keys, "_i", "_v", (F.sum("_c").over(order) - F.col("_c")).alias("_from"),
                        F.sum("_c").over(order).alias("_to"))
    joined = spans.join(rows, keys)
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("m") - 1).cast("double") * F.lit(float(p))
        start = F.col("_from") + F.col(f"_below{i}")
        end = F.col("_to") + F.col(f"_below{i}")
        this = F.col("_i") == i
        for name, r in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            covers = this & (start <= r) & (r < end)
            aggs.append(F.max(F.when(covers, F.col("_v"))).alias(f"_x{name}{i}"))
            aggs.append(F.max(covers.cast("int")).alias(f"_has{name}{i}"))
    per_group = joined.groupBy(*keys).agg(F.first("m").alias("m"), *aggs)
    cols = []
    ok = F.lit(True)
    for i, p in enumerate(probs):
        h = (F.col("m") - 1).cast("double") * F.lit(float(p))
        valid = (F.col(f"_haslo{i}") == 1) & (F.col(f"_hashi{i}") == 1)
        q = _interpolate(F.col(f"_xlo{i}"), F.col(f"_xhi{i}"), h - F.floor(h), method)
        cols.append(F.when(valid, q).alias(f"q_{i}"))
        ok = ok & F.coalesce(valid, F.lit(False))
    # every group has band rows: the ends of its brackets are values of the group
    return per_group.select(*keys, "m", *cols, ok.alias("_ok"))


def approx_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float],
                     accuracy: int) -> DataFrame:
    """Per group ``m`` and sketch quantiles ``q_i`` (values of the group within rank error 1/accuracy)."""
    v = values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    out = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"),
                               F.percentile_approx("_v", list(probs), accuracy).alias("_q"))
    return out.select(*keys, "m", *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probs))])


def accuracy_for(rank_error: float) -> int:
    """Sketch accuracy whose rank error stays within ``rank_error`` (a fraction of the group)."""
    return int(math.ceil(2.0 / rank_error))
