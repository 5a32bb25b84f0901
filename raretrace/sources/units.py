"""The units table: one current row per production unit.

Raw loads may repeat a unit (an identical resend, or a later correction).  The
current row of a unit is its load with the greatest ``loaded_at``.  The merge is
a single ``groupBy(unit_id)`` with ``max_by``, so a unit that is loaded many
times is reduced map-side before the shuffle, and the result does not depend on
row order or on how the loads are batched: merging the output with more loads
(or with itself) gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raretrace.functions.columns import fail_flag, nan_to_null, sensor_columns

UNIT_KEYS = ["unit_id", "lot_id", "line_id", "ts", "label", "loaded_at"]


def sensors_array(raw: DataFrame) -> F.Column:
    """All ``f<i>`` columns as one array, element i being ``f<i>``, NaN as NULL."""
    return F.array(*[nan_to_null(F.col(c)) for c in sensor_columns(raw)])


def loads_with_array(raw: DataFrame) -> DataFrame:
    """Raw loads with the wide sensor columns folded into ``sensors``."""
    return raw.select(*UNIT_KEYS, sensors_array(raw).alias("sensors"))


def merge_latest(loads: DataFrame) -> DataFrame:
    """Keep, per unit, the load with the greatest ``loaded_at``.

    ``loads`` has the units schema (``UNIT_KEYS`` plus ``sensors``).  Loads
    equal in ``(unit_id, loaded_at)`` are copies, so whichever is kept is the
    same row.
    """
    payload = [c for c in loads.columns if c != "unit_id"]
    latest = (
        loads.groupBy("unit_id")
        .agg(F.max_by(F.struct(*payload), F.col("loaded_at")).alias("r"))
    )
    return latest.select("unit_id", *[F.col(f"r.{c}").alias(c) for c in payload])


def upsert_units(raw: DataFrame) -> DataFrame:
    """Current units from raw wide loads: one row per unit, sensors as an array."""
    return merge_latest(loads_with_array(raw))


def unit_labels(raw: DataFrame) -> DataFrame:
    """Current ``unit_id, line_id, ts, fail`` per unit, without reading sensors.

    Jobs over stored scores only need the label (and line) of each unit, so the
    sensor columns are never scanned.
    """
    slim = raw.select("unit_id", "line_id", "ts", "label", "loaded_at")
    return merge_latest(slim).select(
        "unit_id", "line_id", "ts", "label", fail_flag(F.col("label")).alias("fail"))


def with_fail(units: DataFrame) -> DataFrame:
    return units.withColumn("fail", fail_flag(F.col("label")))


def long_readings(units: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Long layout ``(..., pos, feature, value)``: one row per unit and sensor.

    Statistics per sensor are aggregations over this layout, whose schema does
    not depend on how many sensors there are.  Missing readings are kept as
    NULL so that missing fractions can be counted.
    """
    keep = keep if keep is not None else ["unit_id"]
    return units.select(*keep, F.posexplode("sensors").alias("pos", "value")).withColumn(
        "feature", F.concat(F.lit("f"), F.col("pos").cast("string")))
