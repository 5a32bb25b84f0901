"""Column expressions shared by the operators.

Conventions used throughout the library:

* A sensor reading is *missing* when it is NULL or NaN.  Infinities are values.
* Sensors are named by position: ``f0``, ``f1``, ...  In the units table they
  are held as one ``sensors array<double>`` column with NaN turned into NULL.
* ``fail`` is 1 when the raw label is 1 and 0 otherwise (a NULL label is a
  pass, because the unit has not been found failing).
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENSOR_NAME = re.compile(r"^f(\d+)$")


def sensor_columns(df: DataFrame) -> list[str]:
    """Sensor columns of a wide frame (``f<digits>``), in position order."""
    cols = [c for c in df.columns if SENSOR_NAME.match(c)]
    return sorted(cols, key=lambda c: int(c[1:]))


def nan_to_null(c: Column) -> Column:
    """NULL for NaN, everything else (including infinities) unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column) -> Column:
    """True for NULL or NaN."""
    return c.isNull() | F.isnan(c)


def fail_flag(label: Column) -> Column:
    """1 when the raw label is 1, else 0 (NULL counts as pass)."""
    return F.when(label == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def position_of(name: Column) -> Column:
    """Integer position of a sensor name ``f<digits>`` (leading zeros allowed).

    Any other name, or digits too long for an int, gives NULL.
    """
    return F.regexp_extract(name, r"^f([0-9]+)$", 1).try_cast("int")


def sensor_name(pos: Column) -> Column:
    """``f<pos>`` for an integer position."""
    return F.concat(F.lit("f"), pos.cast("string"))


def cycle_features(ts: Column) -> list[Column]:
    """Six sine/cosine cycle features of a wall-clock timestamp.

    Hour of day over 24, weekday over 7 (Monday = 0) and month over 12
    (January = 0).  Minutes and seconds are ignored.
    """
    two_pi = 2.0 * math.pi
    hour = F.hour(ts).cast("double") / 24.0
    wday = F.weekday(ts).cast("double") / 7.0
    month = (F.month(ts) - 1).cast("double") / 12.0
    return [
        F.sin(F.lit(two_pi) * hour).alias("time_hour_sin"),
        F.cos(F.lit(two_pi) * hour).alias("time_hour_cos"),
        F.sin(F.lit(two_pi) * wday).alias("time_weekday_sin"),
        F.cos(F.lit(two_pi) * wday).alias("time_weekday_cos"),
        F.sin(F.lit(two_pi) * month).alias("time_month_sin"),
        F.cos(F.lit(two_pi) * month).alias("time_month_cos"),
    ]


TIME_FEATURES = ["time_hour_sin", "time_hour_cos", "time_weekday_sin",
                 "time_weekday_cos", "time_month_sin", "time_month_cos"]
