"""Raw text deliveries: sensor and label files, validated and aligned per batch.

A delivery batch is a pair of files whose non-blank lines correspond by
position.  Lines arrive as rows ``(batch_id, line_no, line)``.  A batch is
accepted only when

* both files keep the same number of non-blank lines;
* every sensor line splits on runs of white space into exactly ``width``
  tokens, each a decimal number, ``NaN``, ``inf`` or ``-inf``;
* every label line is an integer, white space, and a quoted day-first
  ``dd/MM/yyyy HH:mm:ss`` time that exists on the calendar.

A rejected batch yields no rows at all and is reported with its reasons.
All checks are column expressions and per-batch aggregates, so the work is
spread by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|inf|-inf)$"
LABEL_LINE = r'^\s*(-?[0-9]+)\s+"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])"\s*$'
WHITE = r"^\s+|\s+$"


def kept_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their 0-based position among the batch's non-blank lines.

    A batch is one delivered file, so numbering inside a batch stays small.  Lines that have a ``position`` and a
    ``body`` already (``landed.text_lines``) stay as they are.
    """
    if "position" in lines.columns:
        return lines
    body = F.regexp_replace(F.col("line"), WHITE, "")
    kept = lines.select("batch_id", "line_no", body.alias("body")).where(F.col("body") != "")
    w = Window.partitionBy("batch_id").orderBy("line_no")
    return kept.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def parse_sensor_lines(lines: DataFrame, width: int = 590) -> DataFrame:
    """``batch_id, position, ok, sensors`` per non-blank sensor line."""
    kept = kept_lines(lines)
    tokens = F.split(F.col("body"), r"\s+")
    ok = (F.size(tokens) == width) & F.forall(tokens, lambda t: t.rlike(NUMBER))
    values = F.transform(tokens, lambda t: F.nanvl(t.try_cast("double"), F.lit(None).cast("double")))
    return kept.select("batch_id", "position", ok.alias("ok"), F.when(ok, values).alias("sensors"))


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """``batch_id, position, ok, ts, label`` per non-blank label line."""
    kept = kept_lines(lines)
    raw_label, day, month, year, hour, minute, second = (F.regexp_extract("body", LABEL_LINE, i) for i in range(1, 8))
    # built without a time zone, or an hour that daylight saving skips would move
    ts = F.try_make_timestamp_ntz(*(part.try_cast("int") for part in (year, month, day, hour, minute, second)))
    label_value = raw_label.try_cast("long")
    ok = (raw_label != "") & label_value.isNotNull() & ts.isNotNull()
    return kept.select("batch_id", "position", ok.alias("ok"), ts.alias("ts"),
                       F.when(label_value == 1, F.lit(1)).otherwise(F.lit(0)).alias("label"))


def judge_batches(sensors: DataFrame, labels: DataFrame) -> DataFrame:
    """Per batch: counts, validity and the reason for a rejection (NULL when accepted)."""
    s = sensors.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_sensor"), F.count_if(~F.col("ok")).alias("bad_sensor"))
    lab = labels.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_label"), F.count_if(~F.col("ok")).alias("bad_label"))
    both = s.join(lab, "batch_id", "full_outer").select(
        "batch_id", F.coalesce("n_sensor", F.lit(0)).alias("n_sensor"), F.coalesce("n_label", F.lit(0)).alias("n_label"),
        F.coalesce("bad_sensor", F.lit(0)).alias("bad_sensor"), F.coalesce("bad_label", F.lit(0)).alias("bad_label"))
    reasons = F.concat_ws("; ",
                          F.when(F.col("n_sensor") != F.col("n_label"), F.lit("line counts differ")),
                          F.when(F.col("bad_sensor") > 0, F.lit("bad sensor line")),
                          F.when(F.col("bad_label") > 0, F.lit("bad label line")))
    return both.select("*", F.when(reasons != "", reasons).alias("reason"))


def ingest(sensor_lines: DataFrame, label_lines: DataFrame, width: int = 590) -> tuple[DataFrame, DataFrame]:
    """Accepted unit rows ``batch_id, position, ts, label, sensors`` and rejected batches."""
    sensors = parse_sensor_lines(sensor_lines, width)
    labels = parse_label_lines(label_lines)
    verdicts = judge_batches(sensors, labels)
    accepted = verdicts.where(F.col("reason").isNull()).select("batch_id")
    rows = (sensors.join(labels, ["batch_id", "position"])
            .join(accepted, "batch_id", "left_semi")
            .select("batch_id", "position", "ts", "label", "sensors"))
    rejected = verdicts.where(F.col("reason").isNotNull())
    return rows, rejected
