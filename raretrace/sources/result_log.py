"""The experiment result log: JSON Lines with one summary object per run.

The log is a table of ``(line_no long, line string)``; ``line`` holds one JSON
object with sorted keys.  Appends add rows with line numbers after the last
one and never touch existing rows, so a rerun after a failure adds lines
rather than rewriting history.

Reading uses a declared schema.  Every field is first read as text (a JSON
number becomes its literal text) and then converted, so a metric written as
a string, or a bare ``NaN``/``Infinity`` token, still becomes a double; text
that is not a number becomes NULL.  Lines that are not one complete JSON
object are set aside with their line number and a reason.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raretrace.operators.splits import dense_index

LOG_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Result fields and their types, in output order.
RESULT_FIELDS: list[tuple[str, T.DataType]] = [
    ("hypothesis", T.StringType()),
    ("name", T.StringType()),
    ("pooled_pr_auc", T.DoubleType()),
    ("pooled_roc_auc", T.DoubleType()),
    ("mean_recall_at_target", T.DoubleType()),
    ("n_folds", T.IntegerType()),
    ("jaccard", T.DoubleType()),
    ("mean_psi", T.DoubleType()),
    ("max_psi", T.DoubleType()),
    ("spearman_rho", T.DoubleType()),
    ("spearman_p", T.DoubleType()),
    ("top3_cluster_share", T.DoubleType()),
    ("top3_cluster_ids", T.StringType()),
    ("n_cases", T.IntegerType()),
    ("top_tool", T.StringType()),
    ("threshold", T.DoubleType()),
]

CORRUPT = "_corrupt"
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n, _ in RESULT_FIELDS]
                           + [T.StructField(CORRUPT, T.StringType())])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true"}


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    as_double = text.try_cast("double")
    if isinstance(dtype, T.IntegerType):
        return F.when(as_double == F.floor(as_double), as_double).try_cast("int")
    return as_double


def parse_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log rows into typed results (with ``seq``) and rejected lines.

    Blank and white-space-only lines are skipped and appear in neither.
    """
    body = F.trim(F.col("line"), F.lit(" \t\r\n\f\v"))
    nonblank = log.where(body != "")
    # bare NaN / Infinity tokens become JSON strings, converted below like any numeric text; strings are passed over
    quoted = F.regexp_replace(
        body, r'\G((?:[^"NI-]|"(?:[^"\\]|\\.)*+"|-(?!Infinity))*+)(-?Infinity|NaN)', '$1"$2"')
    parsed = nonblank.select("line_no", "line", F.from_json(quoted, TEXT_SCHEMA, JSON_OPTIONS).alias("j"),
                             body.alias("_body"))
    is_object = F.col("_body").startswith("{") & F.col("_body").endswith("}")
    ok = is_object & F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull()
    results = parsed.where(ok).select(
        F.col("line_no").alias("seq"),
        *[_typed(F.col(f"j.{n}"), t).alias(n) for n, t in RESULT_FIELDS])
    rejects = parsed.where(~ok).select(
        "line_no", "line",
        F.when(~is_object, F.lit("not a JSON object")).otherwise(F.lit("malformed JSON")).alias("reason"))
    return results, rejects


def json_line(columns: Iterable[str]) -> Column:
    """The given columns as JSON text, keys sorted, NULL fields left out."""
    return F.to_json(F.struct(*sorted(columns))).alias("line")


def append(spark: SparkSession, log_path: str, rows: DataFrame, order: str | None = None) -> DataFrame:
    """Append one JSON line per row to the log at ``log_path`` and return the new log rows.

    New lines are numbered after the current last line, by the column ``order``
    (which the lines leave out) or else by their text.  The log has a single
    writer; existing files are never rewritten.
    """
    try:
        last = spark.read.schema(LOG_SCHEMA).parquet(log_path).agg(F.max("line_no")).first()[0]
    except Exception as err:  # a log that does not exist yet starts at line 1
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        last = None
    start = (last or 0) + 1
    first = F.col(order) if order else F.lit(0)
    lines = rows.select(json_line(c for c in rows.columns if c != order), first.alias("_o"),
                        F.monotonically_increasing_id().alias("_k"))
    # range-partitioned numbering: no task has to see every new line
    numbered = dense_index(lines, [F.col("_o"), F.col("line"), F.col("_k")], "_i")
    ordered = numbered.select((F.lit(start) + F.col("_i")).cast("long").alias("line_no"), "line")
    ordered.write.mode("append").parquet(log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("line_no") >= start)
