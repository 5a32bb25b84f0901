"""Result log parsing and appends, delivery validation, fingerprints and the units merge."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import tempfile

from pyspark.sql import functions as F

from raretrace.sources import deliveries, fingerprints, result_log
from raretrace.sources.units import merge_latest


def test_parse_log_types_and_rejects(spark):
    lines = [
        (1, '{"hypothesis": "s01", "name": "wf", "pooled_pr_auc": 0.18, "n_folds": 5}'),
        (2, "   "),
        (3, '{"hypothesis": "s01", "name": "random", "pooled_pr_auc": "0.31", "mean_psi": NaN}'),
        (4, '{"name": "x", "pooled_pr_auc": Infinity, "pooled_roc_auc": "abc"}'),
        (5, '{"hypothesis": "s02", "name": "cut'),
        (6, '{"hypothesis": "s01", "name": "wf", "pooled_pr_auc": 0.18, "n_folds": 5}'),
        (7, "[1, 2]"),
    ]
    log = spark.createDataFrame(lines, "line_no long, line string")
    results, rejects = result_log.parse_log(log)
    got = {r["seq"]: r for r in results.collect()}
    assert sorted(got) == [1, 3, 4, 6]
    assert got[1]["n_folds"] == 5 and got[3]["pooled_pr_auc"] == 0.31 and math.isnan(got[3]["mean_psi"])
    assert got[4]["pooled_pr_auc"] == math.inf and got[4]["pooled_roc_auc"] is None and got[4]["hypothesis"] is None
    assert sorted(r["line_no"] for r in rejects.collect()) == [5, 7]


def test_append_numbers_lines_and_never_rewrites(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    rows = spark.createDataFrame([("a", 0.5, float("nan")), ("b", None, 1.0)], "name string, pooled_pr_auc double, x double")
    result_log.append(spark, path, rows)
    result_log.append(spark, path, rows.limit(1))
    log = spark.read.parquet(path).orderBy("line_no").collect()
    assert [r["line_no"] for r in log] == [1, 2, 3]
    parsed, rejects = result_log.parse_log(spark.read.parquet(path))
    assert rejects.count() == 0
    names = [r["name"] for r in parsed.orderBy("seq").collect()]
    assert sorted(names[:2]) == ["a", "b"] and names[2] in ("a", "b")


def sensor_line(values):
    return "  ".join(values)


def test_deliveries_accept_and_reject_whole_batches(spark):
    width = 3
    # invented delivery lines for the test, including dirty spacing and CRLF endings
    sensors = [
        (1, 1, " 1.0 NaN\t2e3 "), (1, 2, "inf -inf 0.5"), (1, 3, "   "),
        (2, 1, "1 2 3"), (2, 2, "1 2 ERR"),
        (3, 1, "1 2 3"), (3, 2, "4 5 6"),
        (4, 1, "1 2 3"),
    ]
    labels = [
        (1, 1, '-1 "07/04/2031 08:10:05"\r'), (1, 2, '1 "07/04/2031 09:41:50"\r'), (1, 3, "\r"),
        (2, 1, '-1 "07/04/2031 08:10:05"'), (2, 2, '-1 "07/04/2031 08:10:05"'),
        (3, 1, '-1 "31/02/2031 10:00:01"'), (3, 2, '1 "01/05/2031 10:20:30"'),
        (4, 1, '0 "01/05/2031 10:20:30"'), (4, 2, '1 "01/05/2031 10:21:30"'),
    ]
    s = spark.createDataFrame(sensors, deliveries.LINE_SCHEMA)
    lab = spark.createDataFrame(labels, deliveries.LINE_SCHEMA)
    rows, rejected = deliveries.ingest(s, lab, width)
    got = sorted((r["batch_id"], r["position"], r["label"], tuple(r["sensors"]), r["ts"]) for r in rows.collect())
    assert got == [
        (1, 0, 0, (1.0, None, 2000.0), dt.datetime(2031, 4, 7, 8, 10, 5)),
        (1, 1, 1, (math.inf, -math.inf, 0.5), dt.datetime(2031, 4, 7, 9, 41, 50)),
    ]
    reasons = {r["batch_id"]: r["reason"] for r in rejected.collect()}
    assert set(reasons) == {2, 3, 4}
    assert "bad sensor line" in reasons[2] and "bad label line" in reasons[3] and "line counts differ" in reasons[4]


def test_fingerprints(spark):
    expected = spark.createDataFrame([("a.txt", "sensors"), ("a.txt", "sensors"), ("b.txt", "labels"),
                                      ("e.txt", "labels")], "path string, role string")
    landed = spark.createDataFrame([("a.txt", bytearray(b"abc")), ("e.txt", bytearray(b"")),
                                    ("z.txt", bytearray(b"x"))], "path string, content binary")
    got = {r["path"]: (r["exists"], r["sha256"]) for r in fingerprints.fingerprint(expected, landed).collect()}
    assert got == {"a.txt": (True, hashlib.sha256(b"abc").hexdigest()), "b.txt": (False, None),
                   "e.txt": (True, hashlib.sha256(b"").hexdigest())}


def test_merge_latest_is_order_free_and_idempotent(spark):
    t = dt.datetime(2031, 3, 3, 6)
    loads = [
        (1, "L1", "line", t, -1, t + dt.timedelta(minutes=5), [1.0, None]),
        (1, "L1", "line", t, 1, t + dt.timedelta(days=3), [2.0, 3.0]),
        (1, "L1", "line", t, -1, t + dt.timedelta(minutes=5), [1.0, None]),
        (2, "L1", "line", t, None, t + dt.timedelta(minutes=1), [None, None]),
    ]
    schema = ("unit_id long, lot_id string, line_id string, ts timestamp_ntz, label int, "
              "loaded_at timestamp_ntz, sensors array<double>")
    df = spark.createDataFrame(loads, schema)
    once = merge_latest(df.repartition(3))
    twice = merge_latest(once.unionByName(df.limit(1)))
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    assert [r[4] for r in a] == [1, None]
    assert once.where(F.col("unit_id") == 1).first()["sensors"] == [2.0, 3.0]


def test_log_names_may_look_like_bare_tokens(spark):
    # invented log lines
    lines = [(1, r'{"name": "a: NaN, \"b\": Infinity}", "pooled_pr_auc": NaN, "threshold": -Infinity}'),
             (2, '{"name": "Nina -1", "pooled_pr_auc": -0.5, "threshold": Infinity}')]
    good, bad = result_log.parse_log(spark.createDataFrame(lines, "line_no long, line string"))
    got = {r["seq"]: (r["name"], str(r["pooled_pr_auc"]), r["threshold"]) for r in good.collect()}
    assert bad.count() == 0
    assert got == {1: ('a: NaN, "b": Infinity}', "nan", -math.inf), 2: ("Nina -1", "-0.5", math.inf)}
