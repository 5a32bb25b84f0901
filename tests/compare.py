"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["unit_sensors", "oof_scores", "unit_attributions", "result_log", "process_stages", "raw_files",
          "expected_files", "sensor_lines", "label_lines"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, places) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, sql: str, data_dir: str, places: int = 6) -> None:
    cols, rows = duck_rows(sql, data_dir)
    got = spark_df.select(*cols).collect()
    a = sorted((tuple(norm(v, places) for v in r) for r in got), key=key)
    b = sorted((tuple(norm(v, places) for v in r) for r in rows), key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
