"""Document quality: held-out accuracy, and sites drawn towards the corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

from raretrace.llm import quality_model
from tests.llm.rows import SCHEMA, documents


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    test = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    got = quality_model.score(docs, labels.where(~test), {"site": F.col("source"), "section": F.col("lang")})
    rows = got.withColumnsRenamed({"quality": "q", "toxic": "t"}).join(labels.where(test), "doc_id").toPandas()
    assert ((rows.q >= 0.5) == (rows.quality == 1)).mean() > 0.93
    assert (rows.t[rows.toxic == 0] >= 0.5).mean() < 0.02 and (rows.t[rows.toxic == 1] >= 0.5).mean() > 0.55


def test_small_sites_move_less(spark):
    rows = [("big", 0.9)] * 200 + [("small", 0.9)] + [("other", 0.1)] * 200 + [("none", 0.3)] * 200
    table = spark.createDataFrame([(s, "x", p) for s, p in rows], "site string, section string, p double")
    shift = {r["site"]: r["shift"] for r in quality_model.site_levels(table, ["site", "section"], "p").collect()}
    assert shift["big"] > shift["small"] > 0 > shift["none"] > shift["other"]


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(40)], "doc_id long, quality int, toxic int")
    levels = {"site": F.col("source"), "section": F.col("lang")}
    got = quality_model.score(docs, labels, levels)
    assert got.count() == docs.count()
    assert {round(r["toxic"], 6) for r in got.collect()} == {0.5}
    assert quality_model.score(docs.where("false"), labels, levels).count() == 0
