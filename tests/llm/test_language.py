"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from raretrace.llm import jobs, language
from tests.llm.rows import SCHEMA, documents, sentence


def test_held_out_accuracy(spark, sf001):
    got = jobs.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = got.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_a_rare_language_is_learnt_from_a_large_table(spark):
    rng = random.Random(13)
    rows = [(i, sentence(rng, "fr" if i % 100 == 0 else ("en", "de")[i % 2], 30)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "lang", F.when(F.col("doc_id") % 100 == 0, "fr").when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    model = language.fit(docs, max_rows=80, language_rows=30)
    found = language.predict(docs.where("lang = 'fr'"), model).groupBy("lang_pred").count().collect()
    assert {r["lang_pred"]: r["count"] for r in found} == {"fr": 40}


def test_odd_texts(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    model = language.fit(docs)
    assert model.languages == ["de", "en", "fr"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict(docs, model, keep=["doc_id"]).collect()}
    assert all(got[i] == ("und", 0.0) for i in (120, 121, 122, 123))
    assert got[124][0] == "en" and 0 <= got[124][1] <= 1
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(documents(5), SCHEMA)
    model = language.fit(docs.where("false"))
    assert {r["lang_pred"] for r in language.predict(docs, model).collect()} == {"und"}


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = documents(1)[0][1] * 3
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "CHUNK", 7)
    assert (language.ngram_counts(text) == whole).all()
