"""Language identification of whole documents.

A multinomial logistic regression over hashed character n-grams (one to three
characters, weighted by TF-IDF) with elastic-net penalties, fitted by
follow-the-regularised-leader.  Document frequencies come from all labelled
texts.  The weights are fitted on a bounded sample of them, and a temperature,
fitted on other labelled texts, turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raretrace.llm import ftrl
from raretrace.llm.texts import map_batches

BITS = 14  # n-grams are hashed to 2 ** BITS features
WIDTH = 1 << BITS
UNKNOWN = "und"
CHUNK = 1 << 20  # characters counted at once


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of the lower-cased letters; None if the text has no letter.

    All else separates words, as one blank however long it is.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
    if not codes.any():
        return None
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    counts = np.zeros(WIDTH, np.int64)
    shift = np.uint32(32 - BITS)
    for i in range(0, len(codes), CHUNK):
        part = codes[max(0, i - 2):i + CHUNK] * np.uint32(2654435761)
        fresh = 2 if i else 0  # characters that the last chunk has counted
        two = part[:-1] * np.uint32(40503) + part[1:]
        three = two[:-1] * np.uint32(40503) + part[2:]
        for grams in (part[fresh:], two[max(0, fresh - 1):], three):
            counts += np.bincount((grams * np.uint32(2246822519)) >> shift, minlength=WIDTH)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Everything a prediction needs; its size does not depend on the corpus."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def logits(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return self.weights @ (weighted / max(np.sqrt(weighted @ weighted), 1e-12))

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        p = ftrl.softmax(self.logits(counts) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        max_rows: int = 8000, language_rows: int = 200) -> LanguageModel:
    """Fit a model on labelled texts.

    About ``max_rows`` texts, picked by a hash of the id, are used for the weights and, a fifth of them, for the
    temperature.  A language that would have fewer than ``language_rows`` among them gets about that many, or all it
    has, so that it is learnt however rare it is.  The model has no term for how common a language is, so these rows
    need no smaller weight.  Rows without text, label or letters teach nothing.  Without any labelled
    row the model knows no language and calls every text ``und``.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(F.col(id_col).cast("string"), F.lit("language sample")).alias("key"),
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages, total = sorted(sizes), sum(sizes.values())
    if not languages:
        return LanguageModel([], np.zeros(WIDTH), np.zeros((0, WIDTH)), 1.0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(WIDTH, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen += counts > 0
                    n += 1
        yield pa.RecordBatch.from_pydict({"feature": np.arange(-1, WIDTH), "docs": np.concatenate(([n], seen))})

    found = rows.select("text").mapInArrow(frequencies, "feature long, docs long").groupBy("feature").agg(
        F.sum("docs").alias("docs")).collect()
    docs = np.zeros(WIDTH + 1)
    for r in found:
        docs[r["feature"] + 1] = r["docs"]
    idf = np.log((1 + docs[0]) / (1 + docs[1:])) + 1

    def sparse(cols):
        at, value = [], []
        for text in cols["text"]:
            counts = ngram_counts(text)
            hit = np.flatnonzero(counts) if counts is not None else np.zeros(0, np.int64)
            weighted = np.log1p(counts[hit]) * idf[hit] if len(hit) else np.zeros(0)
            at.append(hit.astype(np.int32))
            value.append((weighted / max(np.sqrt(weighted @ weighted), 1e-12)).astype(np.float32))
        return {"key": pa.array(cols["key"], pa.int64()), "label": pa.array(cols["label"], pa.int32()),
                "at": pa.array(at, pa.list_(pa.int32())), "value": pa.array(value, pa.list_(pa.float32()))}

    shares = [min(1.0, max(max_rows / total, language_rows / sizes[x])) for x in languages]
    draw = F.pmod("key", F.lit(1 << 30)) / F.lit(float(1 << 30))
    number = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("lang")).cast("int") - 1
    drawn = rows.withColumn("label", number).where(draw < F.get(F.array(*map(F.lit, shares)), F.col("label")))
    sample = map_batches(drawn.select("key", "text", "label"), sparse,
                         "key long, label int, at array<int>, value array<float>").where(F.size("at") > 0)
    # four fifths of the sample, by hash, fit the weights, the rest the temperature
    check = F.pmod(F.xxhash64("key"), F.lit(5)) == 0
    weights = ftrl.fit_shards(sample.where(~check), WIDTH, len(languages))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, value = batch.column("at"), batch.column("value")
            logits = [weights[:, at[i].values.to_numpy()] @ value[i].values.to_numpy() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_pydict(
                {"label": batch.column("label"), "logits": pa.array(logits, pa.list_(pa.float64()))})

    held = sample.where(check).select("label", "at", "value").mapInArrow(
        scored, "label int, logits array<double>").collect()
    logits, labels = np.array([r["logits"] for r in held]), np.array([r["label"] for r in held], int)
    return LanguageModel(languages, idf, weights, ftrl.temperature(logits, labels))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """``keep..., lang_pred, score`` of every row: the likeliest language and its probability.

    A null text, or one without letters, is ``und`` with score 0.
    """
    slim = docs.select(*keep, F.col(text_col).alias("_text"))
    kept = slim.drop("_text").schema
    names = kept.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("_text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=[*names, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        "lang_pred string", "score double"])
    return slim.mapInArrow(run, schema)


def in_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                      min_score: float = 0.3) -> DataFrame:
    """The documents whose language is recognised, with the columns of ``docs``.

    Learns from the labelled documents of ``docs``.  Texts that are null, have no letters or fit no language
    with probability ``min_score`` go.
    """
    model = fit(docs, id_col, text_col, lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(batch.schema.get_field_index(text_col))]
            yield batch.filter(pa.array([lang != UNKNOWN and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
