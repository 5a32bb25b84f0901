"""Quality and toxicity of documents from their text and from the site they come from.

A sparse logistic regression over the words and the make-up of a text gives each
document's own evidence.  The evidence is averaged per site and per section of a
site.  An average over few documents says little, so it is drawn towards the level
above: sections towards their site, sites towards the whole corpus.  How strongly
is estimated from the data (empirical Bayes): the more the sites differ beyond
chance, the less they are drawn together.  A document's odds are then its own,
moved by how its section differs from the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raretrace.llm import ftrl
from raretrace.llm.decontaminate import words_of
from raretrace.llm.texts import map_batches
from raretrace.session import saved

WIDTH = 1 << 17
MADE_UP = 64  # features 0 to 63 describe the make-up of a text, the others are hashed words
VALUE = 0.5
_SYMBOLS, _UPPER = b"#*$%&|<>=_~^", bytes(range(65, 91))


def features(text: str | None) -> np.ndarray:
    """Feature positions: one that is always there, steps of four shares, and every different word."""
    raw = (text or "").encode("utf-8", "replace")
    words = words_of(text)
    n, different = max(1, len(words)), set(words)
    shares = ((len(raw) - len(raw.translate(None, _SYMBOLS))) / n, (len(raw) - len(raw.translate(None, _UPPER))) / n / 3,
              1 - len(different) / n, min(1.0, 3 / n))
    made = {0, *(1 + 12 * i + min(10, int(10 * share)) for i, share in enumerate(shares))}
    hashed = {MADE_UP + zlib.crc32(w) % (WIDTH - MADE_UP) for w in different}
    return np.array(sorted(made | hashed), np.int32)


def fit(labelled: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 10_000) -> np.ndarray:
    """Weights of the log-odds that ``label`` is 1, from at most about ``max_rows`` texts picked by a hash of the id."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.xxhash64(F.col(id_col).cast("string"), F.lit("quality sample")).alias("key"), F.col(text_col).alias("text"),
        F.col(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, rows.count()))

    def sparse(cols):
        at = [features(t) for t in cols["text"]]
        return {"key": pa.array(cols["key"], pa.int64()), "label": pa.array(cols["label"], pa.int32()),
                "at": pa.array(at, pa.list_(pa.int32())),
                "value": pa.array([np.full(len(a), VALUE, np.float32) for a in at], pa.list_(pa.float32()))}

    draw = F.pmod("key", F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = map_batches(rows.where(draw < share), sparse, "key long, label int, at array<int>, value array<float>")
    weights = ftrl.fit_shards(sample, WIDTH, 2, l1=3.0, l2=1.0, passes=4, shards=2)
    return weights[1] - weights[0]


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_levels(evidence: DataFrame, levels: list[str], p: str) -> DataFrame:
    """``levels..., shift``: how far the log-odds of each section lie from those of the corpus.

    ``evidence`` has one row per document with its ``levels``, from the site down, and its probability ``p``.
    """
    cells = saved(evidence.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), F.sum(p).alias("s")))
    corpus = cells.agg(((F.sum("s") + 0.5) / (F.sum("n") + 1)).alias("corpus"))
    found = cells.select(*levels).crossJoin(corpus).withColumn("mean", F.col("corpus"))  # one row on the right
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = cells.groupBy(*path).agg(F.sum("n").alias("n"), F.sum("s").alias("s")).join(
            found.select(*path, "mean").distinct(), path)
        spread = F.col("mean") * (1 - F.col("mean"))
        # variance between the nodes beyond what chance gives nodes of their size
        beyond = nodes.agg(
            (F.sum(F.col("n") * (F.col("s") / F.col("n") - F.col("mean")) ** 2 - spread) / F.sum("n")).alias("between"),
            F.avg(spread).alias("spread")).select(
                F.greatest(F.lit(1.0), F.col("spread") / F.greatest("between", F.lit(1e-6)) - 1).alias("strength"))
        drawn = nodes.crossJoin(beyond).select(  # one row on the right
            *path, ((F.col("s") + F.col("strength") * F.col("mean")) / (F.col("n") + F.col("strength"))).alias("mean"))
        found = saved(found.drop("mean").join(drawn, path))
    return found.select(*levels, (logit(F.col("mean")) - logit(F.col("corpus"))).alias("shift"))


def score(docs: DataFrame, labels: DataFrame, levels: dict[str, Column], names: tuple[str, ...] = ("quality", "toxic"),
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and, for each label name, its probability for every document.

    ``labels`` holds ``id_col`` and the label columns (0, 1 or null) for some documents.  ``levels`` gives the site and
    its sections as expressions over ``docs``; a null is a site of its own.  A null text counts as empty.  Without
    labels every probability is one half.
    """
    known = docs.select(id_col, text_col).join(labels.select(id_col, *names), id_col)
    weights = np.stack([fit(known, name, id_col, text_col) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [weights[:, features(t.as_py())].sum(axis=1) * VALUE for t in batch.column("_text")]
            p = 1 / (1 + np.exp(-np.clip(np.array(odds).reshape(-1, len(names)), -15, 15)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(p[:, i]) for i in range(len(names)))],
                                             names=[*batch.schema.names[:-1], *(f"_p{i}" for i in range(len(names)))])

    parts = [f"_l{i}" for i in range(len(levels))]
    slim = docs.select(F.col(id_col).cast("long").alias("_id"), *[
        F.coalesce(level.cast("string"), F.lit("")).alias(part) for part, level in zip(parts, levels.values())],
        F.col(text_col).alias("_text"))
    schema = ", ".join(["_id long", *(f"{part} string" for part in parts), *(f"_p{i} double" for i in range(len(names)))])
    found = evidence = saved(slim.mapInArrow(run, schema))
    for i in range(len(names)):
        found = found.join(site_levels(evidence, parts, f"_p{i}").withColumnRenamed("shift", f"_s{i}"), parts)
    return found.select(F.col("_id").alias(id_col), *[
        (1 / (1 + F.exp(-logit(F.col(f"_p{i}")) - F.col(f"_s{i}")))).alias(name) for i, name in enumerate(names)])
