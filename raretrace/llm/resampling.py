"""Drawing the documents that look most like a target collection.

Runs of words are hashed to buckets.  A bucket that is more common in the target than in the documents has a positive
gain, and a document's weight is the sum over its runs: the log of how much likelier the target's bucket frequencies
make it than the documents' own.  Adding random Gumbel noise to the weights and taking the greatest sums draws
documents without putting back, each in proportion to its importance.

Every batch of texts interns its runs in an open-addressed table of arrays: a run's XXH64 names the slot to try first,
and its bytes decide whether it is the one that is there.  Each different run is put into its bucket once, and each
occurrence keeps its slot number, through which counts and gains are read for all occurrences at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raretrace.llm.decontaminate import words_of
from raretrace.llm.texts import map_batches, numbered
from raretrace.operators.splits import dense_index
from raretrace.session import saved

BATCH_WORDS = 1 << 19  # texts share a table up to about this many words; a longer text has its own


class RunTable:
    """The different ``runs`` of one batch: ``slots`` of every occurrence, and each slot's ``bucket`` and ``count``."""

    def __init__(self, runs: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(runs)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs))
        texts = np.empty(len(runs), object)
        texts[:] = runs
        owner = np.full(size, -1)  # the occurrence whose run has the slot
        self.slots = np.empty(len(runs), np.int64)
        open_, at = np.arange(len(runs)), (keys & np.uint64(size - 1)).astype(np.int64)
        while len(open_):
            free = owner[at] < 0
            owner[at[free]] = open_[free]
            holder = owner[at]
            same = keys[holder] == keys[open_]
            same[same] = texts[holder[same]] == texts[open_[same]]
            self.slots[open_[same]] = at[same]
            open_, at = open_[~same], (at[~same] + 1) & (size - 1)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        used = np.flatnonzero(owner >= 0)
        self.bucket[used] = [zlib.crc32(run) % buckets for run in texts[owner[used]]]


def word_runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of one to ``longest`` consecutive words, joined by one space."""
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return runs


def _tables(texts: list[str | None], longest: int, buckets: int) -> Iterator[tuple[list[int], list[int], RunTable]]:
    """``(words of each text, runs of each text, table)`` for some texts at a time, in order."""
    words, sizes, runs = [], [], []
    for text in texts:
        split = words_of(text)
        own = word_runs(split, longest)
        if runs and len(runs) + len(own) > BATCH_WORDS:
            yield words, sizes, RunTable(runs, buckets)
            words, sizes, runs = [], [], []
        words.append(len(split))
        sizes.append(len(own))
        runs += own
    yield words, sizes, RunTable(runs, buckets)


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; ``buckets`` numbers reach the driver."""
    def rows(cols):
        total = np.zeros(buckets, np.int64)
        for _, _, table in _tables(cols["t"], longest, buckets):
            np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        return {"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())}

    counts = np.zeros(buckets, np.int64)
    parts = map_batches(docs.select(F.col(text_col).alias("t")), rows, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more common each bucket is in the target, one added to every count."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, keep: list[str], text_col: str = "text", longest: int = 1,
          buckets: int = 10_000) -> DataFrame:
    """The columns ``keep`` of every document with ``n_words, n_features, weight``.

    ``target`` has texts in a column of the same name.  A text that is null or has no word weighs 0; an empty target
    makes rare buckets the best ones.
    """
    gains = bucket_gains(*(bucket_counts(texts, text_col, longest, buckets) for texts in (docs, target)))

    def rows(cols):
        n_words, n_runs, weights = [], [], []
        for words, sizes, table in _tables(cols["_text"], longest, buckets):
            sums = np.concatenate(([0], np.cumsum(gains[table.bucket][table.slots])))
            ends = np.cumsum(sizes)
            weights += (sums[ends] - sums[ends - sizes]).tolist()
            n_words += words
            n_runs += sizes
        return {**{name: pa.array(cols[name], pa.int64()) for name in keep},
                "n_words": pa.array(n_words, pa.int64()), "n_features": pa.array(n_runs, pa.int64()),
                "weight": pa.array(weights, pa.int64())}

    slim = docs.select(*[F.col(name).cast("long").alias(name) for name in keep], F.col(text_col).alias("_text"))
    return map_batches(slim, rows, ", ".join(f"`{name}` long" for name in (*keep, "n_words", "n_features", "weight")))


def draws(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
          id_col: str = "doc_id", text_col: str = "text", longest: int = 1, buckets: int = 10_000,
          keep: list[str] | None = None) -> DataFrame:
    """``id_col, n_features, weight, score, rank`` of every document; ``rank`` is null where it is not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, those with the greatest ``score``: the
    weight plus noise that ``seed`` and the id fix.  Equal scores go to the smaller id.  Rows with one id are drawn
    each for itself, but with the same noise; those without an id come last of all.  Extra columns are ignored.
    ``keep`` names further whole-number columns to hand through.
    """
    keep = keep or []
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10)
    scored = weigh(docs, target, [id_col, *keep], text_col, longest, buckets).withColumn("score", F.col("weight") + F.floor(
        -1000 * F.ln(-F.ln((noise.cast("double") + 0.5) / 4294967296.0))))
    out_of_draw = (F.col("n_words") < min_words) | F.col(id_col).isNull()
    placed = dense_index(saved(scored.withColumn("_out", out_of_draw)),  # sorting by range reads its input twice
                         [F.col("_out"), F.desc("score"), F.asc(id_col)], "_place")
    taken = F.floor(F.lit(percent) * placed.agg(F.count_if(F.col("n_words") >= min_words)).scalar() / 100)
    rank = F.when(~F.col("_out") & (F.col("_place") < taken), F.col("_place") + 1)
    return placed.select(id_col, *keep, "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that ``draws`` takes, with all their columns."""
    rows, row = numbered(docs)
    taken = draws(rows, target, keep=[row], **options).where("rank is not null")
    return rows.join(taken.select(row), row, "left_semi").drop(row)
