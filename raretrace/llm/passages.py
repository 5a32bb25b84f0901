"""Passages that documents share, also with words changed, added or left out.

Documents are linked by seeds: runs of six words, picked so that any nineteen equal
words have one.  A seed links each document that has it to the first one that has
it, so a passage in thousands of documents gives thousands of links, not millions of
pairs.  Where two neighbouring seeds lead to different places, the pair of them is
looked up as well, so that a passage made of common sentences is found too.  The links of two documents are chained: a chain goes forward in both, each
seed adds to its score, and every word skipped between seeds costs.  A Fenwick tree
over the places in one document finds the best chain to continue.  The chains are
then aligned word by word and carried on at both ends, over changed words too, which
gives a passage's bounds and its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raretrace.llm.decontaminate import Benchmark, shingle_keys, words_of_bytes
from raretrace.llm.texts import map_batches, packed_rows, unpack
from raretrace.session import discard, saved

SEED_WORDS, WINDOW = 6, 14
GAP_COST, MAX_GAP = 0.1, 32  # per skipped word; a longer gap ends a passage
MARGIN = 32  # words are fetched in steps of this; a passage may go on for two steps before and after its chain
END_COSTS = 1, 4  # of a changed word, against an equal one, where a passage goes on: the second keeps four fifths equal
MIN_WORDS, SIMILARITY = 40, 0.8


def seeds(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(key, place)`` of the runs of words with the least key in some window of runs."""
    keys = shingle_keys(ids, SEED_WORDS)
    if len(keys) <= WINDOW:
        at = np.array([keys.argmin()]) if len(keys) else np.zeros(0, np.int64)
    else:
        at = np.unique(np.lib.stride_tricks.sliding_window_view(keys, WINDOW).argmin(axis=1) + np.arange(
            len(keys) - WINDOW + 1))
    return keys[at].view(np.int64), at


def chain(links: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split links ``(place, other place)``, sorted by place, into chains that go forward in both texts."""
    ys = {y: i + 1 for i, y in enumerate(sorted({y for _, y in links}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ys) + 1)  # best score + cost so far, by other place
    before, score = [-1] * len(links), [0.0] * len(links)
    waiting: list[int] = []
    for j, (x, y) in enumerate(links):
        if waiting and links[waiting[0]][0] < x:  # links at the same place do not continue each other
            for i in waiting:
                at, mark = ys[links[i][1]], (score[i] + GAP_COST * sum(links[i]), i)
                while at < len(tree):
                    tree[at] = max(tree[at], mark)
                    at += at & -at
            waiting = []
        at, best = ys[y] - 1, (0.0, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x + y)
        score[j] = SEED_WORDS + max(0.0, gain)
        before[j] = best[1] if gain > 0 else -1
        waiting.append(j)
    used, chains = set(), []
    for j in sorted(range(len(links)), key=lambda j: -score[j]):
        run = []
        while j >= 0 and j not in used:
            used.add(j)
            if run and max(run[-1][0] - links[j][0], run[-1][1] - links[j][1]) > MAX_GAP:
                chains.append(run[::-1])
                run = []
            run.append(links[j])
            j = before[j]
        if run:
            chains.append(run[::-1])
    return chains


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two short runs of words."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def carry_on(tails: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """How far each two texts go on alike from their start: ``[cost, text, (words, other words, equal words)]``.

    For each of ``END_COSTS`` the end with the best score is taken, the nearest of equal ones.
    """
    reach, n = 2 * MARGIN, len(tails)
    one, two = np.zeros((n, reach), np.uint32), np.ones((n, reach), np.uint32)  # what is not filled is not equal
    equal = np.zeros(n, np.int64)
    for k, (a, b) in enumerate(tails):
        size = min(len(a), len(b))
        changed = a[:size] != b[:size]
        equal[k] = at = changed.argmax() if changed.any() else size
        a, b = a[at:at + reach], b[at:at + reach]
        one[k, :len(a)], two[k, :len(b)] = a, b
    row = np.zeros((n, reach + 1), np.int16)  # longest common subsequence up to each place in the other text
    places = np.arange(reach + 1, dtype=np.int16)
    best, ends = np.zeros((len(END_COSTS), n), np.int16), np.zeros((len(END_COSTS), n, 3), np.int64)
    for i in range(reach):
        same = two == one[:, i:i + 1]
        hit = np.flatnonzero(same.any(axis=1))  # without an equal word nothing changes
        if not len(hit):
            continue
        old = row[hit]
        old[:, 1:] = np.maximum(old[:, 1:], old[:, :-1] + same[hit])
        row[hit] = new = np.maximum.accumulate(old, axis=1)
        for c, cost in enumerate(END_COSTS):
            score = new * (1 + cost) - cost * np.maximum(places, i + 1)
            at = score.argmax(axis=1)
            top = score[np.arange(len(hit)), at]
            more = top > best[c, hit]
            best[c, hit[more]] = top[more]
            ends[c, hit[more]] = np.stack([np.full(more.sum(), i + 1), at[more], new[more, at[more]]], axis=1)
    return ends + equal[:, None]


def align(chains: list[tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]], min_words: int,
          similarity: float) -> list[tuple[int, int, int, int, float] | None]:
    """Bounds of each chain's passage in both texts and the share of equal words in the longer one.

    None if the passage is too short or too different.  One that is too different with its far ends is tried with nearer ones.
    """
    lows = carry_on([(a[:links[0][0]][::-1], b[:links[0][1]][::-1]) for a, b, links in chains])
    highs = carry_on([(a[links[-1][0]:], b[links[-1][1]:]) for a, b, links in chains])
    out = []
    for k, (a, b, links) in enumerate(chains):
        inner = sum(_common(a[x:u], b[y:v]) for (x, y), (u, v) in zip(links, links[1:]))
        found = None
        for low, high in product(lows[:, k].tolist(), highs[:, k].tolist()):
            x, y, u, v = links[0][0] - low[0], links[0][1] - low[1], links[-1][0] + high[0], links[-1][1] + high[1]
            alike = (low[2] + inner + high[2]) / max(u - x, v - y)
            if min(u - x, v - y) >= min_words and alike >= similarity:
                found = x, u, y, v, alike
                break
        out.append(found)
    return out


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                    similarity: float = SIMILARITY) -> DataFrame:
    """``id_col, first_word, end_word, other_id, other_first, other_end, similarity``: passages found elsewhere.

    Places count words (case and ASCII punctuation aside), the end not included.  Of the places that share a
    passage the first has no line of its own; the others name an earlier one, which may be in the same row and, if a few
    words recur over and over, overlap.  Repeated rows share their whole text, null and empty texts share nothing.
    """
    rows = packed_rows(docs, id_col, text_col)

    def numbers(packed, size):
        return Benchmark.numbers(words_of_bytes(unpack(packed, size)))

    def pick(cols):
        found = [seeds(numbers(p, n)) for p, n in zip(cols["packed"], cols["size"])]
        return {"row": np.repeat(np.array(cols["_row"], np.int64), [len(k) for k, _ in found]),
                "key": np.concatenate([k for k, _ in found]),
                "at": np.concatenate([at for _, at in found]).astype(np.int32)}

    picked = saved(map_batches(rows.select("_row", "size", "packed"), pick, "row long, key long, at int"))
    def firsts(places: DataFrame) -> DataFrame:
        """``key, other, other_at``: the first place of every key that has more than one.

        Written, so that a join shuffles both sides and Spark can split a key that very many documents have.
        """
        place = F.struct("row", "at")
        return saved(places.groupBy("key").agg(F.min(place).alias("f"), F.max(place).alias("last")).where("f < last").select(
            "key", F.col("f.row").alias("other"), F.col("f.at").alias("other_at")))

    first = firsts(picked)
    linked = saved(picked.join(first, "key"))
    discard(picked, first)
    after = F.lead(F.struct("key", "at", "other", "other_at")).over(Window.partitionBy("row").orderBy("at"))
    seams = saved(linked.withColumn("n", after).where(F.col("n.at") - F.col("at") <= MAX_GAP).where(
        (F.col("n.other") != F.col("other")) | (F.col("n.other_at") - F.col("other_at") != F.col("n.at") - F.col("at"))).select(
            "row", F.xxhash64("key", "n.key").alias("key"), "at"))
    first = firsts(seams)
    links = linked.unionByName(seams.join(first, "key")).where("row != other or at != other_at").select(
        "row", "other", "at", "other_at")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for (row, other), group in groupby(stream, key=itemgetter(0, 1)):
            for run in chain(list(dict.fromkeys((x, y) for _, _, x, y in group))):
                if run[-1][0] - run[0][0] + SEED_WORDS + 2 * MARGIN >= min_words:
                    out.append((row, other, [x for x, _ in run], [y for _, y in run]))
            if len(out) >= 5000:
                yield chains(out)
                out = []
        yield chains(out)

    def chains(out):
        kinds = {"row": pa.int64(), "other": pa.int64(), "xs": pa.list_(pa.int32()), "ys": pa.list_(pa.int32())}
        return pa.RecordBatch.from_pydict({k: pa.array([r[i] for r in out], kind) for i, (k, kind) in enumerate(kinds.items())})

    def part(places: str, side: str) -> list[F.Column]:
        """The words to fetch, in steps of MARGIN so that many chains ask for the same ones."""
        low = F.greatest(F.lit(0), F.floor(F.get(places, F.lit(0)) / MARGIN).cast("int") - 2) * MARGIN
        return [low.alias(f"{side}low"), ((F.floor(F.element_at(places, -1) / MARGIN) + 3) * MARGIN).cast("int").alias(f"{side}high")]

    found = saved(links.repartition("row", "other").sortWithinPartitions("row", "other", "at", "other_at").mapInArrow(
        build, "row long, other long, xs array<int>, ys array<int>").select("*", *part("xs", "a"), *part("ys", "b")))
    discard(linked, seams, first)
    asked = found.select("row", F.col("alow").alias("low"), F.col("ahigh").alias("high")).union(
        found.select("other", "blow", "bhigh")).distinct().groupBy("row").agg(
            F.collect_list(F.struct("low", "high")).alias("parts"))

    def fetch(cols):
        out = []
        for row, packed, size, parts in zip(cols["_row"], cols["packed"], cols["size"], cols["parts"]):
            ids = numbers(packed, size).astype(np.uint32)
            out += [(row, p["low"], p["high"], ids[p["low"]:p["high"]].tobytes()) for p in parts]
        kinds = {"row": pa.int64(), "low": pa.int32(), "high": pa.int32(), "words": pa.binary()}
        return {k: pa.array([r[i] for r in out], kind) for i, (k, kind) in enumerate(kinds.items())}

    texts = saved(map_batches(rows.select("_row", "packed", "size").join(asked.withColumnRenamed("row", "_row"), "_row"),
                              fetch, "row long, low int, high int, words binary"))
    ids = saved(rows.select(F.col("_row").alias("row"), F.col("_id").alias(id_col)))
    discard(rows)
    a = texts.toDF("row", "alow", "ahigh", "a")
    b = texts.toDF("other", "blow", "bhigh", "b")

    def bounds(cols):
        out, n = [], 500  # chains aligned at once
        rows = list(zip(*(cols[c] for c in ("row", "other", "xs", "ys", "alow", "blow", "a", "b"))))
        for part in (rows[i:i + n] for i in range(0, len(rows), n)):
            ends = align([(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), [(x - x0, y - y0) for x, y in zip(xs, ys)])
                          for _, _, xs, ys, x0, y0, a, b in part], min_words, similarity)
            out += [(row, other, end[0] + x0, end[1] + x0, end[2] + y0, end[3] + y0, end[4])
                    for (row, other, _, _, x0, y0, _, _), end in zip(part, ends) if end]
        names = ("row", "other", "first_word", "end_word", "other_first", "other_end", "similarity")
        return {k: pa.array([r[i] for r in out], pa.float64() if i == 6 else pa.int64()) for i, k in enumerate(names)}

    # very many links can lead to one place: they meet its words first, while they are short
    passages = map_batches(
        found.join(b, ["other", "blow", "bhigh"]).join(a, ["row", "alow", "ahigh"]), bounds,
        "row long, other long, first_word long, end_word long, other_first long, other_end long, similarity double")
    # seeds at the edges of a passage can lead to another row than the rest: drop what lies within a passage before it
    before = Window.partitionBy("row").orderBy("first_word", F.desc("end_word"), "other", "other_first").rowsBetween(
        Window.unboundedPreceding, -1)
    passages = passages.withColumn("reach", F.coalesce(F.max("end_word").over(before), F.lit(0))).where(
        "end_word > reach").drop("reach")
    return passages.join(ids, "row").join(ids.toDF("other", "other_id"), "other").select(
        id_col, "first_word", "end_word", "other_id", "other_first", "other_end", "similarity")
