"""Finding benchmark items inside documents, also slightly changed ones.

A document is read in windows as long as the item (in words).  Each window gets a
SimHash of its word shingles.  The 64 bits are cut into eight blocks; if two
fingerprints differ in at most 23 bits, some block differs in at most two, so a
table of every block value within two bits of an item's finds all items within
that radius.  What it finds is decided by the exact weighted Jaccard similarity of
the two sets of shingles, where a shingle that many items share weighs less.

A window that shares no shingle with an item has similarity zero, so fingerprints
are only taken around shingles that the benchmark has.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raretrace.llm.texts import map_batches, numbered

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCKS, NEAR = 8, 2  # RADIUS // BLOCKS == NEAR
PART_BYTES = 8 << 20  # of item text held by each task at once; a larger benchmark is matched part by part

#: ASCII letters in lower case, digits as they are, all other ASCII characters as blanks.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of_bytes(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def words_of(text: str | None) -> list[bytes]:
    return words_of_bytes((text or "").encode("utf-8", "replace"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_keys(ids: np.ndarray, span: int, at: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit key of every run of ``span`` word numbers, or of those that begin ``at`` the given places."""
    at = np.arange(max(0, len(ids) - span + 1)) if at is None else at
    key = np.zeros(len(at), np.uint64)
    for i in range(span):
        key = _mixed(key + ids[at + i] + np.uint64(1))
    return key


def _bits(keys: np.ndarray) -> np.ndarray:
    """Each key's 64 bits as -1 and 1."""
    return np.unpackbits(keys.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int64) * 2 - 1


class Benchmark:
    """The items' shingles, fingerprints and block tables; as large as the items' text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items, self.owners, seen = [], defaultdict(list), Counter()
        for item_id, text in items:
            words = words_of(text)
            if words:
                self.vocabulary.update(zip(words, self.numbers(words).tolist()))
                span = min(SHINGLE_WORDS, len(words))
                keys = shingle_keys(self.numbers(words), span)
                self.items.append((item_id, len(words), span, Counter(keys.tolist())))
                seen.update(set(keys.tolist()))
        self.weight = {key: 1 / (1 + np.log(n)) for key, n in seen.items()}
        for i, (_, _, _, shingles) in enumerate(self.items):
            for key in shingles:
                self.owners[key].append(i)
        self.known = {span: np.array(sorted(k for _, _, s, c in self.items if s == span for k in c), np.uint64)
                      for span in {s for _, _, s, _ in self.items}}
        self.prints = np.array([self.simhash(np.array(list(c.elements()), np.uint64)) for _, _, _, c in self.items],
                               np.uint64)
        self.sieve = np.zeros(1 << 16, bool)  # by the upper bits of a key
        self.sieve[[key >> 48 for key in seen]] = True
        values = np.arange(256, dtype=np.uint8)
        parts = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        self.near = [np.bitwise_count(values[:, None] ^ parts[:, b]) <= NEAR for b in range(BLOCKS)]

    @staticmethod
    def numbers(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))

    def weights(self, keys: np.ndarray) -> np.ndarray:
        return np.array([self.weight.get(k, 1.0) for k in keys.tolist()])

    def simhash(self, keys: np.ndarray) -> int:
        return int(np.packbits(self.weights(keys) @ _bits(keys) > 0, bitorder="little").view(np.uint64)[0])

    def similarity(self, a: Counter, b: Counter) -> float:
        both = sum(self.weight.get(k, 1.0) * min(n, b[k]) for k, n in a.items() if k in b)
        every = sum(self.weight.get(k, 1.0) * n for c in (a, b) for k, n in c.items())
        return both / (every - both)

    def matches(self, text: str | None, least: float) -> list[tuple[int, float, int, int]]:
        """``(item, similarity, first word, end word)`` of the best window of each item that the text holds."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        outside = np.concatenate(([0], np.cumsum(ids == 0)))
        found = []
        for span, known in self.known.items():
            at = np.flatnonzero(outside[span:] == outside[:-span])  # only words that the benchmark has
            keys = shingle_keys(ids, span, at)
            maybe = np.flatnonzero(self.sieve[keys >> np.uint64(48)])
            place = np.searchsorted(known, keys[maybe]).clip(0, len(known) - 1)
            hits = at[maybe[known[place] == keys[maybe]]]
            if not len(hits):
                continue
            keys = shingle_keys(self.numbers(words), span)
            near = defaultdict(list)
            for at in hits.tolist():
                for item in self.owners[int(keys[at])]:
                    if self.items[item][2] == span:
                        near[item].append(at)
            if near:
                found += self._windows(keys, near, span, least)
        return found

    def _windows(self, keys, near, span, least):
        for item, hits in near.items():
            item_id, length, _, shingles = self.items[item]
            size, best = length - span + 1, None
            hits = np.array(hits)
            # windows that begin up to an item's length before a shared shingle
            starts = np.unique((hits[:, None] - np.arange(size)).clip(0, max(0, len(keys) - size)))
            for block in np.split(starts, range(4096, len(starts), 4096)):
                low, high = block[0], min(len(keys), block[-1] + size)
                # a block of starts may span a long gap: sums run over the rows that its windows cover
                rows = np.unique((block[:, None] + np.arange(size)).clip(low, high - 1)) if size * len(block) < 1 << 22 \
                    else np.arange(low, high)
                sums = np.concatenate((np.zeros((1, 64)), np.cumsum(self.weights(keys[rows])[:, None] * _bits(keys[rows]), 0)))
                a, b = np.searchsorted(rows, block), np.searchsorted(rows, np.minimum(block + size, high))
                prints = np.packbits(sums[b] - sums[a] > 1e-9, axis=1, bitorder="little")
                close = np.any([self.near[i][prints[:, i], item] for i in range(BLOCKS)], axis=0)
                close &= np.bitwise_count(prints.view(np.uint64)[:, 0] ^ self.prints[item]) <= RADIUS
                for at in block[close].tolist():
                    alike = self.similarity(Counter(keys[at:at + size].tolist()), shingles)
                    if alike >= least and (best is None or alike > best[1]):
                        best = (item_id, alike, at, min(at + length, len(keys) + span - 1))
            if best:
                yield best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``id_col, item_id, similarity, first_word, end_word``: the best window of each item that a document holds.

    Case and ASCII punctuation do not count.  Items or texts that are null or have no words match nothing; an item
    shorter than a shingle is one shingle.  The items must fit the tasks' memory in parts: a benchmark of more than
    ``PART_BYTES`` is matched in several passes.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1
    slim = docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
    schema = f"`{id_col}` long, item_id long, similarity double, first_word long, end_word long"
    found = None
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().orderBy("item", "text")
        index = docs.sparkSession.sparkContext.broadcast(Benchmark([tuple(r) for r in mine.collect()]))

        def rows(cols, index=index):
            hits = [(i, *m) for i, text in zip(cols["i"], cols["t"]) for m in index.value.matches(text, similarity)]
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            names = (id_col, "item_id", "similarity", "first_word", "end_word")
            return {name: pa.array([h[k] for h in hits], kind) for k, (name, kind) in enumerate(zip(names, types))}

        now = map_batches(slim, rows, schema)
        found = now if found is None else found.union(now)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark item, with the columns of ``docs``.  Each row is judged by its own text."""
    rows, number = numbered(docs)
    leaked = benchmark_matches(rows, benchmark, number, text_col).select(number).distinct()
    return rows.join(leaked, number, "left_anti").select(docs.columns)
