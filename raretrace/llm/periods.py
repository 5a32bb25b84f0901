"""Stretches of a text that repeat themselves: "the same words the same words the same words".

A run is a stretch of words with period ``q`` (words ``q`` apart are equal) that is at least two periods and
``min_words`` long and can't be carried on to either side.  All runs are found, by internal pattern matching:

* Words are numbered, and all places of a text are sorted by what follows them, first by one word, then by two, four
  and so on (a suffix array).  Each round also tells which pieces of 1, 2, 4, ... words are equal.
* A run with period ``q`` holds a whole block of ``b`` words, with ``b`` a power of two near ``q / 2`` and the block at a
  multiple of ``b``, which stands there again ``q`` words later.  So every block looks for itself in the neighbouring
  windows.  Its places are a range of the suffix array, and a wavelet tree over the array gives the next place in the
  window.
* A window is no longer than the block.  Places in it are evenly spaced, so the first two and their number give all of
  them, and every distance is a candidate period.  Those within one shorter repetition need no look.
* A candidate is carried on to both sides as far as the words agree, in steps of powers of two.

Texts are handled many at a time, as one array with the text as first sort key, so nothing matches across texts.
Memory grows with the number of words of the longest text times its logarithm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raretrace.llm.texts import map_batches

CHUNK_WORDS = 1 << 18  # texts are gathered up to about this many words; a longer one is handled alone
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Suffixes:
    """Order of all places by the words that follow, and equality of pieces of 1, 2, 4, ... words.

    ``groups[k][i]`` is where the places that go on like ``i`` for ``2**k`` words begin in ``order``.  Two places with
    the same number have the same ``2**k`` words; a piece that its text cuts short equals no other.
    """

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        key = texts * (int(words.max(initial=0)) + 1) + words
        self.order = np.argsort(key, kind="stable")
        slots = np.arange(len(words))
        group = np.empty(len(words) + 1, np.int64)
        group[-1] = -1  # the end of the last text
        self._number(group, slots, key[self.order])
        self.groups = [group]
        step = 1
        while len(slots := slots[self._shared(group, slots)]):
            at = self.order[slots]
            ahead = np.minimum(at + step, len(words))
            same_text = (ahead < len(words)) & (texts[ahead - (ahead == len(words))] == texts[at])
            key = group[at] * (len(words) + 1) + np.where(same_text, group[ahead] + 1, 0)
            by_key = np.argsort(key, kind="stable")
            self.order[slots] = at[by_key]
            group = group.copy()
            self._number(group, slots, key[by_key])
            self.groups.append(group)
            step *= 2

    def _number(self, group: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        group[self.order[slots]] = np.maximum.accumulate(np.where(first, slots, 0))

    def _shared(self, group: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Which slots have a neighbour of the same group."""
        own = group[self.order[slots]]
        same = own[1:] == own[:-1]
        return np.append(same, False) | np.append(False, same)

    def agree_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, where ``b`` comes later."""
        reach = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.groups))):
            reach += (self.groups[k][a + reach] == self.groups[k][b + reach]).astype(np.int64) << k
        return reach

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words that end before ``a`` equal those that end before ``b``."""
        reach = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.groups))):
            at = a - reach - (1 << k)
            same = (at >= 0) & (self.groups[k][np.maximum(at, 0)] == self.groups[k][np.maximum(at + b - a, 0)])
            reach += same.astype(np.int64) << k
        return reach


class WaveletTree:
    """Counts and picks the values of any range of an array by size, one bit of the values after the other."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=0) + 1).bit_length()
        self.zeros = []
        for bit in reversed(range(self.bits)):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(zero))))
            values = np.concatenate((values[zero], values[~zero]))

    def below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of ``[start, end)`` are less than ``limit``."""
        found = np.zeros(len(start), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (limit >> bit) & 1 == 1
            a, b = zeros[start], zeros[end]
            found += np.where(one, b - a, 0)
            start, end = np.where(one, start - a + zeros[-1], a), np.where(one, end - b + zeros[-1], b)
        return found

    def pick(self, start: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of ``[start, end)`` that has ``rank`` smaller ones."""
        value = np.zeros(len(start), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[start], zeros[end]
            one = rank >= b - a
            value += one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            start, end = np.where(one, start - a + zeros[-1], a), np.where(one, end - b + zeros[-1], b)
        return value


def windows(min_words: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """``(k, first, last)``: blocks of ``2**k`` words look for themselves ``first`` to ``last`` words ahead.

    A run of period ``q`` has ``max(q, min_words - q)`` words that stand there again ``q`` later, so it holds a
    whole block of half that size.
    """
    def size(q: int) -> int:
        return ((max(q, min_words - q) + 1) // 2).bit_length() - 1

    q = 1
    while q <= longest // 2:
        last = q
        while last < longest // 2 and last - q + 1 < 1 << size(q) and size(last + 1) == size(q):
            last += 1
        yield size(q), q, last
        q = last + 1


def all_runs(words: np.ndarray, texts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all runs, by start and period.  ``texts`` gives each word's text and never falls."""
    if not len(words):
        return words, words, words
    suffixes = Suffixes(words, texts)
    tree, counts = None, {}
    starts, ends, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, first, last in windows(min_words, int(np.bincount(texts).max())):
        if k >= len(suffixes.groups) - 1:  # no piece of that many words stands twice in a text
            break
        if k not in counts:
            group = suffixes.groups[k]
            at = np.arange(0, len(words), 1 << k)
            size = np.bincount(group[:-1], minlength=len(words))[group[at]]
            counts[k] = at[size > 1], size[size > 1]
        at, size = counts[k]
        if not len(at):
            continue
        tree = tree or WaveletTree(suffixes.order)
        low = suffixes.groups[k][at]
        high = low + size
        before = tree.below(low, high, np.minimum(at + first, len(words)))
        n = tree.below(low, high, np.minimum(at + last + 1, len(words))) - before
        at, low, high, before, n = (x[n > 0] for x in (at, low, high, before, n))
        place = tree.pick(low, high, before)
        more = n > 1
        step = np.ones(len(at), np.int64)
        step[more] = tree.pick(low[more], high[more], before[more] + 1) - place[more]
        # a block that overlaps itself lies in a shorter repetition; a period that stays within that is none of its own
        skip = np.zeros(len(at), np.int64)
        reach = at[more] + step[more] + suffixes.agree_after(at[more], at[more] + step[more])
        skip[more] = np.clip((reach - (1 << k) - place[more]) // step[more], 0, n[more] - 1)
        left = n - 1 - skip
        own = np.repeat(np.arange(len(at)), left)
        nth = np.arange(len(own)) - np.repeat(np.cumsum(left) - left, left) + 1 + skip[own]
        again = np.concatenate((place, place[own] + nth * step[own]))
        at = np.concatenate((at, at[own]))
        start = at - suffixes.agree_before(at, again)
        end = again + suffixes.agree_after(at, again)
        period = again - at
        good = end - start >= np.maximum(2 * period, min_words)
        kept = np.unique(np.stack((start[good], end[good], period[good])), axis=1)  # many blocks of one run find it
        for found, new in zip((starts, ends, periods), kept):
            found.append(new)
    start, end, period = (np.concatenate(x) for x in (starts, ends, periods))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.ones(len(start), bool)  # a multiple of the period gives the same stretch
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _described(texts: list[bytes], min_words: int) -> Iterator[tuple[int, list[dict[str, int]], str]]:
    """``(words, runs, text without the repetitions)`` of every text."""
    number = defaultdict(count().__next__)
    split = [text.split() for text in texts]  # at ASCII white space
    sizes = np.array([len(words) for words in split], np.int64)
    offsets = np.cumsum(sizes) - sizes
    ids = np.fromiter((number[w] for words in split for w in words), np.int64, int(sizes.sum()))
    start, end, period = all_runs(ids, np.repeat(np.arange(len(split)), sizes), min_words)
    repeated = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    keep = np.cumsum(repeated)[:-1] == 0
    first = np.searchsorted(start, offsets)
    last = np.searchsorted(start, offsets + sizes)
    for words, offset, a, b in zip(split, offsets.tolist(), first.tolist(), last.tolist()):
        runs = [{"start": s - offset, "length": e - s, "period": p}
                for s, e, p in zip(start[a:b].tolist(), end[a:b].tolist(), period[a:b].tolist())]
        kept = compress(words, keep[offset:offset + len(words)].tolist()) if runs else words
        yield len(words), runs, b" ".join(kept).decode("utf-8", "replace")


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 12) -> DataFrame:
    """``id_col, n_words, runs, collapsed`` of every row of ``docs``.

    ``runs`` holds every run with its first word, length and smallest period, by start and period.  ``collapsed`` is
    the text with each run cut to its first period, words joined by one space.  A null or blank text has no words
    and no runs; repeated rows and rows without an id are answered like any other, and extra columns are ignored.
    """
    def rows(cols):
        texts = [(t or "").encode("utf-8", "replace") for t in cols["t"]]
        found, chunk, size = [], [], 0
        for text in texts:
            if size + len(text) > 5 * CHUNK_WORDS and chunk:
                found += _described(chunk, min_words)
                chunk, size = [], 0
            chunk.append(text)
            size += len(text)
        found += _described(chunk, min_words)
        n_words, runs, collapsed = zip(*found)
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return {id_col: pa.array(cols["i"], pa.int64()), "n_words": pa.array(n_words, pa.int64()),
                "runs": pa.array(runs, kind), "collapsed": pa.array(collapsed, pa.string())}

    slim = docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
    return map_batches(slim, rows, f"`{id_col}` long, n_words long, runs {RUNS}, collapsed string")
