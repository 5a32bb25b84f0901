"""Packing documents into as few training sequences of fixed length as possible.

Only longer documents are cut.  How many pieces there are of each length fixes the plan, so the plan is made from that
histogram, whose size is the sequence length and not the number of documents:

1. list the patterns of up to three lengths that leave little of a sequence empty;
2. find how often to use each pattern, so that together they come closest to the histogram: a least-squares fit in
   which no number is negative;
3. round the numbers, as far as there are pieces left for them;
4. pack what is left longest first, each into the fullest sequence that still has room.

The pieces are then numbered by length, and a piece's number tells its sequence and its place there.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from raretrace.llm.texts import map_batches, numbered
from raretrace.operators.splits import dense_index

FIT_STEPS = 1500

#: How byte-level vocabularies cut a text before they merge bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{1000}")


def text_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by a byte-level BPE vocabulary, given as the JSON text of a ``tokenizers`` file.

    Strings of special tokens are ordinary text.  ``tiktoken`` gives the same ids several times faster, but fails on
    very long white space, so such texts go to ``tokenizers``.
    """
    exact = Tokenizer.from_str(vocabulary)
    exact.encode_special_tokens = True
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    bytes_of = {chr(b): b for b in shown}
    bytes_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    tokens = json.loads(vocabulary)
    special = {t["content"] for t in tokens["added_tokens"]}
    ranks = {bytes(map(bytes_of.get, token)): i for token, i in tokens["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        ids = exact.encode(text, add_special_tokens=False).ids if _LONG_BLANK.search(text) else fast.encode_ordinary(text)
        return np.array(ids, "<u4")

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids``: every document's tokens and ``end_id``, cut where they exceed ``size``.

    ``ids`` are little-endian 32-bit numbers.  All pieces but a document's first are full.  A null or empty text has
    the end token alone.  Repeated rows and rows without an id have pieces of their own; extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the file's size, a few MB
    encoders = {}

    def rows(cols):
        if "encode" not in encoders:
            encoders["encode"] = text_encoder(shared.value)
        out = {name: [] for name in (id_col, "piece", "start", "length", "ids")}
        for doc_id, text in zip(cols["i"], cols["t"]):
            ids = np.append(encoders["encode"](text or ""), np.uint32(end_id)).astype("<u4")
            cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                for name, value in zip(out, (doc_id, piece, start, end - start, ids[start:end].tobytes())):
                    out[name].append(value)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return {name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)}

    slim = docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
    return map_batches(slim, rows, f"`{id_col}` long, piece int, start long, length long, ids binary")


class Pattern(NamedTuple):
    """``repeats`` sequences that all hold the same ``lengths``: ``{length: pieces}``."""
    lengths: dict[int, int]
    repeats: int


def few_piece_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """One to three of ``lengths`` in each row, shortest first and 0 where there are fewer.

    For any two, the third is the longest that still fits into ``size``.  A pattern that leaves room for one more
    piece is left out.
    """
    known = np.zeros(size + 1, bool)
    known[lengths] = known[0] = True
    longest = np.maximum.accumulate(np.where(known, np.arange(size + 1), 0))
    a, b = np.meshgrid(np.flatnonzero(known), np.flatnonzero(known), indexing="ij")
    fits = (a <= b) & (a + 2 * b <= size) & ((a == 0) | (b > 0))
    a, b = a[fits], b[fits]
    c = longest[size - a - b]
    return np.stack((a, b, c), axis=1)[(c >= b) & (c > 0) & (a + b + c + lengths.min() > size)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against ``counts`` by accelerated gradient steps."""
    total = counts.sum()
    wanted = counts / total
    use = np.bincount(patterns.ravel(), minlength=len(counts))
    use[0] = 0
    rate = 1 / (3 * use.max())
    x = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(FIT_STEPS):
        gap = np.bincount(patterns.ravel(), np.repeat(ahead, 3), len(counts)) - wanted
        gap[0] = 0.0
        step = np.maximum(ahead - rate * gap[patterns].sum(axis=1), 0.0)
        if ((ahead - step) * (step - x)).sum() > 0:  # the momentum points uphill
            speed = 1.0
        faster = (1 + (1 + 4 * speed ** 2) ** 0.5) / 2
        x, ahead, speed = step, step + (speed - 1) / faster * (step - x), faster
    return x * total


def best_fit(counts: np.ndarray, size: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence with room; equal sequences are filled together."""
    by_room = {size: [({}, None)]}  # room: sequences of the same lengths, and how many; any number of empty ones
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = next(r for r in range(length, size + 1) if by_room.get(r))
            lengths, n = by_room[room].pop()
            each = min(room // length, left)
            filled = left // each if n is None else min(left // each, n)
            if n is None or n > filled:
                by_room[room].append((lengths, None if n is None else n - filled))
            by_room.setdefault(room - each * length, []).append(({**lengths, length: each}, filled))
            left -= each * filled
    return [Pattern(lengths, n) for same in by_room.values() for lengths, n in same if n]


def plan(counts: np.ndarray, size: int) -> list[Pattern]:
    """Patterns that use up ``counts`` (pieces of each length, 0 to ``size``) in few sequences.

    The fitted numbers are rounded in two ways, and the better plan is taken: each for itself, or so that the sum over
    patterns with similar longest pieces stays right, which many rare patterns need.
    """
    if not counts.any():
        return []
    patterns = few_piece_patterns(np.flatnonzero(counts), size)
    if not len(patterns):  # all pieces are so short that many fit into a sequence
        return best_fit(counts, size)
    patterns = patterns[np.lexsort((patterns[:, 1], patterns[:, 2]))]
    fitted = fit_repeats(patterns, counts)
    plans = []
    for repeats in (np.rint(fitted), np.diff(np.rint(np.cumsum(fitted)), prepend=0)):
        rest, found = counts.copy(), []
        for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)].tolist():
            lengths = Counter(n for n in patterns[i].tolist() if n)
            n = min(int(repeats[i]), *(int(rest[length]) // k for length, k in lengths.items()))
            if n:
                found.append(Pattern(dict(lengths), n))
                for length, k in lengths.items():
                    rest[length] -= n * k
        plans.append(found + best_fit(rest, size))
    return min(plans, key=lambda found: sum(p.repeats for p in found))


def place(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``size`` tokens.

    Only the column ``length`` (1 to ``size``) counts; the others are handed through.  Sequences are filled from
    offset 0 without gaps.
    """
    rows, row = numbered(pieces)
    counts = np.zeros(size + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n
    first = np.cumsum(counts) - counts  # pieces are numbered by length
    segments, sequence = [], 0
    for lengths, repeats in plan(counts, size):
        offset = 0
        for length, each in lengths.items():
            segments.append((length, int(first[length]), int(first[length]) + each * repeats, sequence, each, offset))
            first[length] += each * repeats
            offset += each * length
        sequence += repeats
    table = rows.sparkSession.createDataFrame(
        segments, "length long, _first long, _end long, _sequence long, _each long, _offset long")
    nth = F.col("_place") - F.col("_first")
    # a few segments for each length
    return dense_index(rows, ["length", row], "_place").join(F.broadcast(table), "length").where(
        (F.col("_place") >= F.col("_first")) & (F.col("_place") < F.col("_end"))).select(
        *pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + F.col("length") * (nth % F.col("_each"))).alias("offset"))


def sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the tokens of every sequence, from ``token_pieces`` that ``place`` has placed."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.aggregate("_parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"))
