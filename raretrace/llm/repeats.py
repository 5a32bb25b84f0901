"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that starts at two places or more is removed at all
of them.  Three steps find these strings exactly:

1. Of the short grams in each window of ``length`` bytes, the one with the least
   hash is its anchor.  Equal strings have equal anchors, so an anchor seen once has
   no repeats and most text drops out.  A run of windows with one anchor is a piece.
2. Equal pieces are counted as one, and an anchor with a single piece is settled by its
   count.  The different pieces of one anchor are small shards of
   text, each with its rotations, the bytes before them, and the step from a rotation
   to the one before it: what a Burrows-Wheeler transform holds.  The shards are merged
   by refining the interleave of their rotations: a stable sort by the preceding bytes,
   followed by the step back, turns an order by the first h bytes into one by the first
   h + 40.  No suffixes are compared.  Rotations that never part within ``length`` bytes
   have a common prefix at least that long; such an interval is a repeated string.
   An anchor in very many texts, such as a short footer, would make one large task: the
   strings of its pieces are counted by their digests instead, over all tasks.
3. The repeats go back to every place where their piece occurs.

Texts are packed before they are shuffled, and only anchors, not texts, are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raretrace.llm.texts import map_batches, packed_rows, unpack
from raretrace.session import saved

LENGTH = 200
GRAM = 24
STEP = 40  # bytes that one refinement adds; divides LENGTH
BLOCK = 1 << 20  # window starts that are handled at once
MERGE_BYTES = 1 << 16  # text of the anchors that are merged together; small enough for the processor's cache
LARGE_BYTES = 1 << 21  # text that one anchor's pieces may have to be merged in one task, which takes some 200 times that

_TABLE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of every run of GRAM bytes, put together from runs of 1, 2, 4, 8 and 16."""
    runs, width = _TABLE[data], 1
    halves = {}
    while width < 16:
        runs = runs[:-width] * np.uint64(pow(_BASE, width, 2**64)) + runs[width:]
        width *= 2
        halves[width] = runs
    runs = halves[16][:-8] * np.uint64(pow(_BASE, 8, 2**64)) + halves[8][16:]
    return (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def anchor_runs(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, start, count)`` of every run of windows of ``length`` bytes with the same anchor."""
    keys, starts, counts = [], [], []
    for at in range(0, len(data) - length + 1, BLOCK):
        part = data[at:at + BLOCK + length - 1]
        grams = _grams(part)
        # hash above, place below: the least of a window is its leftmost gram with the least hash
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        wide, width = length - GRAM + 1, 1
        while 2 * width <= wide:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if wide > width:
            least = np.minimum(least[:width - wide], least[wide - width:])
        place = least & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        keys.append(grams[place[first]].view(np.int64))
        starts.append(first + at)
        counts.append(np.diff(np.append(first, len(place))))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, starts, counts))


def _order(codes: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2 ** 32, by two passes over 16 bits."""
    low = np.argsort((codes & 0xFFFF).astype(np.uint16), kind="stable")
    return low if codes.max(initial=0) < 1 << 16 else low[np.argsort((codes[low] >> 16).astype(np.uint16), kind="stable")]


def merge_pieces(pieces: list[bytes], weights: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each byte of the joined pieces, whether a string of ``length`` bytes starts there that occurs twice.

    ``weights`` says how often each piece occurs.
    """
    sizes = np.fromiter(map(len, pieces), np.int32, len(pieces))
    begin = np.repeat(np.cumsum(sizes, dtype=np.int32) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    row = np.arange(len(size), dtype=np.int32)
    place = row - begin

    def ahead(n: int) -> np.ndarray:
        """The rotation of the same piece that begins ``n`` bytes later."""
        to = place + np.int32(n)
        return begin + np.where(to < size, to, to - size)

    def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Numbers for pairs of numbers, in the same order."""
        pairs = first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)
        return np.unique(pairs, return_inverse=True)[1].reshape(-1).astype(np.int32)

    # numbers for the next 2, 4, 8, 16 and 32 bytes, and for the 40 that one refinement adds
    runs = {1: np.frombuffer(b"".join(pieces), np.uint8)}
    for n in (1, 2, 4, 8, 16):
        runs[2 * n] = joined(runs[n], runs[n][ahead(n)])
    back = begin + np.where(place >= STEP, place - STEP, place - STEP + size)
    code = joined(runs[32], runs[8][ahead(32)])[back]
    order, block = row, np.zeros(len(row), np.int32)
    for _ in range(length // STEP):
        tails = order[_order(code[order])]
        order = back[tails]
        now, then = code[tails], block[tails]
        block = np.empty_like(block)
        block[order] = np.concatenate(([0], np.cumsum((now[1:] != now[:-1]) | (then[1:] != then[:-1]))))
    whole = place <= size - length  # other rotations run over the piece's end
    times = np.bincount(block, weights=np.where(whole, np.repeat(weights, sizes), 0))
    return whole & (times[block] > 1)


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def repeated_starts(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``anchor, piece_id, low, high``: ranges of starts within each piece whose strings repeat.

    ``pieces`` holds the different pieces of each anchor once: ``anchor, piece_id, piece, times``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if size > MERGE_BYTES and row[0] != held[-1][0]:
                    yield merged(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield merged(held)

    def merged(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[2] for r in rows]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        low, high = _ranges(merge_pieces(texts, np.array([r[3] for r in rows]), length))
        owner = np.searchsorted(ends, low, side="right")  # a range ends before its piece does
        names = np.array([r[:2] for r in rows], np.int64)[owner].reshape(-1, 2)
        begin = (ends - sizes)[owner]
        return pa.RecordBatch.from_pydict({
            "anchor": names[:, 0], "piece_id": names[:, 1], "low": low - begin, "high": high - begin})

    dealt = pieces.select("anchor", "piece_id", "piece", "times").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor long, piece_id long, low long, high long")


def counted_starts(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """What ``repeated_starts`` gives, by counting the digest of every string: no task holds all pieces of an anchor."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):  # a piece has up to ``length`` strings
                cols = batch.slice(at, 100).to_pydict()
                sizes = [len(p) - length + 1 for p in cols["piece"]]
                yield pa.RecordBatch.from_pydict({
                    name: np.repeat(np.array(cols[name], np.int64), sizes) for name in ("anchor", "piece_id", "times")} | {
                    "low": np.concatenate([np.arange(n) for n in sizes]),
                    "string": pa.array([hashlib.blake2b(p[i:i + length], digest_size=16).digest()
                                        for p, n in zip(cols["piece"], sizes) for i in range(n)], pa.binary())})

    def ranges(cols):
        out = []
        for anchor, piece_id, lows in zip(cols["anchor"], cols["piece_id"], cols["lows"]):
            flags = np.zeros(max(lows) + 1, bool)
            flags[lows] = True
            out += [(anchor, piece_id, low, high) for low, high in zip(*_ranges(flags))]
        return {name: np.array([r[i] for r in out], np.int64) for i, name in enumerate(("anchor", "piece_id", "low", "high"))}

    found = pieces.select("anchor", "piece_id", "piece", "times").mapInArrow(
        strings, "anchor long, piece_id long, times long, low long, string binary")
    # written, so that the join shuffles both sides and Spark can split a string that very many pieces have
    again = saved(found.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string"))
    return map_batches(found.join(again, "string").groupBy("anchor", "piece_id").agg(F.collect_list("low").alias("lows")),
                       ranges, "anchor long, piece_id long, low long, high long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept, kept_sha256`` of every row.

    ``kept`` holds the UTF-8 bytes that are left.  Strings never run over the end of a text, and are judged on the
    texts as they came in.  Texts shorter than ``length`` bytes, null or empty stay as they are.  Repeated rows are
    texts of their own, so all of a repeated long text goes.
    """
    if length % STEP or length < 2 * STEP:
        raise ValueError(f"length must be a multiple of {STEP} and at least {2 * STEP}")

    rows = packed_rows(docs, id_col, text_col)

    def digest(piece):
        return int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest(), "little", signed=True)

    def runs(cols):
        out = []
        for row, packed, size in zip(cols["_row"], cols["packed"], cols["size"]):
            text = unpack(packed, size)
            anchor, start, count = anchor_runs(np.frombuffer(text, np.uint8), length)
            names = [digest(text[a:b]) for a, b in zip(start.tolist(), (start + count + length - 1).tolist())]
            out.append((np.full(len(start), row), anchor, start, count, np.array(names, np.int64)))
        return {name: np.concatenate([o[i] for o in out]).astype(kind) for i, (name, kind) in enumerate((
            ("_row", np.int64), ("anchor", np.int64), ("start", np.int32), ("count", np.int32), ("piece_id", np.int64)))}

    anchors = map_batches(rows.where(F.col("size") >= length).select("_row", "size", "packed"), runs,
                          "_row long, anchor long, start int, count int, piece_id long")
    seen = anchors.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("piece_id") != F.max("piece_id")).alias("differ")).where("n > 1")
    large = F.col("differ") & (F.col("n") * (2 * length - GRAM) > LARGE_BYTES)  # no piece is longer than that
    # written, so that the join shuffles both sides and Spark can split an anchor that very many texts have
    places = saved(anchors.join(saved(seen.select("anchor", "differ", large.alias("large"))), "anchor"))

    # anchors whose pieces differ: cut each different piece once, where it occurs first
    different = places.where("differ").groupBy("anchor", "piece_id", "large").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("_row", "start", "count")).alias("at"))
    asked = different.groupBy("at._row").agg(F.collect_list(F.struct("anchor", "piece_id", "times", "large", "at")).alias("runs"))

    def cut(cols):
        out = []
        for packed, size, spots in zip(cols["packed"], cols["size"], cols["runs"]):
            text = unpack(packed, size)
            out += [(s["anchor"], s["piece_id"], text[s["at"]["start"]:s["at"]["start"] + s["at"]["count"] + length - 1],
                     s["times"], s["large"]) for s in spots]
        kinds = {"anchor": pa.int64(), "piece_id": pa.int64(), "piece": pa.binary(), "times": pa.int64(), "large": pa.bool_()}
        return {name: pa.array([r[i] for r in out], kind) for i, (name, kind) in enumerate(kinds.items())}

    pieces = map_batches(rows.select("_row", "packed", "size").join(asked, "_row").drop("_row"), cut,
                         "anchor long, piece_id long, piece binary, times long, large boolean")
    if places.where("large").head(1):
        pieces = saved(pieces)
        starts = repeated_starts(pieces.where("not large"), length).union(counted_starts(pieces.where("large"), length))
    else:
        starts = repeated_starts(pieces, length)
    merged = places.where("differ").join(starts, ["anchor", "piece_id"]).select(
        "_row", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    equal = places.where(~F.col("differ")).select(
        "_row", F.col("start").cast("long").alias("low"), (F.col("start") + F.col("count")).cast("long").alias("high"))
    spots = merged.union(equal).groupBy("_row").agg(F.collect_list(F.struct("low", "high")).alias("spots"))

    def strip(cols):
        out = []
        for packed, size, spans in zip(cols["packed"], cols["size"], cols["spots"]):
            data, change = np.frombuffer(unpack(packed, size), np.uint8), np.zeros(size + 1, np.int32)
            for s in spans or ():
                change[s["low"]] += 1
                change[s["high"] + length - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone].tobytes()
            out.append((size, int(gone.sum()), len(_ranges(gone)[0]), kept, hashlib.sha256(kept).hexdigest()))
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary(),
                 "kept_sha256": pa.string()}
        return {id_col: pa.array(cols["_id"], pa.int64())} | {
            name: pa.array([r[i] for r in out], kind) for i, (name, kind) in enumerate(kinds.items())}

    return map_batches(rows.join(spots, "_row", "left").select("_id", "size", "packed", "spots"), strip,
                       f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
