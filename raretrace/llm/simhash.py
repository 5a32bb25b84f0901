"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints that differ in at most four of 64 bits link their documents, and
linked documents form groups.  All pairs cannot be compared, so a fingerprint is
embedded as the number of set bits in each of its 32 two-bit segments.  The
Manhattan distance of two such vectors never exceeds the Hamming distance of the
fingerprints.  If the whole distance is at most four, one half of the vector (16
segments) is at most two apart, and then some grid cell lies within one step of
both halves.  So every fingerprint is put into its own cell and the cells one step
away, for either half, and only fingerprints that meet in a cell are compared, bit
by bit.  No link is lost.

A cell's links are reduced to a spanning forest where they are found, so a group of
copies of any size passes on one row per member, not one per pair.  Documents with
equal fingerprints are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raretrace.functions.graph import component_roots
from raretrace.llm.texts import map_batches, numbered
from raretrace.session import saved

SHINGLE_WORDS = 4
MAX_BITS = 4  # the cells below are laid out for this distance
SMALL_CELL = 48

_LOW_BITS = np.uint64(0x5555555555555555)
_STEPS = np.uint64(1) << (np.arange(16, dtype=np.uint64) * np.uint64(2))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is set if more than half of the shingle hashes have it."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words, len(parts))
    starts, ends = starts[:len(parts) - span + 1], ends[span - 1:]
    counts, n = np.zeros(64, np.int64), len(starts)
    for i in range(0, n, 1 << 16):
        cuts = map(slice, starts[i:i + (1 << 16)].tolist(), ends[i:i + (1 << 16)].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col, simhash`` (a 64-bit pattern held in a long) of every document."""
    def rows(cols):
        return {id_col: pa.array(cols["i"], pa.int64()),
                "simhash": pa.array([fingerprint(t, words) for t in cols["t"]], pa.int64())}

    slim = docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
    return map_batches(slim, rows, f"`{id_col}` long, simhash long")


def grid_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(cell, row)`` of every cell that a fingerprint is put into, for both halves of its segment counts."""
    counts = prints - ((prints >> np.uint64(1)) & _LOW_BITS)  # each two-bit field now holds its number of set bits
    cells, owners = [], []
    for half in (0, 1):
        own = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        tag = np.uint64(half << 32)
        level = (own[:, None] // _STEPS) & np.uint64(3)
        up, down = np.nonzero(level < 2), np.nonzero(level > 0)
        cells += [own | tag, (own[up[0]] + _STEPS[up[1]]) | tag, (own[down[0]] - _STEPS[down[1]]) | tag]
        owners += [np.arange(len(prints)), up[0], down[0]]
    return np.concatenate(cells), np.concatenate(owners)


def _large_cell(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Representative of each fingerprint's group.  A row that has joined a group is not compared again."""
    root, rest = np.arange(len(prints)), np.arange(len(prints))
    while len(rest):
        first, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[queue.pop()]) <= max_bits
            root[rest[near]] = first
            queue.extend(rest[near].tolist())
            rest = rest[~near]
    return root


def cell_links(cell: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside each cell; rows come sorted by cell."""
    n = len(cell)
    first = np.concatenate(([True], cell[1:] != cell[:-1]))
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, n))
    size = np.repeat(sizes, sizes)
    root = np.arange(n)
    for at in np.flatnonzero(sizes > SMALL_CELL):
        rows = slice(starts[at], starts[at] + sizes[at])
        root[rows] = starts[at] + _large_cell(prints[rows], max_bits)
    left, right = [], []
    small = np.flatnonzero((size > 1) & (size <= SMALL_CELL))
    for gap in range(1, SMALL_CELL):
        small = small[small + gap < n]
        small = small[cell[small] == cell[small + gap]]
        if not len(small):
            break
        hit = small[np.bitwise_count(prints[small] ^ prints[small + gap]) <= max_bits]
        left.append(hit)
        right.append(hit + gap)
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        while True:
            low = np.minimum(root[a], root[b])
            if (low == root[a]).all() and (low == root[b]).all():
                break
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
    moved = np.flatnonzero(root != np.arange(n))
    pairs = np.unique(np.stack([prints[moved], prints[root[moved]]]), axis=1)
    return pairs[0], pairs[1]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: links that join all fingerprints within ``max_bits`` of each other into the same components."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the grid covers distances up to {MAX_BITS} bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            cell, row = grid_cells(prints)
            yield pa.RecordBatch.from_pydict({"cell": cell.view(np.int64), "simhash": prints[row].view(np.int64)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last cell may go on in the next batch
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            if not rows.shape[1]:
                continue
            cut = np.searchsorted(rows[0], rows[0, -1])
            held = rows[:, cut:]
            if cut:
                yield links(rows[:, :cut])
        if held is not None and held.shape[1]:
            yield links(held)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = cell_links(rows[0], rows[1].view(np.uint64), max_bits)
        return pa.RecordBatch.from_pydict({"src": a.view(np.int64), "dst": b.view(np.int64)})

    cells = distinct.select("simhash").mapInArrow(spread, "cell long, simhash long")
    ordered = cells.repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col, simhash, component_id`` of every document.

    ``component_id`` is the smallest id that can be reached over links of at most ``max_bits`` differing bits.  A
    null or empty text has fingerprint zero and is linked like any other.  Repeated rows of a document stay rows of
    its group, a null id belongs to the group of its text, and an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words))
    nodes = saved(prints.groupBy("simhash").agg(F.min(id_col).alias("low")))
    roots = component_roots(near_links(nodes, max_bits).distinct()).withColumnRenamed("node", "simhash")
    grouped = nodes.join(roots, "simhash", "left").withColumn("root", F.coalesce("component", "simhash"))
    lowest = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = grouped.join(lowest, "root").select("simhash", "component_id")
    return prints.join(groups, "simhash").select(id_col, "simhash", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``docs``.

    The smallest id of the group stays, a null id only if there is no other.  Rows that repeat an id count like any other.
    """
    rows, number = numbered(docs)
    groups = near_duplicate_groups(rows, number, text_col, words, max_bits).select(number, "component_id")
    ids = rows.select(number, F.col(id_col).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", number))
    kept = ids.join(groups, number).groupBy("component_id").agg(first.alias("first")).select(f"first.{number}")
    return rows.join(kept, number, "left_semi").select(docs.columns)
