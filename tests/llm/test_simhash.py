"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from raretrace.llm import simhash
from tests.llm.rows import SCHEMA, documents


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints):
    label = np.arange(len(prints))
    while True:
        new = np.array([label[np.bitwise_count(prints ^ p) <= 4].min() for p in prints])
        if (new == label).all():
            return label
        label = new


def test_fingerprint_matches_definition():
    for text in (None, "", "one", "One two THREE", "a b\tc  d e\nf", "é É ü a b c d e", *[r[1] for r in documents(20)[:20]]):
        assert simhash.fingerprint(text) & (2**64 - 1) == _plain_fingerprint(text)


def test_links_join_the_same_groups_as_all_pairs(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c for c in centres} | {0, 2**64 - 1}
    for c in centres:  # chains of one to four changed bits, and one crowded group
        for _ in range(400 if c == centres[0] else 12):
            prints.add(c := c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
                       if rng.random() < 0.5 else centres[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "simhash long")
    from raretrace.functions.graph import connected_components
    got = connected_components(table.toDF("node"), simhash.near_links(table)).collect()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    groups = {}
    for r in got:
        groups.setdefault(r["component"], set()).add(place[r["node"]])
    label = _plain_groups(prints)
    assert {frozenset(g) for g in groups.values()} == {frozenset(np.flatnonzero(label == x)) for x in set(label)}


def test_odd_rows_and_kept_documents(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert {(120, 120), (121, 120), (122, 120), (5, 5), (None, 6)} <= got
    kept = simhash.keep_one_per_group(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert 120 in ids and 121 not in ids and ids.count(5) == 1 and None not in ids and 6 in ids
    assert simhash.keep_one_per_group(docs.where("false")).count() == 0


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    texts = [r[1] for r in documents(4)[:4]]
    rows = [(None, texts[0]), (None, texts[0]), (7, texts[1]), (7, texts[2]), (3, texts[2]), (9, texts[3]), (9, texts[3])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(None, texts[0]), (7, texts[1]), (3, texts[2]), (9, texts[3])], key=str)


def test_too_wide_a_distance_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.createDataFrame([(1,)], "simhash long"), max_bits=5)
