"""Repeated strings against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from raretrace.llm import repeats
from tests.llm.rows import SCHEMA, documents, sentence


def _plain(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield len(t), sum(gone), spans, kept, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("block", [1 << 20, 333])
def test_same_as_all_strings(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    rng = random.Random(block)
    shared = [sentence(rng, lang, 50) for lang in ("en", "de", "fr")]
    texts = [None, "", "a" * 900, "ab" * 300, "x" * 200, "x" * 199, shared[0], shared[0]]
    for _ in range(60):
        parts = [sentence(rng, "en", rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(shared)
            at = rng.randrange(len(piece))
            parts += [piece[rng.randint(0, 60):at] + rng.choice(["", "é", "?"]) + piece[at:], sentence(rng, "de", 5)]
        texts.append(" ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert [(*v[:3], bytes(v[3]), v[4]) for _, v in sorted(got.items())] == list(_plain(texts, 200))


def test_a_short_footer_of_many_texts_is_not_merged_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "LARGE_BYTES", 1 << 14, raising=False)
    merge, most = repeats.repeated_starts, []

    def watched(pieces, length):
        sizes = pieces.groupBy("anchor").agg(F.sum(F.octet_length("piece")).alias("n"))
        most.append(sizes.agg(F.max("n")).first()[0] or 0)
        return merge(pieces, length)

    monkeypatch.setattr(repeats, "repeated_starts", watched)
    rng = random.Random(14)
    footer, ends = sentence(rng, "en", 40)[:150], [sentence(rng, "fr", 20) for _ in range(20)]
    texts = [f"{sentence(rng, 'de', 40)} {footer} {rng.choice(ends) if i % 3 else sentence(rng, 'fr', 20)}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert [(*v[:3], bytes(v[3]), v[4]) for _, v in sorted(got.items())] == list(_plain(texts, 200))
    assert max(most) <= 1 << 14


def test_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    assert repeats.remove_repeats(docs).count() == docs.count()
    assert repeats.remove_repeats(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        repeats.remove_repeats(docs, length=30)
