"""Personal data: the formats against Python's regular expressions, and identifiers found by context.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import time

from pyspark.sql import functions as F

from raretrace.llm import pii
from tests.llm.rows import SCHEMA, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    found = []
    for kind, rx in PLAIN.items():
        for m in re.finditer(rx, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(x) < 256 for x in m[0].split(".")),
                    "card": lambda: 13 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                found.append((kind, m.start(), m.end()))
    return found


def _known(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: [tuple(s) for s in r["known"]] for r in pii.find(docs).collect()}


def test_formats(spark):
    rng = random.Random(8)
    bits = ["a.b@c-d.ef", "@", ".", "x_", "1.2.3.4", ".5", "256.1.1.1", "007.8.9.10", "4111 1111 1111 1111", "-", " ", " ", "0",
            "5500-0000-0000-0004", "+1 (555) 010-9999", "+", "7", "é😀", "\n", "4111111111111111", "+49 30 1234567", "("]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "1" * 30_000, "a" * 30_000, "1 " * 20_000, "+1" + " " * 9000, "a@" * 3000, ("a@b.cc " * 300)]
    got = _known(spark, texts)
    assert [got[i] for i in range(len(texts))] == [_plain(t) for t in texts]


def test_context_finds_unseen_identifiers(spark):
    mails = [f"Please write to person{i}@mail{i}.example for help." for i in range(12)]
    texts = [*mails, "Please write to someone(at)host7 for help.", "The year was 1999 in town.", "Please write to 5 friends."]
    got = pii.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["found"]] for r in got}
    assert {k: v for k, v in found.items() if v} == {12: ["someone(at)host7"]}


def test_context_finds_written_out_and_spaced_forms(spark):
    seeds = [f"Please write to person{i}@mail{i}.example or desk 9 phone +1 555 010 {1000 + i} today." for i in range(12)]
    unseen = {"Please write to {} for help.": ["john(at)example.com", "john [AT] example.com", "<john(at)example.com>"],
              "Our desk 9 phone {} is open.": ["(555) 123-4567", "555 123 4567", "555-123-4567"]}
    cases = [(form.format(hit), hit) for form, hits in unseen.items() for hit in hits]
    texts = [*seeds, *[text for text, _ in cases], "Our desk 9 phone 12 34 is open."]
    got = pii.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["found"]] for r in got}
    assert {k: v for k, v in found.items() if v} == {12 + i: [hit] for i, (_, hit) in enumerate(cases)}


def _plain_patterns(edges, rounds=3, least=0.6):
    """The scores of ``score_patterns`` from dictionaries."""
    values = {c: {v for c2, v, _ in edges if c2 == c} for c, _, _ in edges}
    good = {}
    for _ in range(rounds):
        scores = {}
        for c in values:
            for kind in pii.KINDS:
                worths = [1.0 for c2, _, seed in edges if c2 == c and seed == kind]
                for v in (v for c2, v, seed in edges if c2 == c and seed is None):
                    voters = [s for (c2, k), s in good.items() if k == kind and c2 != c and (c2, v, None) in edges]
                    if voters and re.search(pii.LIKE[kind], v):
                        worths.append(1 - math.prod(1 - min(s, 1 - 1e-9) for s in voters))
                score = sum(worths) / len(values[c])
                if sum(w >= least for w in worths) >= 3 and score >= least:
                    scores[c, kind] = score
        good = scores
    best = {}
    for (c, kind), score in good.items():
        best[c] = max(best.get(c, (0, "")), (score, kind))
    return best


def test_pattern_graph(spark):
    rng = random.Random(9)
    edges = {(f"c{i % 2 * 9 + rng.randint(0, 10)}", v, None if i % 5 == 0 else "phone" if i % 2 else "email")
             for i in range(60) for v in [f"v{i}@x" if i % 2 == 0 else f"5550{i:03d}"] for _ in range(rng.randint(2, 9))}
    edges |= {("mail to", f"m{i}@x.org", "email") for i in range(17)} | {("mail to", f"u{i}@y", None) for i in range(4)}
    edges |= {("ask for", f"u{i}@y", None) for i in range(4)} | {("ask for", "u9@y", None)}  # no format follows these words
    got = pii.score_patterns(spark.createDataFrame(sorted(edges, key=str), "context string, value string, seed string"))
    found = {r["context"]: (r["score"], r["kind"]) for r in got.collect()}
    want = _plain_patterns(edges)
    assert found.keys() == want.keys() and "ask for" in found and len(found) > 4
    assert all(abs(found[c][0] - want[c][0]) < 1e-9 and found[c][1] == want[c][1] for c in want)


def test_long_texts_and_long_words(spark):
    word = "w" * 200
    texts = ["a1 b@c.de " * 20_000, f"{word} {word}x 12ab"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(pii.located(F.col("t"), pii.TOKEN).alias("s"))
    start = time.monotonic()
    long, short = (r["s"] for r in got.collect())
    assert [(s["start"], s["hit"]) for s in long] == [(10 * i + 3 * k, h) for i in range(20_000) for k, h in enumerate(["a1", "b@c.de"])]
    assert short[0]["context"] == f"{word} {word}x"
    assert _known(spark, texts[:1])[0][-1] == ("email", 199_993, 199_999)
    assert time.monotonic() - start < 60


def test_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    got = pii.find(docs)
    assert got.count() == docs.count() and not any(r["known"] or r["found"] for r in got.collect())
    assert pii.find(docs.where("false")).count() == 0
