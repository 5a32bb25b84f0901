"""Benchmark items in documents against comparing every window."""

from __future__ import annotations

import random
from collections import Counter

from raretrace.llm import decontaminate as dc
from tests.llm.rows import SCHEMA, documents, sentence


def _plain(bench, text, least=dc.SIMILARITY):
    words, found = dc.words_of(text), {}
    for item, length, span, shingles in bench.items:
        keys = dc.shingle_keys(bench.numbers(words), span).tolist()
        size = length - span + 1
        alike = [bench.similarity(Counter(keys[i:i + size]), shingles) for i in range(max(1, len(keys) - size + 1)) if keys]
        if alike and max(alike) >= least:
            found[item] = round(max(alike), 9)
    return found


def test_finds_what_every_window_would(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, "en", rng.randint(15, 60))) for i in range(12)] + [(50, "one two"), (51, None), (52, " ")]
    rows = documents(30)
    for i in range(60):
        words = items[i % 12][1].split()
        if i >= 20:  # changed, dropped or added words
            at = rng.randrange(len(words))
            words[at:at + 1] = [[], ["new"], [words[at], "more"]][i % 3]
        text = f"{sentence(rng, 'en', rng.randint(0, 40))} {' '.join(words).upper()}, {sentence(rng, 'de', 9)}"
        rows.append((1000 + i, text, "en", "s", None, ""))
    rows.append((2000, "say One, two!", "en", "s", None, ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = dc.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    bench = dc.Benchmark([i for i in items if i[1]])
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found}
    want = {(r[0], item): s for r in rows if len(r[1] or "") < 9000 for item, s in _plain(bench, r[1]).items()}
    assert got == want and len(want) > 30 and (2000, 50) in want


def test_clean_rows_stay(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    items = spark.createDataFrame([(1, documents()[3][1])], "item_id long, text string")
    kept = dc.without_benchmark(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    leak, clean = documents()[3][1], documents()[4][1]
    rows = spark.createDataFrame([(None, leak), (None, clean), (8, leak), (8, clean)], "doc_id long, text string")
    assert {tuple(r) for r in dc.without_benchmark(rows, items).collect()} == {(None, clean), (8, clean)}
    assert dc.without_benchmark(docs, items.where("false")).count() == docs.count()
