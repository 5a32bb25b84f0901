"""Shared passages: planted ones are found with their bounds, chains match trying all of them."""

from __future__ import annotations

import random

from raretrace.llm import passages
from tests.llm.rows import SCHEMA, documents, sentence


def test_chain_has_the_best_score(monkeypatch):
    monkeypatch.setattr(passages, "MAX_GAP", 1000)
    rng = random.Random(9)
    for _ in range(200):
        links = sorted({(rng.randrange(40), rng.randrange(40)) for _ in range(rng.randint(1, 12))})
        best = {}
        for j, (x, y) in enumerate(links):
            gains = [best[i] - passages.GAP_COST * (x - u + y - v) for i, (u, v) in enumerate(links[:j]) if u < x and v < y]
            best[j] = passages.SEED_WORDS + max([0, *gains])

        def score(run):
            return sum(passages.SEED_WORDS for _ in run) - passages.GAP_COST * (run[-1][0] - run[0][0] + run[-1][1] - run[0][1])

        chains = passages.chain(links)
        assert sorted(x for run in chains for x in run) == links
        assert all(a[0] < b[0] and a[1] < b[1] for run in chains for a, b in zip(run, run[1:]))
        assert max(map(score, chains)) >= max(best.values()) - 1e-9


def test_planted_passages(spark):
    rng = random.Random(10)
    shared = [sentence(rng, "en", 60), sentence(rng, "de", 55)]
    rows, want = [], {}
    for i in range(80):
        before, words = sentence(rng, "fr", rng.randint(1, 90)), shared[i % 2].split()
        if i > 20 and i % 4 > 1:  # three words changed, one left out
            for at in (12, 27, 41):
                words[at] = "other"
            del words[35]
        rows.append((i, f"{before} {' '.join(words)} {sentence(rng, 'fr', 20)}", None, None, None, None))
        want[i] = (len(before.split()), len(before.split()) + len(words))
    docs = spark.createDataFrame(rows + [(900 + i, sentence(rng, "en", 300), None, None, None, None) for i in range(20)], SCHEMA)
    got = passages.shared_passages(docs).collect()
    assert {r["doc_id"] for r in got} | {r["other_id"] for r in got} == set(range(80))
    assert [(r["doc_id"], r["first_word"], r["end_word"]) for r in got if r["doc_id"] <= 20] == [
        (r["doc_id"], *want[r["doc_id"]]) for r in got if r["doc_id"] <= 20]
    assert len(got) < 160


def test_copies_that_each_have_other_changes(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):  # made up: every two rows share 50 words, two of them changed in the second
        words = sentence(rng, "en", 50).split()
        for doc in (2 * i, 2 * i + 1):
            own = [f"w{doc}x{k}" for k in range(140)]
            rows.append((doc, " ".join(own[:70] + words + own[70:]), None, None, None, None))
            for at in rng.sample(range(4, 46), 2):
                words[at] = f"changed{at}"
    got = {r["doc_id"]: r for r in passages.shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) >= 58  # a copy without any run of words that was picked cannot be found
    assert all((r["first_word"], r["end_word"]) == (70, 120) and r["similarity"] == 0.96 for r in got.values())


def test_passages_of_common_halves_and_within_a_row(spark):
    rng = random.Random(12)
    texts, want = [], set()
    for i in range(0, 160, 4):  # each half of a shared passage stands in an earlier row too
        halves = [" ".join(f"w{i}h{h}x{k}" for k in range(30)) for h in (0, 1)]
        texts += [f"{sentence(rng, 'fr', 70)} {part} {sentence(rng, 'de', 70)}" for part in (*halves, *[" ".join(halves)] * 2)]
        want.add((i + 3, 70, 130, i + 2, 70, 130))
    twice = sentence(rng, "en", 50)
    texts.append(f"{twice} {sentence(rng, 'fr', 70)} {twice}")
    want.add((160, 120, 170, 160, 0, 50))
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {tuple(r)[:6] for r in passages.shared_passages(docs).collect()}
    assert {r[0] for r in got} == {r[0] for r in want}
    assert len(got & want) > 35  # words around a passage are equal by chance now and then


def test_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    got = {(r["doc_id"], r["other_id"]) for r in passages.shared_passages(docs).collect()}
    long = {5, 6} & {r[0] for r in documents() if r[1] and len(r[1].split()) >= 40}
    assert {a if a is not None else b for a, b in got} == long
    assert passages.shared_passages(docs.where("false")).count() == 0
