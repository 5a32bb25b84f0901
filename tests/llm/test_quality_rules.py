"""Document measures against plain Python, and the line rules on small texts."""

from __future__ import annotations

import random
import re

from raretrace.llm import quality_rules
from tests.llm.rows import SCHEMA, documents


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for r in runs:
        seen[r] = seen.get(r, 0) + 1
    hit = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
            failed)


def test_measures(spark):
    rng = random.Random(3)
    rows = documents(40)
    for i in range(60):  # few different words, so that runs repeat and overlap
        text = "".join(rng.choice(["a", "bé", "c😀"]) + rng.choice([" ", " ", "\n", "\t ", "\x0b", "# "])
                       for _ in range(rng.randint(0, 120)))
        rows.append((500 + i, text, None, None, None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    for r in quality_rules.judge(docs).collect():
        v = r["rules"]
        assert (v["n_words"], v["word_chars"], v["n_symbols"], v["n_dup_lines"], v["n_repeat_words"],
                v["base_failed"]) == _plain(r["text"]), r["text"]


def test_lines(spark):
    prose = "The committee met in the old town hall and agreed, after a long debate, on the new bridge over the river."
    bad = ["Home | News | Sport | Weather.", "All rights reserved.", "BUY NOW FOR LESS MONEY TODAY!", "a list of words",
           "oh*** my*** what*** is this.", "Licensed under the MIT License."]
    more = "Nobody spoke against it, although two members left early to catch the last train home!"
    docs = spark.createDataFrame([(1, "\n".join([prose, *bad[:2], more])), (2, "\n".join([prose, *bad * 3])),
                                  (3, f"{prose}\n\n“{more}”"), (4, None)], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in quality_rules.clean(docs).collect()}
    assert kept == {1: f"{prose}\n{more}", 3: f"{prose}\n“{more}”"}
    lines = spark.createDataFrame([(x,) for x in [prose, "", *bad]], "line string")
    assert [r[0] for r in lines.select(quality_rules.line_passes(lines.line)).collect()] == [True, True] + [False] * len(bad)


def test_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0
