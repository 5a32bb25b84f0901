"""Small invented documents for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
SYLLABLES = {"en": ["the", "ing", "wh", "ou", "th"], "de": ["sch", "ung", "ein", "ü", "keit"],
             "fr": ["eau", "é", "oi", "que", "ç"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """``n`` texts in three languages, then nulls, blanks, symbols, a repeated row and a very long text.

    The column ``component_id`` has the name of a result column on purpose.
    """
    rng = random.Random(seed)
    rows = [(i, sentence(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(12, 80)), lang, f"s{i % 4}", None, "x")
            for i in range(n)]
    return [*rows, (n, None, None, None, None, None), (n + 1, "", "en", "s0", 0, ""), (n + 2, " \n\t ", None, "s1", 3, ""),
            (n + 3, "12 ## %%", "de", None, 8, ""), rows[min(5, n - 1)], (None, rows[min(6, n - 1)][1], "en", "s0", None, None),
            (n + 4, sentence(rng, "en", 60_000), "en", "s2", None, "")]
