"""Distances between sources against a plain count of every term for every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from keyflow.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, term string, n long"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 10]
        sources = [s for x, s in counts if x == lang]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for source in sources:
            own = shares(counts[lang, source])
            pairs = [(o, sum(apart(own[t], shares(counts[lang, o])[t]) for t in kept)) for o in sources if o != source]
            terms = [(t, apart(own[t], whole[t])) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                result += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])]
    return sorted(result)


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_equals_plain_counts(spark):
    draw = random.Random(5)
    words = ["Ähre", "wort", "WORT", "łza", "x", "y1z", "don't", "中文", *(f"w{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for i in range(40))]
    rows = []
    for i in range(400):
        text = " ".join(draw.choices(words, k=draw.randrange(40)))
        rows.append((i, text, draw.choice(["de", "en", None]), draw.choice(["a", "b", "c ", "", None]), "clash", 1))
    # Groups without any term, a text of another language, a very long text and repeated rows.
    rows += [(900, None, "de", "silent", "", 0), (901, "123 !?", "fr", "only", None, None), (902, "Wort x " * 60_000, "de", "long", "", 0)]
    rows += rows[:30]
    got = sorted(tuple(r) for r in divergence.audit(_docs(spark, rows)).collect())
    assert got == expected(rows)


def test_empty_table_and_language_without_kept_terms(spark):
    assert divergence.audit(_docs(spark, [])).count() == 0
    rows = [(1, "one two", "en", "a", "", 0), (2, "three", "en", "b", "", 0)]
    assert sorted(tuple(r) for r in divergence.audit(_docs(spark, rows)).collect()) == [
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_runs_give_the_distance_of_whole_columns():
    import numpy as np

    draw = np.random.default_rng(3)
    lengths = draw.integers(1, 9, 50)
    ends, columns = np.cumsum(lengths), draw.integers(1, 4, (2, 50)) * 1000
    runs = [divergence._runs(np.arange(50), c, ends, 1) for c in columns]
    p, q = (np.repeat(c, lengths) for c in columns)
    assert divergence.distance(*runs) == int(((p - q) ** 2 // (p + q)).sum())
