"""Differences between sources against plain Python over the same texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np

from brandpulse.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _expected(rows):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(LOWER))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= 10]
        sources = [s for g, s in groups if g == lang]

        def prices(held):
            total = sum(held[t] for t in kept)
            return {t: 1 + 10**9 * (held[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def difference(p, q):
            return (p - q) ** 2 // (p + q)

        whole = prices(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: prices(counts[lang, s]) for s in sources}
        for s, p in by_source.items():
            parts = {
                "pair": [(sum(difference(p[t], q[t]) for t in kept), o) for o, q in by_source.items() if o != s],
                "term": [(difference(p[t], whole[t]), t) for t in kept if counts[lang, s][t] and p[t] > whole[t]],
            }
            for part, items in parts.items():
                ranked = sorted(items, key=lambda v: (-v[0], v[1].encode()))
                found |= {(lang, s, part, o, v, i + 1) for i, (v, o) in enumerate(ranked) if part == "pair" or i < 10}
    return found


def test_sources_match_plain_python(spark, monkeypatch):
    """Nulls, empty texts, repeated rows, umlauts, control characters, sources without terms, and several blocks of terms."""
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 100)
    pick = random.Random(4)
    words = [f"{a}{b}" for a in ("sun", "Tree", "über", "zoë", "RUN") for b in ("", "ab", "ÄB", "x", "yz", "q", "ij")]
    rows = []
    for i in range(400):
        some = words[i % 12 :: 1 + i % 3]
        text = pick.choice([" ", ", ", "\u0001", "7"]).join(pick.choices(some, k=pick.randint(1, 30)))
        rows.append((["en", "de", None][i % 3], f"s{i % 11}", text))
    rows += [("en", None, None), ("en", "blank", ""), ("fr", "a", "few words"), ("fr", "b", None), *rows[:5]]
    table = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as n")
    found = source_divergence.source_divergence(table).select("lang", "source", "part", "item", "value", "rank")
    assert {tuple(r) for r in found.collect()} == _expected(rows)
    assert source_divergence.source_divergence(table.limit(0)).isEmpty()


def test_empty_quadrants_are_priced_as_their_terms_would_be():
    """Many sources, each with terms of its own."""
    random_counts = np.random.default_rng(2)
    counts = np.zeros((40, 3000), np.int64)
    for i in range(40):
        counts[i, i * 70 : i * 70 + 90] = random_counts.integers(0, 50, 90)
    total = counts.sum(axis=1)
    prices = 1 + 10**9 * (counts + 2) // (total + 2 * 3000)[:, None]
    expected = [[int(((p - q) ** 2 // (p + q)).sum()) for q in prices] for p in prices]
    levels = source_divergence.quadtree(counts)
    assert not levels[-1].all() and len(levels[0]) == 1
    assert (source_divergence.pair_differences(counts, total, 3000) == np.array(expected)).all()


def test_prices_are_exact_for_large_counts():
    count, total = 7 * 10**12 + 3, 10**14 + 9
    price = source_divergence._prices(np.array([count]), np.array([total]), 1000)[0]
    assert price == 1 + 10**9 * (count + 2) // (total + 2000)
