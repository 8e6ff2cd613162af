"""Divergences of sources against exact counting in one process."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from panelkit.llm import source_divergence


def _expected(rows, least, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = Counter(term for *_, found in own for term in set(found))
        kept = [t for t, n in seen.items() if n >= least]
        counts = {s: Counter(t for _, source, found in own if source == s for t in found) for s in {d[1] for d in own}}
        everything = sum(counts.values(), Counter())
        p = lambda c, t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for source, c in counts.items():
            pairs = [(sum(apart(p(c, t), p(d, t)) for t in kept), other) for other, d in counts.items() if other != source]
            terms = [(apart(p(c, t), p(everything, t)), t) for t in kept if c[t] and p(c, t) > p(everything, t)]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[: top if part == "term" else None]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.fixture
def table(spark):
    schema = "doc_id long, text string, lang string, source string, n long, term string, value string"
    return lambda rows: spark.createDataFrame([(None, *row, 1, "clash", "clash") for row in rows], schema).repartition(5)


@pytest.mark.parametrize("entries", [source_divergence.STRIPE_ENTRIES, 7])
def test_divergences_match_exact_counting(table, entries, monkeypatch):
    monkeypatch.setattr(source_divergence, "_CELLS_AT_ONCE", 40)
    draw = random.Random(8)
    vocabulary = ["the", "The", "café", "ﬀ", "𝒳y", "zeta", *(f"{a}{b}" for a in "abcdefgh" for b in "xyz")]
    text = lambda: " ".join(draw.choices(vocabulary, k=draw.randint(0, 30))) + draw.choice(["", "1st 2-3", "[end]"])
    rows = [(text(), draw.choice(["en", "de", None, ""]), draw.choice(["a", "a", "a", "b", "c", None, "é"])) for _ in range(200)]
    rows += rows[:20] + [(None, "fr", "a"), ("", "fr", "b"), ("rare", "fr", None), (None, "it", None), ("the " * 30_000, "en", "c")]
    got = source_divergence.divergences(table(rows), least_documents=5, top=4, entries=entries)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _expected(rows, 5, 4)


def test_empty_table(table):
    assert source_divergence.divergences(table([])).collect() == []


def test_shares_of_a_huge_collection_are_exact():
    counts = np.array([[0, 10**13, 4 * 10**14]])
    totals = np.array([7 * 10**14, 10**13 + 5, 4 * 10**14])
    want = [1 + 10**9 * (c + 2) // (t + 2 * 1000) for c, t in zip(counts[0].tolist(), totals.tolist(), strict=True)]
    assert source_divergence.shares(counts, totals, 1000)[0].tolist() == want
