"""Fingerprints and their components against brute force."""

import random

import numpy as np
import pytest
import xxhash
from panelkit.llm import simhash


def _print(found, n):
    hashes = [xxhash.xxh64_intdigest(" ".join(found[k : k + n]), 42) for k in range(max(1, len(found) - n + 1))] if found else []
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def _components(prints, errors):
    """Smallest id reachable for each id of ``prints`` (rows may share an id)."""
    lowest = {row: i for row, (i, _) in enumerate(prints)}
    while True:
        new = {a: min(lowest[b] for b, (_, q) in enumerate(prints) if (p ^ q).bit_count() <= errors) for a, (_, p) in enumerate(prints)}
        if new == lowest:
            return lowest
        lowest = new


def _texts():
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    texts = [" ".join(word() for _ in range(draw.randint(3, 400))) for _ in range(40)]
    texts += texts[:5] + [t.upper().replace("É", "é") + "\tEnd" for t in texts[:30]]
    return [*texts, None, "", " \n", "one", "ONE", "two words", "Éa b", "éa b", "ab " * 70_000, "ab " * 70_000 + "x"]


@pytest.mark.parametrize("largest", [simhash.LARGEST_UNIT, 3])
def test_components_match_brute_force(spark, documents, words, largest):
    rows = [*enumerate(_texts(), 7), (8, "one"), (3, _texts()[20])]
    prints = [(i, _print(words(text), 4)) for i, text in rows]
    want = [(i, f"{p:016x}", low) for (i, p), low in zip(prints, _components(prints, 4).values(), strict=True)]
    got = simhash.near_duplicates(documents(rows), 4, 4, largest=largest).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert len({low for *_, low in want}) < len(want) - 10


def test_missing_ids_and_rows(spark, documents):
    got = simhash.near_duplicates(documents([(None, "one"), (None, "one"), (None, "a b"), (4, "a b")])).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in got), key=str) == [(4, 4), (None, 4), (None, None), (None, None)]
    assert simhash.near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("at_once", [16, 1 << 20])
def test_tries_find_every_link(at_once):
    draw = np.random.default_rng(4)
    crowd, loose = draw.integers(0, 1 << 63, 2, dtype=np.uint64)
    codes = [loose]
    for _ in range(400):  # a crowd within a few bits, and a chain that leads away
        bits = np.uint64(1) << draw.integers(0, 64, 3, dtype=np.uint64)
        codes += [crowd ^ bits[0] ^ bits[1], codes[-1] ^ bits[0] ^ bits[1] ^ bits[2]]
    codes = np.unique(np.array(codes, np.uint64))
    label = np.arange(len(codes))
    for turn in (64 * k // 5 for k in range(5)):
        turned = codes << np.uint64(turn) | codes >> np.uint64((64 - turn) % 64) if turn else codes
        order = np.argsort(turned)
        found = simhash.connected(np.zeros(len(codes), int), turned[order], 4, at_once)
        label = simhash._merged(label, order, order[found])
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    want = np.arange(len(codes))
    while (lower := np.where(near, want[None, :], len(codes)).min(axis=1)).tolist() != want.tolist():
        want = lower
    assert label.tolist() == want.tolist()
