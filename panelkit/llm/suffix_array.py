"""Suffix arrays by induced sorting, with numpy.

The steps are those of the linear-time method: every suffix is classed as
smaller or larger than the next one; the leftmost smaller ones (LMS) are sorted
first, and one sweep over the buckets from each side induces the order of all
others.  A sweep handles what a bucket holds at once rather than suffix by
suffix.  The LMS substrings, named in the order of a first induction, are put
into suffix order by doubling: a recursion would meet as many buckets as names.
"""

from __future__ import annotations

import numpy as np


def _sweep(text: np.ndarray, moves: np.ndarray, seeds: list[np.ndarray], rising: bool) -> list[np.ndarray]:
    """Induce one class of suffixes from ``seeds`` (sorted suffixes per symbol), one symbol after the other.

    ``moves`` marks the suffixes of the class.  Rising sweeps put a symbol's
    induced suffixes before its seeds, falling ones read everything backwards.
    """
    size = len(seeds)
    found: list[list[np.ndarray]] = [[] for _ in range(size)]
    if not rising:
        found[0].append(np.array([len(text) - 1], np.int32))  # the end itself has nothing to induce it

    def spread(wave: np.ndarray) -> None:
        before = wave[wave > 0] - 1
        before = before[moves[before]]
        if not len(before):
            return
        symbols = text[before]
        order = np.argsort(symbols, kind="stable")
        before, symbols = before[order], symbols[order]
        edges = np.flatnonzero(np.diff(symbols, prepend=-1))
        for a, b in zip(edges, np.append(edges[1:], len(before)), strict=True):
            found[symbols[a]].append(before[a:b])

    for symbol in range(size) if rising else range(size - 1, -1, -1):
        read = 0
        while read < len(found[symbol]):  # a wave may add to its own symbol
            wave, read = np.concatenate(found[symbol][read:]), len(found[symbol])
            spread(wave)
        spread(seeds[symbol] if rising else seeds[symbol][::-1])
    empty = np.empty(0, np.int32)
    joined = [np.concatenate(parts) if parts else empty for parts in found]
    return joined if rising else [part[::-1] for part in joined]


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray, size: int) -> np.ndarray:
    """Order of all suffixes, given the LMS suffixes in theirs."""
    symbols = text[lms]
    order = np.argsort(symbols, kind="stable")
    seeds = np.split(lms[order], np.searchsorted(symbols[order], np.arange(1, size)))
    larger_ones = _sweep(text, ~smaller, seeds, rising=True)
    smaller_ones = _sweep(text, smaller, larger_ones, rising=False)
    return np.concatenate([part for pair in zip(larger_ones, smaller_ones, strict=True) for part in pair])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order.  ``text`` holds small integers above 0, and 0 only at its end."""
    n, size = len(text), int(text.max()) + 1
    text = text.astype(np.int16)
    step = np.diff(text, append=np.int16(-1))
    following = np.where(step != 0, np.arange(n, dtype=np.int32), np.int32(n))
    following = np.minimum.accumulate(following[::-1])[::-1]  # where the next different symbol is compared
    smaller = step[following] > 0
    smaller[-1] = True
    is_lms = smaller.copy()
    is_lms[0] = False
    is_lms[1:] &= ~smaller[:-1]
    lms = np.flatnonzero(is_lms).astype(np.int32)
    if len(lms) > 1:
        first = _induce(text, smaller, lms, size)
        sorted_lms = first[is_lms[first]]
        lms = _order(text, lms, sorted_lms)
    return _induce(text, smaller, lms, size)


def _order(text: np.ndarray, lms: np.ndarray, by_substring: np.ndarray) -> np.ndarray:
    """LMS suffixes in order, from their order by substring alone."""
    ends = np.append(lms[1:] + 1, len(text))
    place = np.searchsorted(lms, by_substring)
    lengths = (ends - lms)[place]
    same = np.zeros(len(lms), bool)
    same[1:] = lengths[1:] == lengths[:-1]
    check, offset = np.flatnonzero(same), 0
    while len(check):  # compare neighbours symbol by symbol, as long as they agree
        check = check[lengths[check] > offset]
        differ = text[by_substring[check] + offset] != text[by_substring[check - 1] + offset]
        same[check[differ]] = False
        check, offset = check[~differ], offset + 1
    rank = np.empty(len(lms), np.int64)
    rank[place] = np.cumsum(~same) - 1
    reach = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(len(lms), np.int64)
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all():
            return lms[order]
        reach *= 2
        if reach >= len(rank):
            return lms[np.argsort(rank, kind="stable")]


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every suffix, in text order, how many symbols it shares with the one sorted before it.

    Going one symbol on shortens a shared prefix by one, unless the two
    suffixes are preceded by different symbols; only those are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    start = np.flatnonzero((before <= 0) | (np.roll(text, 1) != text[before - 1])).astype(np.int32)
    start = start[before[start] >= 0]
    shared = np.zeros(len(start), np.int32)
    going = np.arange(len(start))
    while len(going):
        a, b = start[going] + shared[going], before[start[going]] + shared[going]
        inside = np.maximum(a, b) < n
        going, a, b = going[inside], a[inside], b[inside]
        going = going[text[a] == text[b]]
        shared[going] += 1
    reach = np.zeros(n, np.int32)
    reach[start] = start + shared
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n, dtype=np.int32), 0)
