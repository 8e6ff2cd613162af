"""Splitting and hashing texts with numpy, many texts at a time.

Tasks that read every byte of a collection cannot afford a Python object per
word.  A ``TextBlock`` holds some megabytes of UTF-8 text as one byte array;
words, word n-grams and byte n-grams come out as arrays of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class TextBlock:
    """The bytes of some texts laid end to end; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
        self.data = raw[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        if lower:
            self.data = _LOWER[self.data]

    def prefix_sums(self) -> np.ndarray:
        """Sums from which the hash of any byte range follows (see ``range_hash``)."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers(_BASE, len(self.data)), out=sums[1:])
        return sums

    def words(self, separators: bytes) -> Words:
        """Maximal runs of bytes outside ``separators``; no word spans two texts."""
        separator = np.zeros(256, dtype=bool)
        separator[list(separators)] = True
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        np.logical_not(separator[self.data], out=inside[1:-1])
        starts = inside[1:-1] & ~inside[:-2]
        cuts = self.bounds[1:-1]
        cuts = cuts[cuts < len(self.data)]
        starts[cuts] = inside[1:-1][cuts]
        ends = inside[1:-1] & ~inside[2:]
        before = cuts[cuts > 0] - 1
        ends[before] = inside[1:-1][before]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = self.prefix_sums()
        hashes = range_hash(sums, start, end)
        counts = np.diff(np.searchsorted(start, self.bounds))
        return Words(start, end, hashes, counts)


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range, the same wherever the bytes stand."""
    inverse = _powers(_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def gram_hashes(sums: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes from every place."""
    return mix((sums[n:] - sums[:-n]) * _powers(_INVERSE, len(sums) - n))


class Words:
    """Words of a block: byte ranges, hashes, and how many each text has."""

    def __init__(self, start: np.ndarray, end: np.ndarray, hashes: np.ndarray, counts: np.ndarray):
        self.start, self.end, self.hashes, self.counts = start, end, hashes, counts
        self.first = np.concatenate([[0], np.cumsum(counts)])

    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``n`` words inside one text."""
        last = len(self.hashes) - n + 1
        if last <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        rest = np.repeat(self.first[1:], self.counts)[:last] - np.arange(last)
        at = np.flatnonzero(rest >= n)
        return ngram_hash(self.hashes, at, n), at


def ngram_hash(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place in ``at``."""
    out = np.full(len(at), n, dtype=np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[at + k]
    return mix(out)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` bytes of ``column``; longer texts stand alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
