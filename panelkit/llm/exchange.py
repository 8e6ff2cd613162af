"""Counting hashes over a whole collection without moving texts.

Texts are dealt into blocks.  Each block sends its distinct hashes with its own
counts, packed into one row per range of hashes; one task per range adds them
up and answers every block with the totals, in the order in which it sent its
hashes.  A block that sorts its hashes again can line the answer up with them.
A row per hash would cost many times the space and time.

Sorted hashes travel as their differences, byte by byte of all numbers in turn, so
that the leading zeros of small differences compress to nothing.  Counts are mostly 1
and compress well, too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
SENT = "block int, n int, bucket int, hashes binary, counts binary"
ANSWER = "block int, n int, bucket int, sent long, totals binary, shared binary, known long, total long"


_CODEC = pa.Codec("zstd", compression_level=1)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of any whole type, compressed byte by byte."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return np.int64(len(planes)).tobytes() + _CODEC.compress(planes, asbytes=True)


def unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    """The numbers of ``packed``."""
    size = int(np.frombuffer(data.as_buffer(), np.int64, 1)[0])
    planes = _CODEC.decompress(data.as_buffer().slice(8), decompressed_size=size)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size // width).T).view(kind).ravel()


def in_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Deal rows (doc_id, text) into blocks of about equal size; equal rows share a block."""
    size = texts.agg(F.sum(F.octet_length("text") + 8).alias("n")).first()["n"] or 0
    blocks = -(-size // block_bytes) or 1
    block: Column = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return texts.withColumn("block", block), blocks


def sent(block: int, n: int, hashes: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """Rows for the block's sorted distinct hashes of kind ``n`` and their counts; buckets are equal ranges of hashes."""
    starts = (np.arange(buckets, dtype=np.float64) * (2.0**64 / buckets)).astype(np.uint64)
    edges = np.append(np.searchsorted(hashes, starts), len(hashes))
    parts = list(zip(edges[:-1], edges[1:], strict=True))
    return pa.table(
        {
            "block": pa.array([block] * buckets, pa.int32()), "n": pa.array([n] * buckets, pa.int32()), "bucket": pa.array(range(buckets), pa.int32()),
            "hashes": pa.array([packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
            "counts": pa.array([packed(counts[a:b].astype(np.uint32)) for a, b in parts], pa.binary()),
        }
    )


def _add_up(table: pa.Table) -> pa.Table:
    hashes = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in table.column("hashes")]
    counts = np.concatenate([unpacked(x, np.uint32) for x in table.column("counts")])
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.uint64)
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    parts, shared = np.split(total[at], ends), np.split((np.bincount(at, minlength=len(distinct)) > 1)[at], ends)
    return pa.table(
        {
            "block": table.column("block"), "n": table.column("n"), "bucket": table.column("bucket"),
            "sent": pa.array([len(h) for h in hashes], pa.int64()), "totals": pa.array([packed(p) for p in parts], pa.binary()),
            "shared": pa.array([np.packbits(p).tobytes() for p in shared], pa.binary()),
            "known": pa.array([int((total > 0).sum())] * len(parts), pa.int64()),
            "total": pa.array([int(total.sum())] * len(parts), pa.int64()),
        }
    )


def added_up(rows: DataFrame) -> DataFrame:
    """The answers to all blocks: totals, and per range the number of hashes above 0 and their sum."""
    return rows.groupBy("n", "bucket").applyInArrow(_add_up, ANSWER)


def received(answers: pa.Table, n: int) -> tuple[np.ndarray, int, int]:
    """Totals for kind n in the order of the block's sorted hashes; distinct hashes and sum over the collection."""
    rows = answers.filter(pc.equal(answers.column("n"), n)).sort_by("bucket")
    totals = np.concatenate([unpacked(data, np.uint64) for data in rows.column("totals")]).astype(np.float64)
    return totals, sum(rows.column("known").to_pylist()), sum(rows.column("total").to_pylist())


def shared(answers: pa.Table, n: int) -> np.ndarray:
    """Which hashes of kind n another block holds too, in the order of the block's sorted hashes."""
    rows = answers.filter(pc.equal(answers.column("n"), n)).sort_by("bucket")
    bits = zip(rows.column("sent").to_pylist(), rows.column("shared"), strict=True)
    return np.concatenate([np.unpackbits(np.frombuffer(data.as_buffer(), np.uint8), count=count) for count, data in bits]).astype(bool)
