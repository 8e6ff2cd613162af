"""Removing repeated byte strings from a collection with suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier in
the collection is removed; the first occurrence stays.

A suffix array of everything would not fit anywhere, and most text has no
repeats, so strings are first brought together by content.  Each string of
``LENGTH`` bytes is anchored at the piece of ``PIECE`` bytes in it with the least
hash.  Equal strings have equal anchors, and neighbouring strings mostly share
one, so a text falls into runs of strings with one anchor.

* Runs whose anchor occurs once in the collection are new.
* Of equal runs all but the first are repeats.
* Different runs with one anchor may still share some strings.  These runs, a
  small part of the collection, go to shards by anchor, where a suffix array
  and its common prefixes find every shared string.
* An anchor with more than ``MANY_RUNS`` runs, such as a passage in a third of
  all texts, would overfill its shard.  Its runs are taken apart into their
  strings, which meet by their own hashes and so spread over all shards.

Texts are shuffled once, into blocks; everything else that travels is small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import exchange
from panelkit.llm.suffix_array import permuted_common_prefixes, suffix_array
from panelkit.llm.wordhash import TextBlock, blocks, gram_hashes, mix, range_hash

LENGTH = 100
PIECE = 50
BLOCK_BYTES = 6 << 20
MANY_RUNS = 4096
_RUN = np.dtype([("gram", "<u8"), ("run", "<u8"), ("doc", "<i8"), ("row", "<i4"), ("start", "<i4"), ("n", "<i4")])
_SPAN = np.dtype([("row", "<i4"), ("start", "<i4"), ("n", "<i4")])
_LAST = np.iinfo(np.int64).max
_PLACES = np.uint64((1 << 24) - 1)


def _ordered(texts: pa.Table) -> pa.Table:
    """Rows of a block in an order that does not depend on how they arrived."""
    return texts.sort_by([("doc_id", "ascending"), ("key", "ascending")]).combine_chunks()


def _runs(texts: pa.Table, length: int, piece: int) -> np.ndarray:
    """Runs of strings with one anchor, for all (ordered) texts of a block."""
    column = texts.column("text").combine_chunks()
    docs = texts.column("doc_id").fill_null(_LAST).to_numpy()
    found, done = [np.empty(0, _RUN)], 0
    for part in blocks(iter([pa.RecordBatch.from_arrays([column], names=["text"])])):
        for runs in _part_runs(TextBlock(part.column("text")), length, piece):
            runs["row"] += done
            runs["doc"] = docs[runs["row"]]
            found.append(runs)
        done += part.num_rows
    return np.concatenate(found)


def _part_runs(block: TextBlock, length: int, piece: int) -> Iterator[np.ndarray]:
    if len(block.data) < length:
        return
    sums = block.prefix_sums()
    hashes = gram_hashes(sums, piece)
    wide = len(hashes) > int(_PLACES)  # a single text beyond 16 MB: keep places apart from hashes
    width = length - piece + 1
    if wide:
        anchor = np.lib.stride_tricks.sliding_window_view(hashes & ~_PLACES, width)  # the same bits choose in all texts
        anchor = np.concatenate([a.argmin(axis=1) for a in np.array_split(anchor, len(anchor) // 100_000 + 1)]) + np.arange(len(anchor))
    else:
        least, size = (hashes & ~_PLACES) | np.arange(len(hashes), dtype=np.uint64), 1
        count = len(hashes) - width + 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        anchor = (np.minimum(least[:count], least[width - size : width - size + count]) & _PLACES).astype(np.int64)
    row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))[: len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + length <= block.bounds[row + 1])
    if not len(start):
        return
    anchor, row = anchor[start], row[start]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    n = np.diff(np.append(first, len(start)))
    runs = np.empty(len(first), _RUN)
    begin = start[first]
    runs["gram"] = mix(~hashes[anchor[first]])  # least hashes lie close together; spread them over the buckets
    runs["run"] = range_hash(sums, begin, begin + n + length - 1) + (anchor[first] - begin).astype(np.uint64)
    runs["row"], runs["start"], runs["n"] = row[first], begin - block.bounds[row[first]], n
    yield runs


def _spans(runs: np.ndarray) -> np.ndarray:
    out = np.empty(len(runs), _SPAN)
    for name in _SPAN.names:
        out[name] = runs[name]
    return out


def _count_anchors(length: int, piece: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(texts: pa.Table) -> pa.Table:
        grams = _runs(_ordered(texts), length, piece)["gram"]
        return exchange.sent(texts.column("block")[0].as_py(), 1, *np.unique(grams, return_counts=True), buckets)

    return run


def _table(block: list[int], bucket: list[int], **packed: list[bytes]) -> pa.Table:
    return pa.table(
        {"block": pa.array(block, pa.int32()), "bucket": pa.array(bucket, pa.int32())}
        | {name: pa.array(values, pa.binary()) for name, values in packed.items()}
    )


def _strings(texts: pa.Table, runs: np.ndarray, length: int) -> np.ndarray:
    """Every string of the runs as a run of its own, with its hash for an anchor.

    The old anchor stands for its content: strings that share a hash by chance differ
    there, and the suffix array tells them apart.
    """
    block, n = TextBlock(texts.column("text").combine_chunks()), runs["n"].astype(np.int64)
    out = np.repeat(runs, n)
    out["start"] += (np.arange(len(out)) - np.repeat(np.cumsum(n) - n, n)).astype(np.int32)
    begin = block.bounds[out["row"]] + out["start"]
    out["run"] = out["gram"]
    out["gram"] = range_hash(block.prefix_sums(), begin, begin + length)
    out["n"] = 1
    return out


def _sorted_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs by anchor and content, and which of them repeat an earlier one."""
    runs = runs[np.lexsort((runs["start"], runs["row"], runs["run"], runs["gram"]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs["gram"][1:] == runs["gram"][:-1]) & (runs["run"][1:] == runs["run"][:-1])
    return runs, again


def _repeated_runs(length: int, piece: int, buckets: int, many_runs: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Runs whose anchor occurs again, those of frequent anchors as single strings.

    Of equal ones in the block only the first goes on; the others are repeats already.
    """

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _table([], [], runs=[], repeats=[])
        texts = _ordered(texts)
        runs = _runs(texts, length, piece)
        totals, _, _ = exchange.received(answers, 1)
        total = totals[np.unique(runs["gram"], return_inverse=True)[1]]
        many, again = _sorted_runs(runs[total > many_runs])
        runs = runs[(total > 1) & (total <= many_runs)]
        known = _spans(many[again]).tobytes()
        if len(many):
            runs = np.concatenate([runs, _strings(texts, many[~again], length)])
        runs, again = _sorted_runs(runs)
        bucket = (runs["gram"].astype(np.float64) / 2.0**64 * buckets).astype(np.int64).clip(0, buckets - 1)
        edges = np.searchsorted(bucket, np.arange(buckets + 1))
        parts = [(runs[a:b], again[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return _table(
            [texts.column("block")[0].as_py()] * buckets,
            list(range(buckets)),
            runs=[part[~later].tobytes() for part, later in parts],
            repeats=[known * (k == 0) + _spans(part[later]).tobytes() for k, (part, later) in enumerate(parts)],
        )

    return run


def _compare_runs(table: pa.Table) -> pa.Table:
    """Per block, spans that repeat an earlier run, and first runs whose anchor has other runs too."""
    parts = [np.frombuffer(x.as_buffer(), _RUN) for x in table.column("runs")]
    block = np.repeat(table.column("block").to_numpy(), [len(p) for p in parts])
    runs = np.concatenate(parts)
    order = np.lexsort((runs["start"], runs["row"], block, runs["doc"], runs["run"], runs["gram"]))
    runs, block = runs[order], block[order]
    new_gram = np.ones(len(runs), bool)
    new_gram[1:] = runs["gram"][1:] != runs["gram"][:-1]
    first = new_gram.copy()
    first[1:] |= runs["run"][1:] != runs["run"][:-1]
    gram = np.cumsum(new_gram) - 1
    contested = first & (np.bincount(gram, weights=first, minlength=1)[gram] > 1 if len(gram) else first)
    repeats, wanted = [], []
    for own, known in zip(table.column("block").to_numpy(), table.column("repeats"), strict=True):
        mine = block == own
        repeats.append(known.as_py() + _spans(runs[mine & ~first]).tobytes())
        wanted.append(runs[mine & contested].tobytes())
    return _table(table.column("block").to_pylist(), table.column("bucket").to_pylist(), repeats=repeats, wanted=wanted)


def _cut_out(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The bytes of the wanted runs."""

    def run(texts: pa.Table, asked: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _table([], [], runs=[], bytes=[])
        block = TextBlock(_ordered(texts).column("text").combine_chunks())
        runs, cut = [], []
        for packed in asked.column("wanted"):
            part = np.frombuffer(packed.as_buffer(), _RUN)
            begin = block.bounds[part["row"]] + part["start"]
            sizes = part["n"].astype(np.int64) + length - 1
            inside = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            runs.append(part.tobytes())
            cut.append(block.data[inside].tobytes())
        return _table(asked.column("block").to_pylist(), asked.column("bucket").to_pylist(), runs=runs, bytes=cut)

    return run


def _shared_strings(length: int) -> Callable[[pa.Table], pa.Table]:
    """Per block, spans of strings that an earlier run of the shard has too."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), _RUN) for x in table.column("runs")]
        block, runs = np.repeat(table.column("block").to_numpy(), [len(p) for p in parts]), np.concatenate(parts)
        if not len(runs):
            return _table([], [], repeats=[])
        sizes = runs["n"].astype(np.int64) + length - 1
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.ones(int((sizes + 1).sum()) + 1, np.int16)  # 1 ends a run, 0 the shard
        text[-1] = 0
        of = np.repeat(np.arange(len(runs), dtype=np.int32), sizes)
        offset = np.arange(len(of), dtype=np.int32) - np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
        text[starts[of] + offset] = np.frombuffer(b"".join(x.as_py() for x in table.column("bytes")), np.uint8).astype(np.int16) + 2
        rank = np.empty(len(runs), np.int64)
        rank[np.lexsort((runs["start"], runs["row"], block, runs["doc"]))] = np.arange(len(runs))
        whole = offset < runs["n"][of]
        place = np.full(len(text), -1, np.int64)
        place[(starts[of] + offset)[whole]] = (rank[of] << 32)[whole] + offset[whole]

        order = suffix_array(text)
        shared = permuted_common_prefixes(text, order)
        order = order[place[order] >= 0]
        group = np.flatnonzero(shared[order] < length)
        earliest = np.repeat(np.minimum.reduceat(place[order], group), np.diff(np.append(group, len(order))))
        repeated = np.sort(place[order[place[order] != earliest]])
        if not len(repeated):
            return _table([], [], repeats=[])
        begin = np.flatnonzero(np.diff(repeated, prepend=-2) != 1)
        run_of = np.argsort(rank)[repeated[begin] >> 32]
        spans = _spans(runs[run_of])
        spans["start"] += (repeated[begin] & 0xFFFFFFFF).astype(np.int32)
        spans["n"] = np.diff(np.append(begin, len(repeated)))
        owners = np.unique(block[run_of])
        return _table(owners.tolist(), [table.column("bucket")[0].as_py()] * len(owners), repeats=[spans[block[run_of] == own].tobytes() for own in owners])

    return run


def _remove(length: int, texts_too: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = _ordered(texts)
        block = TextBlock(texts.column("text").combine_chunks())
        spans = np.frombuffer(b"".join(x.as_py() for x in found.column("repeats")), _SPAN)
        begin = block.bounds[spans["row"]] + spans["start"]
        edges = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + spans["n"] + length - 1, -1)
        gone = np.cumsum(edges, dtype=np.int32)[:-1] > 0
        count = lambda marks: np.diff(np.insert(np.cumsum(marks, dtype=np.int32), 0, 0)[block.bounds])
        removed = count(gone)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = block.bounds[:-1][np.diff(block.bounds) > 0]
        opens[heads] = gone[heads]
        n_spans = count(opens)
        rest = block.data[~gone].tobytes()
        sizes = np.diff(block.bounds)
        ends = np.cumsum(sizes - removed)
        kept = [rest[end - size : end] for end, size in zip(ends, sizes - removed, strict=True)]
        out = pa.table(
            {
                "doc_id": texts.column("doc_id"), "n_bytes": pa.array(sizes.astype(np.int64)), "n_removed": pa.array(removed.astype(np.int64)),
                "n_spans": pa.array(n_spans.astype(np.int64)), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
            }
        )
        return out.append_column("kept", pa.array(kept, pa.binary())) if texts_too else out

    return run


def without_repeats(docs: DataFrame, length: int = LENGTH, piece: int = PIECE, texts_too: bool = True, block_bytes: int = BLOCK_BYTES, many_runs: int = MANY_RUNS) -> DataFrame:
    """Per document how many bytes in how many runs were removed, the SHA-256 of the rest and, with ``texts_too``, the rest (``kept``).

    Earlier means a smaller document id (null last) or an earlier place in the
    same text.  Texts shorter than ``length``, empty and null ones lose nothing.
    Of rows with the same id the first by text hash counts as earlier.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts, n = exchange.in_blocks(texts, block_bytes)
    texts = texts.withColumn("key", F.xxhash64("text"))
    by_block = texts.groupBy("block")
    answers = exchange.added_up(by_block.applyInArrow(_count_anchors(length, piece, n), exchange.SENT))
    place = "block int, bucket int"
    runs = by_block.cogroup(answers.groupBy("block")).applyInArrow(_repeated_runs(length, piece, n, many_runs), f"{place}, runs binary, repeats binary")
    compared = runs.groupBy("bucket").applyInArrow(_compare_runs, f"{place}, repeats binary, wanted binary")
    cut = by_block.cogroup(compared.groupBy("block")).applyInArrow(_cut_out(length), f"{place}, runs binary, bytes binary")
    shared = cut.groupBy("bucket").applyInArrow(_shared_strings(length), f"{place}, repeats binary")
    found = compared.select("block", "repeats").union(shared.select("block", "repeats"))
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * texts_too
    return by_block.cogroup(found.groupBy("block")).applyInArrow(_remove(length, texts_too), columns)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of an earlier place, and a digest of the rest."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet"), texts_too=False)
