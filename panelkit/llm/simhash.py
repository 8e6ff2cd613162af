"""Near-duplicates by SimHash, joined with themselves through binary tries.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles.  Fingerprints link when few of their bits differ.

The pairs are found by walking a binary trie of the distinct fingerprints: two
nodes of the same depth are visited together, the bits in which their paths
differ add up, and the pair is left as soon as there are too many.  With at most
``errors`` differing bits and one more block of bits than that, the bits can be
read from the start of some block so that the first j blocks hold at most
``errors * j / blocks`` of the differences (the blocks form a ring).  So there is
one trie for each starting block, and each allows few differences near its root:
none at all in the first block, which spreads every trie over many tasks.

Components are wanted, not pairs: nodes whose fingerprints are all connected
already are not visited together again, so a dense crowd of near-copies costs
little more than its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.sizes import kept, small_side

WORDS, ERRORS = 5, 3
QUERY_WORDS, QUERY_ERRORS = 4, 4
BITS = 64
LARGEST_UNIT = 1 << 18
CODES_A_TASK = 1 << 15
PAIRS_AT_ONCE = 1 << 20
_SEED = 42
_STEP = 6
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """SimHash of a text's shingles of ``words`` words, repeats included; 0 without words.

    Words are runs without ASCII white space, with A to Z in lower case.  A text of
    fewer words is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = max(1, len(found) - words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, shingles, _SHINGLES_AT_ONCE):
        stop = min(start + _SHINGLES_AT_ONCE, shingles)
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[k : k + words]), _SEED) for k in range(start, stop)]
        packed = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(packed, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


def _block_ends(errors: int) -> list[int]:
    """Least number of bits in 1, 2, ... neighbouring blocks."""
    return [BITS * j // (errors + 1) for j in range(1, errors + 2)]


def _allowed(depth: int, errors: int) -> int:
    """Most differences that a pair may have in the first ``depth`` bits of the trie that finds it."""
    return int(np.searchsorted(_block_ends(errors), depth))


def _node(depth: int) -> Column:
    return F.shiftrightunsigned("code", BITS - depth)


def _in_units(codes: DataFrame, errors: int, largest: int) -> DataFrame:
    """Deal codes (trie, code) into units that together hold every pair worth visiting: unit, trie, code.

    A unit is a node at the end of the first block.  Where it has more than ``largest``
    codes (two at least), the pairs of its descendants within the allowed differences become units
    instead, and so on downwards.
    """
    depth = _block_ends(errors)[0]
    nodes = codes.groupBy("trie", _node(depth).alias("node")).agg(F.count(F.lit(1)).alias("n"))
    large = kept(nodes.where(F.col("n") > largest).select("trie", F.col("node").alias("a"), F.col("node").alias("b")))
    placed = codes.withColumn("node", _node(depth))
    units = []
    whole = placed
    if large.take(1):
        whole = placed.join(small_side(large.select("trie", F.col("a").alias("node"))), ["trie", "node"], "left_anti")
    units.append(whole.select(F.xxhash64("trie", "node").alias("unit"), "trie", "code"))
    while large.take(1):
        parents = small_side(kept(large.select("trie", F.explode(F.array("a", "b")).alias("parent")).distinct()))
        above, depth = depth, min(depth + _STEP, BITS)
        placed = codes.withColumns({"parent": _node(above), "node": _node(depth)}).join(parents, ["trie", "parent"], "left_semi")
        nodes = kept(placed.groupBy("trie", "parent", "node").agg(F.count(F.lit(1)).alias("n")))
        first = nodes.select("trie", F.col("parent").alias("a"), F.col("node").alias("left"), F.col("n").alias("n_left"))
        second = nodes.select("trie", F.col("parent").alias("b"), F.col("node").alias("right"), F.col("n").alias("n_right"))
        pairs = large.join(first, ["trie", "a"]).join(second, ["trie", "b"]).where("left <= right")
        pairs = pairs.where(F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= _allowed(depth, errors))
        both = F.col("n_left") + F.when(F.col("left") < F.col("right"), F.col("n_right")).otherwise(0)
        pairs = kept(pairs.select("trie", F.col("left").alias("a"), F.col("right").alias("b"), both.alias("n")))
        large = pairs.where(F.col("n") > largest).select("trie", "a", "b")
        ready = pairs.where(F.col("n") <= largest).withColumn("unit", F.xxhash64("trie", F.lit(depth), "a", "b"))
        members = ready.select("trie", "unit", F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
        units.append(placed.join(small_side(kept(members)), ["trie", "node"]).select("unit", "trie", "code"))
    return reduce(DataFrame.union, units)


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (the smallest index of each component) after linking a with b."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        label = label.copy()
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def connected(unit: np.ndarray, code: np.ndarray, errors: int, at_once: int = PAIRS_AT_ONCE) -> np.ndarray:
    """Component of every code, given by the smallest index in it; rows are sorted by unit and code.

    Codes of a unit link when at most ``errors`` bits differ.  A node is a range of
    rows with the same first bits; pairs of nodes are visited in waves of ``at_once``.
    """
    label = np.arange(len(code))
    zeros: dict[int, np.ndarray] = {}

    def halves(depth: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the next bit turns from 0 to 1 in each range."""
        if depth not in zeros:
            zeros[depth] = np.insert(np.cumsum((code >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0, dtype=np.int32), 0, 0)
        return start + zeros[depth][end] - zeros[depth][start]

    if not len(code):
        return label
    depth = _block_ends(errors)[0]
    node = code >> np.uint64(BITS - depth)
    start = np.flatnonzero(np.append(True, (unit[1:] != unit[:-1]) | (node[1:] != node[:-1])))
    end = np.append(start[1:], len(code))
    waves = [(depth, np.stack([start, end, start, end, np.zeros(len(start), np.int64)]))]
    while waves:
        depth, pairs = waves.pop()
        changes = np.insert(np.cumsum(label[1:] != label[:-1]), 0, 0)
        s, e, t, f, _ = pairs
        joined = (changes[e - 1] == changes[s]) & (changes[f - 1] == changes[t]) & (label[s] == label[t])
        pairs = pairs[:, ~joined]
        if pairs.shape[1] > at_once:  # nearest pairs first: what they connect need not be visited again
            pairs = pairs[:, np.argsort(-pairs[4], kind="stable")]
            waves += [(depth, part) for part in np.array_split(pairs, -(-pairs.shape[1] // at_once), axis=1)]
            depth, pairs = waves.pop()
        s, e, t, f, differ = pairs
        leaves = (e - s == 1) & (f - t == 1)
        near = leaves & (np.bitwise_count(code[s] ^ code[t]) <= errors)
        if near.any():
            label = _merged(label, s[near], t[near])
        s, e, t, f, differ = pairs[:, ~leaves]
        if not len(s):
            continue
        m, k = halves(depth, s, e), halves(depth, t, f)
        children = [
            np.stack([s, m, t, k, differ]),
            np.stack([m, e, k, f, differ]),
            np.stack([s, m, k, f, differ + 1]),
            np.stack([m, e, t, k, differ + 1])[:, s != t],
        ]
        s, e, t, f, differ = children = np.concatenate(children, axis=1)
        waves.append((depth + 1, children[:, (s < e) & (t < f) & (differ <= _allowed(depth + 1, errors))]))
    return label


def _links(errors: int) -> Callable[[pa.Table], pa.Table]:
    """For the units of a task, links between fingerprints that connect what is connected."""

    def run(table: pa.Table) -> pa.Table:
        unit, trie = table.column("unit").to_numpy(), table.column("trie").to_numpy()
        code = table.column("code").to_numpy().view(np.uint64)
        order = np.lexsort((code, trie, unit))
        unit, trie, code = unit[order], trie[order], code[order]
        of = np.cumsum((np.diff(unit, prepend=unit[:1]) != 0) | (np.diff(trie, prepend=trie[:1]) != 0))
        label = connected(of, code, errors)
        linked = np.flatnonzero(label != np.arange(len(label)))
        turned = np.array([BITS * j // (errors + 1) for j in range(errors + 1)], np.uint64)[trie]
        prints = (code >> turned) | (code << ((np.uint64(BITS) - turned) % np.uint64(BITS)))
        return pa.table({"a": prints[linked].view(np.int64), "b": prints[label[linked]].view(np.int64)})

    return run


def linked_fingerprints(prints: DataFrame, errors: int = ERRORS, largest: int = LARGEST_UNIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (``print``) with at most ``errors`` differing bits."""
    turns = [BITS * j // (errors + 1) for j in range(errors + 1)]
    code = lambda turn: F.shiftleft("print", turn).bitwiseOR(F.shiftrightunsigned("print", BITS - turn)) if turn else F.col("print")
    tries = F.array(*[F.struct(F.lit(k).alias("trie"), code(turn).alias("code")) for k, turn in enumerate(turns)])
    codes = kept(prints.select("print").distinct()).select(F.inline(tries))
    tasks = codes.count() // CODES_A_TASK + 1
    units = _in_units(codes, errors, largest)
    return units.groupBy(F.pmod("unit", F.lit(tasks)).alias("task")).applyInArrow(_links(errors), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, errors: int = ERRORS, largest: int = LARGEST_UNIT) -> DataFrame:
    """Per row ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own included.
    Texts without words, null ones included, have fingerprint zero and link like any
    other.  Repeated rows are copies of each other; a null id is never the smallest,
    so a component of null ids alone has a null ``component_id``.  An empty table
    gives no rows.
    """
    prints = kept(with_fingerprints(docs, words))
    groups = kept(prints.groupBy("print").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    found = components(linked_fingerprints(groups, errors, largest)).withColumnRenamed("node", "print")
    labelled = groups.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = labelled.groupBy("component").agg(F.min("_first").alias("component_id"), F.sum("_n").alias("_rows")).where("_rows > 1")
    shared = kept(labelled.join(small_side(kept(smallest)), "component").select("print", "component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(small_side(shared), "print", "left").select(
        "doc_id", digits.alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints over runs of four words, and the components of documents within four bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), QUERY_WORDS, QUERY_ERRORS)
