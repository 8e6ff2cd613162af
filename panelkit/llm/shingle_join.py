"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

A document is the set of its distinct n-grams (shingles).  Two documents link
when their sets' Jaccard similarity reaches ``SIMILARITY``; linked documents form
components.

1. *Order.*  How many documents hold a shingle is counted over the collection
   for one half of all shingles.  A document whose share of shingles found nowhere
   else is too large cannot link and drops out.
2. *Candidates.*  Sets are cut into slices of about ``SLICE`` shingles by hash.  Two
   sets that link have a slice that is at least as similar as the whole.  Shingles
   are ordered from rare to frequent, the uncounted half last; two such slices
   share one of their first shingles (prefix filter).  Slices that share one are
   compared by short sketches, which rule out most pairs that don't link and none
   that do.  Sets connected through the other pairs form groups.  Without the
   sketches, chance meetings would chain unrelated sets into groups that outgrow
   the collection.  A sketch travels with every first shingle; as it covers only a
   slice, the bytes sent grow with a text's length and not with its square.
3. *Overlaps.*  The order of hashes is cut into fragments.  For each fragment the
   partial overlaps of a group's sets are counted on their own, and summing them
   per pair gives the exact similarity.  A large group is cut into chunks whose
   pairs are units of bounded size, and a unit reports only enough links to
   connect what it connects.

Equal sets are handled as one throughout, so copies never meet each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import exchange
from panelkit.llm.components import components
from panelkit.llm.sizes import kept, small_side
from panelkit.llm.wordhash import SPACES, TextBlock, blocks, mix, ngram_hash

QUERY_WORDS, QUERY_PERCENT = 4, 85
WORDS, PERCENT = 5, 80
FRAGMENTS = 4
SLICE = 128
CHUNK = 512
BLOCK_BYTES = 8 << 20
_UNITS_A_TASK = 2000
_LONG_LIST = 32
_POSTINGS = "shingle long, set_id long, n int, slices int, sketch binary"
_JUDGED = "doc_id long, n_shingles long, set_id long, prefix array<long>, shingles binary"


class _Sets:
    """Distinct shingles of each text of a block, texts in order of their row."""

    def __init__(self, texts: pa.Array, n: int):
        shingles, counts = [], []
        for part in blocks(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
            words = TextBlock(part.column("text"), lower=True).words(SPACES)
            grams, at = words.ngrams(n)
            of = words.text_of()[at]
            for few in range(1, n):  # a text of fewer words is one shingle
                short = np.flatnonzero(words.counts == few)
                grams = np.concatenate([grams, ngram_hash(words.hashes, words.first[short], few)])
                of = np.concatenate([of, short])
            order = np.lexsort((grams, of))
            grams, of = grams[order], of[order]
            fresh = np.ones(len(grams), bool)
            fresh[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
            shingles.append(grams[fresh])
            counts.append(np.bincount(of[fresh], minlength=part.num_rows))
        self.shingles, self.counts = np.concatenate(shingles), np.concatenate(counts)
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.counted = np.flatnonzero(self.shingles & np.uint64(1))


def _slice_counts(n: int, percent: int) -> tuple[int, ...]:
    """Into how many slices a set of ``n`` shingles is cut; also the next number if it may link with sets cut finer."""
    slices = 1 << ((n - 1) // SLICE).bit_length()
    return (slices, 2 * slices) if 100 * n > percent * SLICE * slices else (slices,)


def _slice_of(shingles: np.ndarray, slices: int) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.int64) & (slices - 1)


def _first_shingles(shingles: np.ndarray, frequency: np.ndarray, slices: int, percent: int) -> np.ndarray:
    """Places of each slice's first shingles, rare ones first, without those found nowhere else; slices that link share one."""
    part = _slice_of(shingles, slices)
    order = np.lexsort((shingles, frequency, part))
    size = np.bincount(part, minlength=slices)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
    spare = size - -(-percent * size // 100)
    return order[(rank <= np.repeat(spare, size)) & (frequency[order] > 1)]


def _block_counts(n: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        sets = _Sets(table.column("text").combine_chunks(), n)
        return exchange.sent(table.column("block")[0].as_py(), 1, *np.unique(sets.shingles[sets.counted], return_counts=True), buckets)

    return run


def _judge(n: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per document its set's size and identity and, if it may link, its prefix and shingles."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        sets = _Sets(texts.column("text").combine_chunks(), n)
        holders, _, _ = exchange.received(answers, 1)
        at = np.unique(sets.shingles[sets.counted], return_inverse=True)[1]
        known = np.full(len(sets.shingles), np.inf)
        known[sets.counted] = holders[at]
        sums = np.insert(np.cumsum(mix(sets.shingles ^ np.uint64(0x5E75)), dtype=np.uint64), 0, 0)
        ids = mix(sums[sets.first[1:]] - sums[sets.first[:-1]] + sets.counts.astype(np.uint64))
        alone = np.concatenate([[0], np.cumsum(known == 1)])
        alone = alone[sets.first[1:]] - alone[sets.first[:-1]]
        spare = sets.counts - -(-percent * sets.counts // 100)
        prefixes, shingles = [], []
        for i, (a, b) in enumerate(zip(sets.first[:-1], sets.first[1:], strict=True)):
            if a == b or alone[i] > spare[i]:
                prefixes.append(None)
                shingles.append(None)
                continue
            own, frequency = sets.shingles[a:b], known[a:b]
            first = [_first_shingles(own, frequency, slices, percent) for slices in _slice_counts(len(own), percent)]
            prefixes.append(own[np.unique(np.concatenate(first))].view(np.int64))
            shingles.append(own.tobytes())
        return pa.table(
            {
                "doc_id": texts.column("doc_id"), "n_shingles": pa.array(sets.counts.astype(np.int64)), "set_id": pa.array(ids.view(np.int64)),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())), "shingles": pa.array(shingles, pa.binary()),
            }
        )

    return run


def _sketches(shingles: np.ndarray, slices: int) -> np.ndarray:
    """Per slice and bit whether an odd number of shingles falls on it; two sketches differ in no more bits than their slices in shingles."""
    bit = _slice_of(shingles, slices) * SLICE + ((shingles >> np.uint64(8)).astype(np.int64) & (SLICE - 1))
    return np.packbits(np.bincount(bit, minlength=slices * SLICE) & 1).reshape(slices, -1)


def _postings(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per set and shingle of its prefix, with the size and the sketch of the shingle's slice.

    Only sets cut into the same number of slices compare.  A set that may link with
    larger sets of the next number has rows for that number, too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("set_id").to_numpy()
            shingle, set_id, size, cut, sketches = [], [], [], [], []
            for i in np.unique(ids, return_index=True)[1]:
                prefix = batch.column("prefix")[int(i)].values.to_numpy()
                own = np.frombuffer(batch.column("shingles")[int(i)].as_buffer(), np.uint64)
                for slices in _slice_counts(len(own), percent):
                    part = _slice_of(prefix.view(np.uint64), slices)
                    shingle.append(prefix)
                    set_id.append(np.full(len(prefix), ids[i]))
                    size.append(np.bincount(_slice_of(own, slices), minlength=slices)[part].astype(np.int32))
                    cut.append(np.full(len(prefix), slices, np.int32))
                    sketches.append(_sketches(own, slices)[part])
            if shingle:
                columns = [pa.array(np.concatenate(c)) for c in (shingle, set_id, size, cut)]
                sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SLICE // 8), len(columns[0]), [None, pa.py_buffer(np.concatenate(sketches))])
                yield pa.RecordBatch.from_arrays([*columns, sketch.cast(pa.binary())], names=["shingle", "set_id", "n", "slices", "sketch"])

    return run


def _alike(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs (a, b) that connect all sets which share a shingle and may link by that slice's sizes and sketches."""

    def may_link(n: np.ndarray, sketch: np.ndarray, i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
        return np.maximum(apart, np.abs(n[i] - n[j])) * (100 + percent) <= (n[i] + n[j]) * (100 - percent)

    def run(table: pa.Table) -> pa.Table:
        found = [np.empty((0, 2), np.int64)]
        for slices in pc.unique(table.column("slices")).to_pylist():
            rows = table.filter(pc.equal(table.column("slices"), slices))
            shingle, ids, n = (rows.column(c).to_numpy() for c in ("shingle", "set_id", "n"))
            order = np.lexsort((ids, shingle))
            fresh = np.ones(len(order), bool)
            fresh[1:] = (np.diff(shingle[order]) != 0) | (np.diff(ids[order]) != 0)
            order = order[fresh]
            sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(n), -1)[order]
            shingle, ids, n = shingle[order], ids[order], n[order]
            edges = np.flatnonzero(np.diff(shingle, prepend=shingle[0] - 1, append=shingle[-1] + 1))
            lengths = np.diff(edges)
            ends = np.repeat(np.where(lengths <= _LONG_LIST, edges[1:], 0), lengths)
            left = np.arange(len(ids))
            for step in range(1, _LONG_LIST):  # short lists, all at once: every pair
                left = left[left + step < ends[left]]
                near = left[may_link(n, sketch, left, left + step)]
                found.append(np.stack([ids[near], ids[near + step]], axis=1))
            for k in np.flatnonzero(lengths > _LONG_LIST):  # long lists: from each set to those not reached yet
                left = np.arange(edges[k], edges[k + 1])
                while len(left):
                    first, waiting, left = left[0], [left[0]], left[1:]
                    while waiting and len(left):
                        near = may_link(n, sketch, waiting.pop(), left)
                        reached, left = left[near], left[~near]
                        waiting += reached.tolist()
                        found.append(np.stack([ids[reached], np.full(len(reached), ids[first])], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def candidate_groups(judged: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Groups (``node``, ``component``) of sets outside of which no set links with any of them."""
    sets = judged.where("size(prefix) > 0").select("set_id", "prefix", "shingles")
    postings = sets.mapInArrow(_postings(percent), _POSTINGS)
    pairs = postings.groupBy(F.pmod(F.xxhash64("shingle"), F.lit(tasks))).applyInArrow(_alike(percent), "a long, b long")
    return components(pairs)


def _cut(fragments: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per set and fragment; fragments are equal ranges of the order of hashes."""
    inner = np.array([(k << 64) // fragments for k in range(1, fragments)], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(np.arange(batch.num_rows), fragments)
            pieces = []
            for packed in batch.column("shingles"):
                own = np.frombuffer(packed.as_buffer(), np.uint64)
                pieces += [piece.tobytes() for piece in np.split(own, np.searchsorted(own, inner))]
            keep = [c for c in batch.schema.names if c != "shingles"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows)) for c in keep), pa.array(np.tile(np.arange(fragments, dtype=np.int32), batch.num_rows)), pa.array(pieces, pa.binary())],
                names=[*keep, "fragment", "piece"],
            )

    return run


def _units(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """The units of a task, each with its sets in a fixed order."""
    table = table.sort_by([("unit", "ascending"), ("set_id", "ascending")])
    unit = table.column("unit").to_numpy()
    edges = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1, append=unit[-1] + 1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield unit[a], table.slice(a, b - a)


def _partial_overlaps(table: pa.Table) -> pa.Table:
    """Shared shingles of every pair of sets of a unit, within one fragment."""
    rows = []
    for unit, sets in _units(table):
        pieces = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets.column("piece")]
        row = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        _, at, times = np.unique(np.concatenate(pieces), return_inverse=True, return_counts=True)
        shared = times[at] > 1
        column = np.cumsum(times > 1) - 1
        held = np.zeros((len(pieces), int((times > 1).sum())), np.float32)
        held[row[shared], column[at[shared]]] = 1
        rows.append((unit, exchange.packed((held @ held.T).astype(np.uint32).ravel())))
    unit, overlap = zip(*rows, strict=True)
    fragment, task = table.column("fragment")[0].as_py(), table.column("task")[0].as_py()
    return pa.table(
        {
            "task": pa.array([task] * len(rows), pa.int64()), "unit": pa.array(unit, pa.int64()),
            "fragment": pa.array([fragment] * len(rows), pa.int32()), "overlap": pa.array(overlap, pa.binary()),
        }
    )


def _link(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sum the partial overlaps per pair; return links that connect each unit's components, and link counts."""

    def run(members: pa.Table, partial: pa.Table) -> pa.Table:
        partial = partial.sort_by("unit")
        units, packed = partial.column("unit").to_numpy(), partial.column("overlap")
        a, b, links = [], [], []
        for unit, sets in _units(members):
            n = sets.column("n_shingles").to_numpy()
            first, last = np.searchsorted(units, [unit, unit + 1])
            overlap = sum(exchange.unpacked(packed[int(i)], np.uint32).astype(np.int64) for i in range(first, last)).reshape(len(n), len(n))
            linked = 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
            np.fill_diagonal(linked, False)
            chunk, counts_own = sets.column("chunk").to_numpy(), sets.column("counts_own").to_numpy()
            counted = linked & ((chunk[:, None] != chunk[None, :]) | counts_own[:, None])
            label = np.arange(len(n))
            while True:
                lower = np.minimum(label, np.where(linked, label[None, :], len(n)).min(axis=1))
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            ids = sets.column("set_id").to_numpy()
            a.append(ids)
            b.append(ids[label])
            links.append(counted.sum(axis=1))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "links": pa.array(np.concatenate(links).astype(np.int64))})

    return run


def _linked_sets(judged: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Set ids (a) with sets they are connected to (b) and how many links the pair's unit found."""
    groups = candidate_groups(judged, percent, tasks)
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    sized = groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
    placed = sized.select(F.col("node").alias("set_id"), "component", chunks.alias("chunks")).withColumn(
        "chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    )
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: (k != F.col("chunk")) | (F.col("chunks") == 1)))
    units = placed.withColumn("other", other).select(
        "set_id",
        F.xxhash64("component", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("unit"),
        "chunk",
        ((F.col("chunks") == 1) | (F.col("other") == F.pmod(F.col("chunk") + 1, F.col("chunks")))).alias("counts_own"),
    )
    units = kept(units)
    tasks = units.count() // _UNITS_A_TASK + 1
    units = units.withColumn("task", F.pmod("unit", F.lit(tasks)))
    chosen = judged.where("shingles IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    chosen = kept(chosen.join(units.select("set_id").distinct(), "set_id", "left_semi"))
    sets = judged.where("shingles IS NOT NULL").join(small_side(chosen), ["set_id", "doc_id"]).select("set_id", "n_shingles", "shingles")
    sets = sets.dropDuplicates(["set_id"])
    members = sets.drop("shingles").join(units, "set_id")
    pieces = sets.join(units, "set_id").select("task", "unit", "set_id", "shingles").mapInArrow(
        _cut(FRAGMENTS), "task long, unit long, set_id long, fragment int, piece binary"
    )
    partial = pieces.groupBy("task", "fragment").applyInArrow(_partial_overlaps, "task long, unit long, fragment int, overlap binary")
    return members.groupBy("task").cogroup(partial.groupBy("task")).applyInArrow(_link(percent), "a long, b long, links long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest document id reachable over links, and
    ``n_links`` the number of other shingle sets linked with the document's own.
    Documents without words (null and empty texts) have no shingles and link
    with nothing.  Repeated rows are copies of each other; a null id stays null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts, n_blocks = exchange.in_blocks(texts, block_bytes)
    answers = exchange.added_up(texts.groupBy("block").applyInArrow(_block_counts(words, n_blocks), exchange.SENT))
    judged = kept(texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_judge(words, percent), _JUDGED))
    linked = kept(_linked_sets(judged, percent, n_blocks))
    connected = components(linked.where("a <> b").select("a", "b")).withColumnRenamed("node", "set_id")
    counts = linked.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
    per_set = kept(counts.join(connected, "set_id", "left"))
    slim = judged.select("doc_id", "n_shingles", "set_id", F.col("shingles").isNotNull().alias("_may"))
    joined = slim.join(small_side(per_set), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.where("_may").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    found = joined.join(small_side(kept(smallest.drop("_n"))), "component", "left")
    reached = F.when(F.col("_may"), F.col("component_id"))
    return found.select("doc_id", "n_shingles", F.coalesce(reached, "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their distinct runs of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), QUERY_WORDS, QUERY_PERCENT)
