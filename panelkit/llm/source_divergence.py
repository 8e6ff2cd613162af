"""How the vocabulary of each source differs from the other sources of its language.

Words are counted in stripes.  Every task folds whole documents into a hash table
that holds, per language and term, a stripe: for each source the number of
documents and of occurrences.  A full table is spilled as rows, and the stripes of
a term are merged by key.  A merged stripe has everything that is known of its
term, so tasks over the merged stripes compute all divergences of a term on the
spot and pass on only sums per pair of sources and their best terms.

All numbers are whole: a source's share of a term is a count of billionths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.sizes import kept

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
ADDED = 2
STRIPE_ENTRIES = 500_000
_CELLS_AT_ONCE = 1 << 18
_DIGITS = 3
#: For each byte: letters in lower case, bytes beyond ASCII as they are, all others as blanks.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_STRIPES = "lang string, term string, sources array<struct<source: string, docs: long, n: long>>"


def _spilled(words: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    """The table's stripes, a batch for each language."""
    for lang in sorted({lang for lang, _ in words}):
        stripes = defaultdict(list)
        for (own, source), counts in words.items():
            if own == lang:
                seen = docs[own, source]
                for term, n in counts.items():
                    stripes[term].append((source, seen[term], n))
        sources, seen, counts = zip(*(entry for stripe in stripes.values() for entry in stripe), strict=True) if stripes else ((), (), ())
        entries = pa.StructArray.from_arrays(
            [pa.array(sources, pa.string()), pa.array(seen, pa.int64()), pa.array(counts, pa.int64())], names=["source", "docs", "n"]
        )
        offsets = pa.array([0, *accumulate(map(len, stripes.values()))], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(stripes), pa.string()), pa.array(stripes, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(offsets, entries)],
            names=["lang", "term", "sources"],
        )


def _fold(entries: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fold documents into stripes and spill them whenever the table holds ``entries`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), batch.column("text"), strict=True):
                found = text.as_py().encode().translate(_WORD_BYTES).split()
                counts = words[lang, source]
                before = len(counts)
                counts.update(found)
                docs[lang, source].update(set(found))
                held += len(counts) - before
                if held >= entries:
                    yield from _spilled(words, docs)
                    words, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from _spilled(words, docs)

    return run


def merged_stripes(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, entries: int = STRIPE_ENTRIES) -> DataFrame:
    """``lang``, ``term`` and ``sources`` (source, n) of every term in at least so many of its language's documents."""
    stripes = docs.mapInArrow(_fold(entries), _STRIPES).repartition("lang", "term")
    by_source = stripes.select("lang", "term", F.inline("sources")).groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    merged = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return merged.where(F.col("docs") >= least_documents).drop("docs")


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + the whole billionths that each count, smoothed, has of its column's total; by long division, so exact."""
    whole = totals + ADDED * terms
    rest, out = counts + ADDED, np.zeros_like(counts)
    for _ in range(_DIGITS):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _emit(groups: dict[str, tuple[int, list[str], list[int]]], top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums per pair of sources, and the ``top`` terms of each source among the task's stripes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, (_, sources, _) in groups.items()}
        rows = []
        for batch in batches:
            table = pa.table(batch).sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
            langs = np.array(table.column("lang").to_pylist(), object)
            edges = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1), len(langs)] if len(langs) else [0]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                terms, sources, totals = groups[langs[start]]
                place = {source: k for k, source in enumerate(sources)}
                wave = max(1, _CELLS_AT_ONCE // (len(sources) + 1))
                for a in range(start, end, wave):
                    own = table.slice(a, min(wave, end - a))
                    counts = np.zeros((own.num_rows, len(sources) + 1), np.int64)
                    for row, stripe in enumerate(own.column("sources").to_pylist()):
                        for entry in stripe:
                            counts[row, place[entry["source"]]] = entry["n"]
                    counts[:, -1] = counts.sum(axis=1)
                    p = shares(counts, np.array([*totals, sum(totals)], np.int64), terms)
                    for k, source in enumerate(sources):
                        pairs[langs[start]][k, k + 1 :] += _apart(p[:, k : k + 1], p[:, k + 1 : -1]).sum(axis=0)
                        typical = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > p[:, -1]))
                        value = _apart(p[typical, k], p[typical, -1])
                        best = np.argsort(-value, kind="stable")[:top]  # terms are in order, so equal values stay in it
                        names = own.column("term").take(pa.array(typical[best])).to_pylist()
                        rows += [(langs[start], source, "term", name, int(v)) for name, v in zip(names, value[best], strict=True)]
            yield _rows(rows)
            rows = []
        for lang, sums in pairs.items():
            sources, sums = groups[lang][1], sums + sums.T
            rows += [(lang, a, "pair", b, int(sums[i, j])) for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j and sums[i, j]]
        yield _rows(rows)

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = [pa.string()] * 4 + [pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "source", "part", "item", "value"])


def divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, entries: int = STRIPE_ENTRIES) -> DataFrame:
    """Per language and source its distance to every other source (part ``pair``) and its ``top`` typical terms (``term``).

    Columns ``lang, source, part, item, value, rank``.  A term's part of a distance is
    ``(p - q)**2 / (p + q)`` of its shares p and q in the two; a typical term has a
    larger share in the source than in the whole language.  Terms are runs of letters
    (A to Z in lower case, and all beyond ASCII) in at least ``least_documents`` of the
    language's documents.

    Null texts, languages and sources are empty ones.  Sources without any term
    count, too; where a language has no terms, all distances are 0.  Repeated rows
    count as often as they stand there, and an empty table gives no rows.

    The list of sources goes to every task.  The result has a row for each pair in
    it, so it is small wherever the result can be written at all.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    docs = docs.select(*names)
    stripes = kept(merged_stripes(docs, least_documents, entries))
    totals = stripes.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = kept(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["n"]))
    terms = {row["lang"]: row["n"] for row in stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    groups = {}
    for lang, source, n in sorted(sources.select("lang", "source", "n").collect()):
        found = groups.setdefault(lang, (terms.get(lang, 0), [], []))
        found[1].append(source)
        found[2].append(n)
    emitted = stripes.mapInArrow(_emit(groups, top), "lang string, source string, part string, item string, value long")
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = sources.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = emitted.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return summed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the collection differ in their words, within each language."""
    return divergences(spark.read.parquet(f"{folder}/documents.parquet"))
