"""Finding benchmark passages in training documents by winnowing.

Both sides are cut into windows of ``WINDOW`` words.  Of the ``GRAM``-word
pieces in a window the one with the least hash is its fingerprint, and
neighbouring windows mostly share it, so a text needs few fingerprints.  Equal
windows choose equal fingerprints: joining on them misses nothing.  A joined
fingerprint brings the hashes of its own windows along, and comparing those
with the benchmark's windows tells real hits from chance ones.

Items of fewer words are single windows and are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.sizes import kept, small_side
from panelkit.llm.wordhash import NON_ALPHANUMERIC, TextBlock, blocks, ngram_hash

WINDOW = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SCHEMA = "row long, fingerprint long, start int, n int, windows array<long>"


def _winnow(batch: pa.RecordBatch, short: tuple[int, ...], whole: bool) -> Iterator[pa.RecordBatch]:
    """Fingerprints of a block of texts, each with the hashes of the windows it stands for.

    ``short`` names window lengths below ``WINDOW`` to look up at every word;
    with ``whole`` only texts of just that many words give such a window.
    """
    words = TextBlock(batch.column("text"), lower=True).words(NON_ALPHANUMERIC)
    text_of = words.text_of()
    windows, at = words.ngrams(WINDOW)
    parts = []
    if len(at):
        grams = ngram_hash(words.hashes, np.arange(len(words.hashes) - GRAM + 1), GRAM)
        chosen = at + np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1)[at].argmin(axis=1)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        parts.append((at[first], grams[chosen[first]], WINDOW, np.append(first, len(at)), windows))
    for n in short:
        hashes, at = words.ngrams(n)
        if whole:
            only = words.counts[text_of[at]] == n
            hashes, at = hashes[only], at[only]
        parts.append((at, hashes, n, np.arange(len(at) + 1), hashes))
    for at, fingerprints, n, offsets, hashes in parts:
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row").take(pa.array(text_of[at])),
                pa.array(fingerprints.view(np.int64)),
                pa.array((at - words.first[text_of[at]]).astype(np.int32)),
                pa.array(np.full(len(at), n, np.int32)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64))),
            ],
            names=["row", "fingerprint", "start", "n", "windows"],
        )


def fingerprints(texts: DataFrame, short: tuple[int, ...] = (), whole: bool = False) -> DataFrame:
    """Fingerprints of the whole ``text`` of every ``row``; ``start`` is the first window's first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield from _winnow(block, short, whole)

    return texts.select("row", "text").mapInArrow(run, _SCHEMA)


def _row_key(key: str) -> Column:
    """Rows with equal id and text get equal results, so they may share a key."""
    return F.xxhash64(key, "text")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a benchmark window), ``hits`` and ``item_ids`` to documents.

    ``hits`` lists the windows found as (start, n) in words; ``item_ids`` are
    the items they come from, sorted as strings.  Null and empty texts have no
    words and no hits, an empty benchmark hits nothing, items without words
    are ignored, and repeated rows each get the same result.
    """
    lengths = items.select(F.regexp_count("text", F.lit(WORD)).alias("n")).where(F.col("n").between(1, WINDOW - 1))
    short = tuple(sorted(row["n"] for row in lengths.distinct().collect()))  # at most nine numbers
    keyed = items.select("item_id", "text", _row_key("item_id").alias("row"))
    marks = kept(fingerprints(keyed, short, whole=True).join(keyed.select("row", "item_id"), "row"))
    known = small_side(kept(marks.select("fingerprint").distinct()))
    windows = marks.select(F.explode("windows").alias("window"), F.col("item_id").cast("string").alias("item_id"))
    windows = small_side(kept(windows.groupBy("window").agg(F.collect_set("item_id").alias("found"))))
    docs = docs.withColumn("_row", _row_key("doc_id"))
    hits = (
        fingerprints(docs.select(F.col("_row").alias("row"), "text"), short)
        .join(known, "fingerprint")
        .select("row", "start", "n", F.posexplode("windows").alias("_i", "window"))
        .join(windows, "window")
        .groupBy(F.col("row").alias("_row"))
        .agg(
            F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("_i")).alias("start"), "n"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("item_ids"),
        )
    )
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1)))
    hits = hits.withColumn("n_hit", F.size(F.array_distinct(covered)).cast("long"))
    return (
        docs.drop("hits", "item_ids", "n_hit")
        .join(small_side(kept(hits)), "_row", "left")
        .drop("_row")
        .withColumns(
            {
                "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
                "n_hit": F.coalesce("n_hit", F.lit(0)),
                "hits": F.coalesce("hits", F.array().cast("array<struct<start:int,n:int>>")),
                "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
            }
        )
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, of which items, and how many words of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
