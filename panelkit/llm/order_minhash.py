"""Fingerprints that follow edit distance (order MinHash).

A text's word k-mers are numbered per repetition, so that a repeated k-mer
counts as often as it stands there.  A hash deals the numbered k-mers into
``BINS`` bins; each bin keeps its ``TUPLE`` smallest, puts them back into text
order and hashes the tuple.  Two texts agree in a bin only if they share the
k-mers *and* their order, which moving a passage breaks and plain MinHash
would not notice.

Everything is a Spark SQL expression over one text; positions and hashes are
packed into 64-bit numbers so that one sort of a primitive array orders them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS_PER_KMER = 3
BINS_BITS = 6
TUPLE = 2
_PLACE_BITS = 31
_PLACES = (1 << _PLACE_BITS) - 1
_RANGE_BYTES = 8 << 20
_MOST_RANGES = 20_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pack(hashed: Column, place: Column) -> Column:
    """High bits of a hash, then a place in the text."""
    return hashed.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(place.cast("long"))


def _high(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _repetition(packed: Column, at: Column, value: Column) -> Column:
    """How many equal k-mers stand before the one at ``at`` of the sorted array, by halving steps."""
    steps = F.array(*[F.lit(1 << bit) for bit in range(_PLACE_BITS - 1, -1, -1)])

    def further(found: Column, step: Column) -> Column:
        behind = at - found - step
        return F.when((behind >= 0) & (_high(F.get(packed, behind)) == _high(value)), found + step).otherwise(found)

    repeated = (at > 0) & (_high(F.get(packed, at - 1)) == _high(value))
    return F.when(repeated, F.aggregate(steps, F.lit(0), further)).otherwise(F.lit(0))


def sketch(text: Column, k: int = WORDS_PER_KMER, bins_bits: int = BINS_BITS, size: int = TUPLE) -> Column:
    """Sketch of a text: for each bin that has k-mers, the bin and a 16-bit hash of its ordered tuple.

    Null counts as empty.  A text of fewer than ``k`` words is one k-mer.
    """
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    kmers = _let(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - k, F.lit(0))),
            lambda i: _pack(F.xxhash64(*[F.get(w, i + j) for j in range(k)]), i),
        ),
    )
    numbered = _let(
        F.sort_array(kmers),
        lambda s: F.transform(
            s, lambda x, at: _pack(F.xxhash64(_high(x), _repetition(s, at, x)), x.bitwiseAND(F.lit(_PLACES)))
        ),
    )
    bin_of = lambda x: F.shiftright(x, 64 - bins_bits)

    def tuples(s: Column) -> Column:
        def first_of_bin(x: Column, at: Column) -> Column:
            smallest = F.filter(F.slice(s, at + 1, size), lambda y: bin_of(y) == bin_of(x))
            by_place = F.sort_array(
                F.transform(smallest, lambda y: F.shiftleft(y.bitwiseAND(F.lit(_PLACES)), 33).bitwiseOR(F.shiftrightunsigned(y, _PLACE_BITS)))
            )
            hashed = F.xxhash64(F.transform(by_place, lambda y: y.bitwiseAND(F.lit((1 << 33) - 1))))
            token = F.shiftleft(bin_of(x) + (1 << (bins_bits - 1)), 16).bitwiseOR(hashed.bitwiseAND(F.lit(0xFFFF)))
            return F.when((at == 0) | (bin_of(F.get(s, at - 1)) != bin_of(x)), token)

        return F.filter(F.transform(s, first_of_bin), lambda x: x.isNotNull())

    return _let(F.sort_array(numbered), tuples)


def written(tokens: Column) -> Column:
    """A sketch as a string of six hex digits per bin."""
    return F.array_join(F.transform(tokens, lambda t: F.lpad(F.lower(F.hex(t)), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either text in which both have the same tuple."""
    bins = lambda tokens: F.transform(tokens, lambda t: F.shiftright(t, 16))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def _range_starts(docs: DataFrame, place: Column) -> Column:
    """The first place of every range, as a constant array.  Ranges hold about as many documents each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(_MOST_RANGES, size // _RANGE_BYTES + 1)
    places = docs.select(place.alias("place")).repartitionByRange(ranges, "place")
    starts = places.groupBy(F.spark_partition_id()).agg(F.min("place").alias("place")).select(F.to_json("place")).collect()
    return F.sort_array(F.from_json(F.lit(f"[{','.join(row[0] for row in starts)}]"), "array<struct<no_id: boolean, id: bigint, text: bigint>>"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: the given columns of the document with the next higher ``doc_id``; the last gets the first.

    Documents are grouped by ranges of ids with about as many documents each,
    and the first document of a range also visits the range before it, so each
    task looks at one range only.  Equal ids, and null ones, which come last,
    follow each other by the hash of their text and may fill several ranges.
    """
    number = F.col("doc_id").cast("long")
    place = F.struct(number.isNull().alias("no_id"), F.coalesce(number, F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    starts = _range_starts(docs, place)
    halving = F.array(*[F.lit(1 << bit) for bit in range(_MOST_RANGES.bit_length() - 1, -1, -1)])

    def further(found: Column, step: Column) -> Column:
        return F.when(F.get(starts, found + step) <= F.col("_place"), found + step).otherwise(found)

    ranged = docs.withColumn("_place", place).withColumn("_range", F.aggregate(halving, F.lit(0), further))
    before = F.when(F.col("_range") > 0, F.col("_range") - 1).otherwise(F.size(starts) - 1)
    visits = F.array(
        F.struct(F.lit(0).alias("guest"), F.col("_range").alias("range")),
        F.when(F.get(starts, F.col("_range")) == F.col("_place"), F.struct(F.lit(1).alias("guest"), before.alias("range"))),
    )
    placed = ranged.withColumn("_at", F.explode(F.array_compact(visits))).withColumns({"_range": F.col("_at.range"), "_guest": F.col("_at.guest")})
    order = Window.partitionBy("_range").orderBy("_guest", "_place")
    following = F.lead(F.struct(*columns)).over(order)
    return placed.withColumn("next", following).where("_guest = 0").drop("_at", "_range", "_guest", "_place")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are.

    The edit replaces the second half by the start of the next document, so
    its fingerprint should be closer to the document's than the next one's is.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs.withColumn("tokens", sketch(F.col("text"))), ["text", "tokens"])
    cut = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next.text", F.lit(1), cut))
    both = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), "tokens", F.col("next.tokens").alias("following"), edited.alias("edited"))
    both = both.withColumn("edited_tokens", sketch(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("tokens")).alias("fingerprint"),
        written(F.col("edited_tokens")).alias("edited_fingerprint"),
        likeness(F.col("tokens"), F.col("edited_tokens")).alias("near_edited"),
        likeness(F.col("tokens"), F.col("following")).alias("near_next"),
    )
