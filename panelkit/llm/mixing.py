"""Mixing sources to target weights.

Each source gets a target number of words, which its documents share by their own
appeal: a document twice as appealing as another is expected twice as often in the
mix, up to the most copies allowed.  Of an expected 1.3 copies one is certain, and a
Pareto order sample decides about the rest: a document whose chance of one more copy
is p draws a uniform number u and is ranked by ``(u / (1 - u)) / (p / (1 - p))``.  A
walk through a source's ranks takes every document that still fits into what is missing.

The walk never sorts a source in one task.  Word counts per rank step show where the
first document does not fit, in two passes of 4,096 steps; the walk goes on behind it
with the documents short enough for the gap, until none is left.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.sizes import kept, small_side

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
LEVELS = 8  # levels of appeal from one power of two to the next
_STEP_BITS = 12
_LAST_STEP = 1 << (2 * _STEP_BITS)


def source_key(source: Column) -> Column:
    """Text that is never null and keeps a null source apart from an empty one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def with_draws(docs: DataFrame, seed: int = 0, appeal: Column | None = None) -> DataFrame:
    """Add ``size`` (words), ``_level`` of appeal and ``_draw``, a uniform number fixed by the document's id and text.

    ``appeal`` is a positive number; null and others count as 1.  Without it, longer
    documents appeal more, by the logarithm of their words.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    sized = docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "_draw": (bits + F.lit(0.5)) / F.lit(float(1 << 53)),
        }
    )
    power = F.log2(F.log2(F.col("size") + 2) if appeal is None else appeal)
    return sized.withColumn("_level", F.coalesce(F.round(power * LEVELS).cast("int"), F.lit(0)))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give sources, in code point order with null last, the weights in turn.  One row per source."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))


def with_targets(sources: DataFrame, share: float = SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``target``: the source's part of ``share`` times all words, by ``weight``.

    No target exceeds ``most_copies`` times ``source_size``; what is cut off
    goes to the other sources by weight.  The full sources are those with the
    least room per weight, so one ordered pass over one row per source finds them.
    """
    room = F.col("source_size") * F.lit(float(most_copies))
    by_room = Window.orderBy(room / F.col("weight"), "_key")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share))
    before = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_on = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    full = sources.withColumns({"_all": left, "_full": room * weight_on <= (left - before) * F.col("weight")})
    spare = F.col("_all") - F.sum(F.when(F.col("_full"), room).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("_full"), room).otherwise(spare * F.try_divide(F.col("weight"), open_weight))
    return full.withColumn("target", target).drop("_all", "_full")


def _rank(chance: Column, draw: Column) -> Column:
    """Pareto rank squeezed into 0 to 1, in steps of 2**-24; null where no further copy is possible."""
    odds = (draw / (1 - draw)) * (1 - chance) / chance
    return F.when(chance > 0, F.floor(odds / (1 + odds) * F.lit(_LAST_STEP))).cast("long")


def _expected(levels: DataFrame, most_copies: float) -> DataFrame:
    """Add ``_copies``, expected per document, to rows (_key, _level, _words, target), so that they add up to the target.

    The most appealing levels may be full; one ordered pass over a source's levels finds them.
    """
    most, odds = F.lit(float(most_copies)), F.pow(F.lit(2.0), F.col("_level") / LEVELS)
    source = Window.partitionBy("_key")
    falling = source.orderBy(F.col("_level").desc())
    before = F.coalesce(F.sum("_words").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_on = F.sum(odds * F.col("_words")).over(falling.rowsBetween(0, Window.unboundedFollowing))
    full = levels.withColumn("_full", (F.col("target") - most * before) * odds >= most * open_on)
    spare = F.col("target") - most * F.sum(F.when(F.col("_full"), F.col("_words")).otherwise(0)).over(source)
    per_odds = F.try_divide(spare, F.sum(F.when(F.col("_full"), 0.0).otherwise(odds * F.col("_words"))).over(source))
    copies = F.when(F.col("_full"), most).otherwise(F.least(most, F.coalesce(per_odds * odds, most)))
    return full.withColumn("_copies", F.when(F.col("target") > 0, F.round(copies, 9)).otherwise(0.0)).drop("_full")


def _first_misfits(ranked: DataFrame) -> DataFrame:
    """Per source of rows (_key, _need, _step, size), the first rank step whose words go beyond ``_need``.

    ``_misfit`` is that step and ``_left`` what the steps before it leave over.  Sources that fit whole have no row.
    """
    coarse = F.shiftright("_step", _STEP_BITS)
    bins = Window.partitionBy("_key").orderBy("_bin")
    edges = (
        ranked.groupBy("_key", "_need", coarse.alias("_bin"))
        .agg(F.sum("size").alias("_words"))
        .withColumn("_sum", F.sum("_words").over(bins))
        .where(F.col("_sum") > F.col("_need"))
        .groupBy("_key")
        .agg(F.min(F.struct("_bin", (F.col("_sum") - F.col("_words")).alias("done"))).alias("_edge"))
    )
    steps = Window.partitionBy("_key").orderBy("_step")
    return (
        ranked.join(small_side(kept(edges)), "_key")
        .where(coarse == F.col("_edge._bin"))
        .groupBy("_key", "_need", "_edge", "_step")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.col("_edge.done") + F.sum("_words").over(steps) - F.col("_words"))
        .where(F.col("_before") + F.col("_words") > F.col("_need"))
        .groupBy("_key")
        .agg(F.min(F.struct("_step", (F.col("_need") - F.col("_before")).alias("left"))).alias("_first"))
        .select("_key", F.col("_first._step").alias("_misfit"), F.col("_first.left").alias("_left"))
    )


def _walk(ranked: DataFrame, needs: DataFrame) -> DataFrame:
    """Which documents fill ``_need`` words per source, in rank order: ``_taken``, a list of rank steps and sizes.

    A document is taken if its step lies between ``after`` and ``before`` and its size is at most ``fits``.
    Documents of one step are taken together or not at all.
    """
    gaps, stretches = kept(needs.withColumn("_after", F.lit(-1).cast("long"))), []
    while not gaps.isEmpty():
        fitting = ranked.join(small_side(gaps), "_key").where("_step > _after AND size <= _need")
        misfits = kept(_first_misfits(fitting.select("_key", "_need", "_step", "size")))
        end = F.coalesce("_misfit", F.lit(_LAST_STEP + 1))
        stretch = F.struct(F.col("_after").alias("after"), end.alias("before"), F.col("_need").alias("fits"))
        stretches.append(gaps.join(misfits, "_key", "left").select("_key", stretch.alias("_stretch")))
        gaps = misfits.select("_key", F.col("_left").alias("_need"), F.col("_misfit").alias("_after"))
    if not stretches:
        return needs.select("_key", F.lit(None).cast("array<struct<after: long, before: long, fits: double>>").alias("_taken"))
    return functools.reduce(DataFrame.union, stretches).groupBy("_key").agg(F.collect_list("_stretch").alias("_taken"))


def mix(drawn: DataFrame, weights: DataFrame | None = None, share: float = SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents that have ``with_draws``.

    ``weights`` (source, weight) may name the sources' weights; without it
    they get ``WEIGHTS`` in turn.  Sources not named there are left out of the
    mix (target 0).  Each source's words times copies stay below its target by
    less than any document left over that could have one more copy.  Rows equal
    in id and text are taken alike.
    Documents without words, and all of an empty table, simply add no words.
    """
    keyed = drawn.withColumn("_key", source_key(F.col("source")))
    sources = keyed.groupBy("_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    if weights is None:
        sources = cycled_weights(sources)
    else:
        named = weights.select(source_key(F.col("source")).alias("_key"), F.col("weight").cast("double"))
        sources = sources.join(named, "_key", "left").fillna(0.0, ["weight"])
        unused = sources.where("weight <= 0").withColumn("target", F.lit(0.0))
        sources = with_targets(sources.where("weight > 0"), share, most_copies).unionByName(unused)
    if weights is None:
        sources = with_targets(sources, share, most_copies)
    sources = kept(sources.select("_key", "source_size", "target"))
    levels = keyed.groupBy("_key", "_level").agg(F.sum("size").alias("_words")).join(small_side(sources), "_key")
    levels = kept(_expected(levels, most_copies))
    ranked = keyed.drop("source_size", "target").join(small_side(levels.drop("_words")), ["_key", "_level"])
    ranked = ranked.withColumn("_step", _rank(F.col("_copies") - F.floor("_copies"), F.col("_draw")))
    certain = F.sum(F.floor("_copies") * F.col("_words"))
    needs = levels.groupBy("_key", "target").agg(certain.alias("_certain")).select("_key", (F.col("target") - F.col("_certain")).alias("_need"))
    taken = kept(_walk(kept(ranked.where("_step IS NOT NULL").select("_key", "_step", "size")), needs))
    fits = lambda s: (F.col("_step") > s["after"]) & (F.col("_step") < s["before"]) & (F.col("size") <= s["fits"])
    extra = F.coalesce(F.exists("_taken", fits), F.lit(False))
    return (
        ranked.join(small_side(taken), "_key", "left")
        .withColumn("copies", (F.floor("_copies") + extra.cast("int")).cast("int"))
        .drop("_key", "_draw", "_level", "_copies", "_step", "_taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document of the collection."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    drawn = kept(with_draws(docs).select("doc_id", "source", "size", "_level", "_draw"))
    return mix(drawn).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
