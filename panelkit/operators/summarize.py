"""Aggregations, orderings and top-k.

Ties in rankings are broken by the entity key ascending so results are
deterministic; nulls sort last in both directions.  Strings compare by code
point (Spark's default binary collation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.names import col


def distinct_labels(column: str) -> Column:
    """Aggregate: sorted distinct values of ``column`` without null or ``''``."""
    v = col(column)
    return F.sort_array(F.collect_set(F.when(v != F.lit(""), v)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Planned as a partial top-k per partition and a final merge of at most
    ``k`` rows per partition; the rank window runs only over those ``k`` rows.
    """
    cut = df.orderBy(*order).limit(k)
    return cut.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank.

    The ``row_number <= k`` filter lets Spark cut every group to ``k`` rows
    before the shuffle as well as after it.
    """
    w = Window.partitionBy(*[col(g) for g in groups]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def stacked_bands(
    df: DataFrame, facets: Sequence[str], series: str, value: str
) -> DataFrame:
    """Lower and upper bound of each series' band in a stacked chart.

    Within each facet group, series are stacked in ascending order; ``upper``
    is the running sum up to and including the series and ``lower`` is
    ``upper - value``.
    """
    w = (
        Window.partitionBy(*[col(f) for f in facets])
        .orderBy(col(series).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    upper = F.sum(col(value)).over(w)
    return df.withColumn("upper", upper).withColumn("lower", F.col("upper") - col(value))


def bar_order(df: DataFrame, category: str, value: str, out: str = "bar_position") -> DataFrame:
    """Position of each category by ascending total, ties by category, null last.

    For charts over an already cut top-k result: rows sharing a category
    share a position.
    """
    totals = df.groupBy(col(category).alias("_cat")).agg(F.sum(col(value)).alias("_total"))
    w = Window.orderBy(F.col("_total").asc_nulls_last(), F.col("_cat").asc_nulls_last())
    ordered = totals.withColumn(out, F.row_number().over(w)).drop("_total")
    return df.join(F.broadcast(ordered), col(category).eqNullSafe(F.col("_cat")), "left").drop("_cat")
