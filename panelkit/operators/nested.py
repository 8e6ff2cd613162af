"""Array and nested-record operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def child_count(arr: Column) -> Column:
    """Number of elements; a null array counts 0."""
    return F.coalesce(F.array_size(arr), F.lit(0)).cast("int")


def array_preview(arr: Column, n: int, sep: str) -> Column:
    """The first ``n`` elements in stored order joined by ``sep``.

    ``''`` for an empty array and null for a null array.
    """
    return F.array_join(F.slice(arr, 1, n), sep)


def find_first(df: DataFrame, predicate: Column) -> DataFrame:
    """The first row matching ``predicate`` (at most one row)."""
    return df.where(predicate).limit(1)


def exploded(df: DataFrame, array: str, keep: Sequence[str]) -> DataFrame:
    """One row per element with its 1-based ``position`` and the element as ``item``.

    Null and empty arrays give no rows.
    """
    return df.select(*keep, F.posexplode(array).alias("position", "item")).withColumn(
        "position", F.col("position") + 1
    )


def flatten_tracks(df: DataFrame, keep: Sequence[str], tracks: dict[str, str]) -> DataFrame:
    """Elements of several same-typed arrays, one row each, tagged with their track.

    ``tracks`` maps a track name to its array column.  Each row's arrays are
    exploded in one generator, so the table is read once whatever the number
    of tracks.
    """
    per_track = df.select(
        *keep,
        F.inline(F.array(*[F.struct(F.lit(t).alias("track"), F.col(c).alias("_arr")) for t, c in tracks.items()])),
    )
    return per_track.select(*keep, "track", F.posexplode("_arr").alias("position", "item")).withColumn(
        "position", F.col("position") + 1
    )
