"""Exact nearest neighbours on a sphere, without comparing every pair.

Points become unit vectors, which have no seam at the 180th meridian or the
poles, and fall into cubic cells.  A point is compared with the cells around
its own; whoever has enough neighbours within one cell's width is done, and
the rest try again with cells twice as wide.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.summarize import top_k_per_group
from panelkit.session import shared_folder

EARTH_KM = 6371.0
_AXES = ("x", "y", "z")
_PER_SEARCH = 80  # points expected within a first search, times 4


def _cells(width: float, shifted: bool = False) -> list[str]:
    """SQL for a point's cell on each axis, moved by ``dx, dy, dz`` when shifted."""
    return [f"CAST(floor({a} / {width!r}D) AS INT)" + (f" + d{a}" if shifted else "") + f" AS c{a}" for a in _AXES]


def nearest_on_sphere(points: DataFrame, key: str, k: int, carry: str) -> DataFrame:
    """The ``k`` nearest other points of every point (all, if fewer), ties by key.

    ``points`` has ``longitude`` and ``latitude`` in degrees and a unique
    ``key``.  Columns: the key, ``neighbour``, ``km`` and the neighbour's
    ``carry`` column as ``carried``.
    """
    shared_folder(points.sparkSession)
    located = points.selectExpr(
        f"`{key}` AS id", f"`{carry}` AS carried", "radians(longitude) AS lon", "radians(latitude) AS lat"
    )
    located = located.selectExpr("*", "cos(lat) * cos(lon) AS x", "cos(lat) * sin(lon) AS y", "sin(lat) AS z")
    located = located.checkpoint(eager=True)
    width = min(2.5, math.sqrt(_PER_SEARCH / max(located.count(), 1)))
    waiting, found = located, None
    while True:
        everyone = width > 2  # wider than the sphere: nothing lies outside
        others = located.selectExpr("id AS neighbour", "carried", "lon AS lon2", "lat AS lat2", *_cells(width))
        around = waiting.select("id", "lon", "lat", *_AXES)
        for axis in _AXES:
            around = around.withColumn(f"d{axis}", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        around = around.selectExpr("id", "lon", "lat", *_cells(width, shifted=True))
        half = (
            "sqrt(pow(sin((lat - lat2) / 2), 2) + cos(lat) * cos(lat2) * pow(sin((lon - lon2) / 2), 2))"
        )  # half the straight line between two points
        pairs = around.join(others, [f"c{a}" for a in _AXES]).where("id <> neighbour")
        pairs = pairs.selectExpr("id", "neighbour", "carried", f"least(1D, {half}) AS half")
        if not everyone:
            pairs = pairs.where(F.col("half") * 2 <= width * (1 - 1e-9))
        km = pairs.select("id", "neighbour", (2 * EARTH_KM * F.asin("half")).alias("km"), "carried")
        best = top_k_per_group(km, ["id"], [F.col("km"), F.col("neighbour")], k).checkpoint(eager=True)
        full = best.where(F.col("rank") == k).select("id")
        done = best if everyone else best.join(full, "id", "left_semi")
        found = done if found is None else found.unionByName(done)
        if everyone:
            break
        waiting = waiting.join(full, "id", "left_anti").checkpoint(eager=True)
        if waiting.isEmpty():
            break
        width *= 2
    return found.select(F.col("id").alias(key), "neighbour", "km", "carried")
