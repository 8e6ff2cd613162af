"""Exact nearest neighbours by comparing blocks of points that lie together.

Space is halved along its widest axis, by a bounded sample, until each part holds a block
of points.  A point first finds the nearest of its own block.  The farthest of these bounds
its search: it then asks only the blocks that reach into that distance, mostly a few
whatever the number of points.  Points at one and the same place share a block, however many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import shared_folder

BLOCK_POINTS = 512
_SAMPLE = 20_000
_ROWS_AT_ONCE = 256
_PLACED = "key string, place array<double>, block int"
_NEAR = "key string, peer string, distance double"


def _places(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _nearest(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(asking: pa.Table, others: pa.Table) -> pa.Table:
        if not others.num_rows:
            asking = asking.slice(0, 0)
        others = others.sort_by("key")  # a stable sort by distance then leaves ties in this order
        names, peers, own, place = asking.column("key").to_pylist(), np.array(others.column("key").to_pylist(), object), _places(asking.column("place")), _places(others.column("place"))
        keys, found, away = [], [], []
        for start in range(0, len(names), _ROWS_AT_ONCE):
            some = names[start : start + _ROWS_AT_ONCE]
            distance = np.sqrt(((own[start : start + len(some), None, :] - place[None, :, :]) ** 2).sum(axis=2))
            order = np.argsort(distance, axis=1, kind="stable")[:, : k + 1]
            for row, name in enumerate(some):
                best = [at for at in order[row] if peers[at] != name][:k]
                keys += [name] * len(best)
                found += peers[best].tolist()
                away += distance[row, best].tolist()
        return pa.table({"key": pa.array(keys, pa.string()), "peer": pa.array(found, pa.string()), "distance": pa.array(away, pa.float64())})

    return run


Tree = int | tuple[int, float, "Tree", "Tree"]  # a block, or an axis, a value and what lies below it and from it on


def _split(sample: np.ndarray, blocks: float, first: int = 0) -> tuple[Tree, int]:
    """Halve the sampled space along its widest axis until each part is a block; also the next free block number."""
    finite = np.where(np.isfinite(sample), sample, np.nan)
    if blocks > 1 and len(sample) > 1 and np.isfinite(finite).any(axis=0).all():
        axis = int(np.argmax(np.nanmax(finite, axis=0) - np.nanmin(finite, axis=0)))
        found = np.unique(finite[:, axis][np.isfinite(finite[:, axis])])
        value = float(max(np.nanmedian(finite[:, axis]), found[: 2][-1]))  # not the least value: nothing lies below it
        below = sample[:, axis] < value
        if below.any() and not below.all():
            left, free = _split(sample[below], blocks / 2, first)
            right, free = _split(sample[~below], blocks / 2, free)
            return (axis, value, left, right), free
    return first, first + 1


def _blocks_within(tree: Tree, place: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``place`` and the blocks that reach into their radius."""
    rows, blocks = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    waiting = [(tree, np.arange(len(place)), np.zeros_like(place))]
    while waiting:
        part, row, away = waiting.pop()
        near = np.sqrt((away**2).sum(axis=1)) <= radius[row] * (1 + 1e-9)
        row, away = row[near], away[near]
        if isinstance(part, int):
            rows.append(row)
            blocks.append(np.full(len(row), part, np.int32))
        elif len(row):
            axis, value, below, above = part
            for side, gap in ((below, place[row, axis] - value), (above, value - place[row, axis])):
                further = away.copy()
                further[:, axis] = np.maximum(away[:, axis], gap)
                waiting.append((side, row, further))
    return np.concatenate(rows), np.concatenate(blocks)


def _own_block(tree: Tree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, own = _places(batch.column("place")), np.zeros(batch.num_rows, np.int32)
            waiting = [(tree, np.arange(len(place)))]
            while waiting:
                part, row = waiting.pop()
                if isinstance(part, int):
                    own[row] = part
                elif len(row):
                    below = place[row, part[0]] < part[1]
                    waiting += [(part[2], row[below]), (part[3], row[~below])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], names=["key", "place", "block"])

    return run


def _other_blocks(tree: Tree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            radius = batch.column("radius").to_numpy(zero_copy_only=False)
            row, block = _blocks_within(tree, _places(batch.column("place")), np.where(np.isnan(radius), np.inf, radius))
            other = block != batch.column("block").to_numpy()[row]
            row = pa.array(row[other])
            yield pa.RecordBatch.from_arrays([batch.column("key").take(row), batch.column("place").take(row), pa.array(block[other])], names=["key", "place", "block"])

    return run


def nearest_points(points: DataFrame, key: str, coordinates: Sequence[str], k: int, block_points: int = BLOCK_POINTS) -> DataFrame:
    """The ``k`` nearest other points of each: ``key``, ``rank``, ``peer``, ``distance``; ties go to the smaller key."""
    shared_folder(points.sparkSession)
    points = points.select(F.col(key).alias("key"), F.array(*coordinates).alias("place")).checkpoint()
    n = points.count()
    sample = points.where(F.pmod(F.xxhash64("key"), F.lit(n // _SAMPLE + 1)) == 0).select("place").limit(2 * _SAMPLE).collect()
    tree, _ = _split(np.array([row["place"] for row in sample], float), n / block_points)
    placed = points.mapInArrow(_own_block(tree), _PLACED).checkpoint()
    near = placed.groupBy("block").applyInArrow(lambda block: _nearest(k)(block, block), _NEAR).checkpoint()
    reach = near.groupBy("key").agg(F.when(F.count(F.lit(1)) == k, F.max("distance")).alias("radius"))
    asking = placed.join(reach, "key", "left").withColumn("radius", F.coalesce("radius", F.lit(float("inf"))))
    asking = asking.select("key", "place", "block", "radius").mapInArrow(_other_blocks(tree), _PLACED)
    further = asking.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(_nearest(k), _NEAR)
    rank = F.row_number().over(Window.partitionBy("key").orderBy("distance", "peer"))
    return near.union(further).withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("key").alias(key), "rank", "peer", "distance")
