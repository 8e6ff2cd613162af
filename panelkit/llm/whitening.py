"""Whitening embeddings: uncorrelated components of equal variance.

The leading eigenvectors of the covariance come from spectrum slicing.  In the
factorisation LDLᵀ of the covariance minus a shift, D has as many positive entries
as there are eigenvalues above the shift.  Halving intervals by such counts isolates
each leading eigenvalue, Rayleigh quotient iteration then converges to it in a few
steps, and as the result lies in the interval of its count, its number is certain.

Sums over the vectors are made by Spark; only the covariance, as large as the square
of the vectors' length, comes to one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
_SAFE = 2.0**52
_LARGEST = 9.2e18
_EPS = np.finfo(float).eps


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows whose vector has only finite entries.

    Empty vectors, vectors of another length than most, and entries too large for whole
    numbers make a row unusable too.  Repeated rows stay.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where(F.size("embedding") > 0).where(F.forall("embedding", lambda c: F.coalesce(F.abs(c) < _SAFE / SCALE, F.lit(False)) & ~F.isnan(c)))
    length = rows.select(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(length or 0))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """A row per vector of whole numbers: its entries in steps of 1/64, without the offset."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * flat).astype(np.int64).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """Entry by entry, the sum of the arrays that ``partial`` makes of batches; every task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(batch) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["place", "value"])

    sums = rows.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value")).orderBy("place")
    return np.array([value for _, value in sums.collect()])


def covariance(rows: DataFrame, vectors: Callable[[pa.RecordBatch], np.ndarray], n: int) -> np.ndarray:
    """Covariance, with divisor ``n``, of centred vectors."""

    def partial(batch: pa.RecordBatch) -> np.ndarray:
        own = vectors(batch)
        return own.T @ own

    products = _summed(rows, partial)
    size = round(len(products) ** 0.5)
    return products.reshape(size, size) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (reflections from both sides)."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest = a[k + 1 :, k + 1 :]
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
            a[k + 1 :, k] -= 2 * mirror * (mirror @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive entries of D in LDLᵀ of the shifted matrix."""
    least = max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0), 1e-300) * _EPS**2
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for entry, square in zip(diagonal, np.insert(beside**2, 0, 0), strict=True):
        pivot = entry - shifts - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot > 0
    return count


def _eigenvector(matrix: np.ndarray, low: float, high: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to the vectors found before."""
    scale = np.abs(matrix).sum(axis=1).max()
    shift, vector, last = (low + high) / 2, start, np.inf
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += _EPS * scale
            continue
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        left = np.linalg.norm(matrix @ vector - value * vector)
        if step and left <= 4 * _EPS * scale or step > 3 and left >= last:
            break
        last = left
        if step:  # the first two solutions use the middle, so that the vector settles in its interval
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above zero, falling, and their unit eigenvectors (rows)."""
    diagonal, beside = tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max(initial=0)
    error = 8 * len(matrix) * _EPS * reach
    count = min(count, int(eigenvalues_above(diagonal, beside, np.array([error]))[0])) if reach else 0
    if not count:
        return np.zeros(0), np.zeros((0, len(matrix)))
    number = np.arange(count)
    low, high = np.full(count, error), np.full(count, reach * (1 + 1e-9))

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        above = eigenvalues_above(diagonal, beside, middle) > number[which]
        low[which], high[which] = np.where(above, middle, low[which]), np.where(above, high[which], middle)

    while True:  # until each interval holds one eigenvalue, or several that are equal to working precision
        many = eigenvalues_above(diagonal, beside, low) - eigenvalues_above(diagonal, beside, high) > 1
        many &= high - low > error
        if not many.any():
            break
        halve(np.flatnonzero(many))
    values, vectors = np.zeros(count), np.zeros((count, len(matrix)))
    starts = np.random.default_rng(0).normal(size=(count, len(matrix)))
    for k in range(count):
        while True:
            values[k], vectors[k] = _eigenvector(matrix, low[k], high[k], vectors[:k], starts[k])
            if low[k] <= values[k] <= high[k] or high[k] - low[k] <= error:
                break
            halve(np.array([k]))  # it went to another eigenvalue: start closer
    return values, vectors


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """A row per usable vector and component; see ``usable`` for the vectors that are left out.

    Entries are rounded down to steps of 1/64 and counted in them.  ``whitened`` is the
    centred vector along the component, divided by the component's standard deviation;
    ``explained`` is the component's part of all variance.  ``deviation`` is the vector's
    squared distance from the mean times ``n`` squared, exact, or null where a long
    can't hold it.  ``identity_error`` is the largest difference between the whitened
    vectors' covariance and the identity.

    Components without variance don't count, so equal vectors, a single one or none give
    no rows.
    """
    rows = usable(embeddings)
    found = _summed(rows, lambda batch: np.append(_whole(batch).sum(axis=0), batch.num_rows), "long")
    sums, n = (found[:-1], int(found[-1])) if len(found) else (found, 0)
    near = np.array([int(s) // n for s in sums], np.int64)  # whole part of the mean, taken off first to keep all digits
    rest = (sums - n * near) / max(n, 1)
    centred = lambda batch: (_whole(batch) - near) - rest
    spread = covariance(rows, centred, n) if n else np.zeros((0, 0))
    values, vectors = leading_components(spread, count)
    project = (vectors / np.sqrt(values)[:, None]).T
    error = float(np.abs(covariance(rows, lambda batch: centred(batch) @ project, n) - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / np.trace(spread) if len(values) else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = n * (_whole(batch) - near) - (sums - n * near)
            fits = (away.astype(float) ** 2).sum(axis=1) < _LARGEST
            white = centred(batch) @ project
            offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((away * away).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))],
                names=["vec_id", "deviation", "whitened"],
            )

    result = rows.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
    shares = F.element_at(F.array(*map(F.lit, explained.tolist())).cast("array<double>"), F.col("component"))
    return (
        result.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
        .withColumn("component", F.col("component") + 1)
        .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table's embeddings along their 32 strongest components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
