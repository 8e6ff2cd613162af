"""Bounded-memory summaries that Spark's built-in sketches do not cover.

Weighted heavy hitters: each task keeps a Misra-Gries summary of at most
``k`` counters over its rows (pandas inside the task, fed Arrow batches),
so its memory is bounded by ``k`` plus one batch, whatever the number of
distinct keys.  Summaries are mergeable: adding the per-task counters of a
key gives an estimate that is never above the true weight and at most
``W / (k + 1)`` below it, where ``W`` is the total weight.  Only the
``k``-row summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitter_summaries(df: DataFrame, key: str, weights: Sequence[str], k: int) -> DataFrame:
    """Per-task weighted Misra-Gries summaries: ``(key, estimate)``, at most ``k`` rows per task.

    A row's weight is the sum of its non-null ``weights`` columns (computed
    on the Arrow batch in the task); rows whose weights are all null, or
    whose key is null, are skipped.  Weights must be non-negative.  Each
    task also emits one row with a null key holding the exact total weight
    it saw.  Summed over tasks per key, the estimates undercount each key's
    weight by at most ``W / (k + 1)``.
    """
    key_type = df.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField("estimate", T.LongType())])
    weight_columns = list(weights)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # self-contained, so the task needs nothing of this package
        counters: dict = {}
        total = 0
        for batch in batches:
            w = batch[weight_columns].sum(axis=1, min_count=1)
            keep = w.notna() & batch[key].notna()
            if not keep.any():
                continue
            part = pd.DataFrame({"k": batch[key][keep], "w": w[keep].astype("int64")})
            total += int(part["w"].sum())
            for name, value in part.groupby("k", sort=False)["w"].sum().items():
                counters[name] = counters.get(name, 0) + int(value)
            if len(counters) > k:
                # keep at most k counters: subtract the (k+1)-th largest, drop the rest
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {name: c - cut for name, c in counters.items() if c > cut}
        yield pd.DataFrame(
            {
                key: pd.Series([*counters.keys(), None], dtype=object),
                "estimate": pd.Series([*counters.values(), total], dtype="int64"),
            }
        )

    return df.select(key, *weight_columns).mapInPandas(summarize, out_schema)


def heavy_hitters(df: DataFrame, key: str, weights: Sequence[str], share: float, error: float) -> DataFrame:
    """Keys whose weight is at least ``share`` of the total, found with bounded memory.

    Every key with at least ``share`` of the total is returned and no key
    with less than ``share - error``; the estimate is within ``error`` of
    the total from the true weight.  The exact total comes from the same
    pass (the per-task totals).  Columns ``key, estimate, total``.
    """
    k = int(2 / error) + 1
    merged = heavy_hitter_summaries(df, key, weights, k).groupBy(key).agg(F.sum("estimate").alias("estimate"))
    total = merged.where(F.col(key).isNull()).select(F.sum("estimate")).scalar()
    cut = F.lit(share - error / 2) * total
    return merged.where(F.col(key).isNotNull() & (F.col("estimate") >= cut)).select(
        key, "estimate", total.alias("total")
    )
