"""Sending small tables to every task, behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import shared_folder

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder once, so that later steps read it instead of redoing it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``rows`` rows and ``size`` bytes, as text.

    A larger table is returned as it is, and Spark joins it by shuffling.
    """
    text = F.octet_length(F.to_json(F.struct(*df.columns)))
    found = df.limit(rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(text), F.lit(0)).alias("size")).first()
    return F.broadcast(df) if found["rows"] <= rows and found["size"] <= size else df
