"""Exact repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import quote


def repeated_rows(df: DataFrame, count: str = "copies") -> DataFrame:
    """Distinct rows of ``df`` that occur more than once, with their count (null equals null).

    One scan and one grouping on every column; copies in the same task are
    counted before the shuffle, so many copies of one row cost no more than one.
    """
    columns = [F.col(quote(c)) for c in df.columns]
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)
