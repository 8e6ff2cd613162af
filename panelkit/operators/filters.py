"""Row filters with the list semantics dashboards expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import col


def filter_optional(df: DataFrame, filters: dict[str, Sequence | None]) -> DataFrame:
    """ANDed optional membership filters: an empty or missing list keeps everything."""
    for column, values in filters.items():
        if values:
            df = df.where(col(column).isin(list(values)))
    return df


def flagged_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Keys whose flag is true; a null flag is not true.  Stays distributed."""
    return dim.where(F.coalesce(col(flag), F.lit(False))).select(col(key))
