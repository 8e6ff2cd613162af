"""Column-level steps: rename by mapping, conform to a schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.names import col


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once by mapping (old -> new); absent names are ignored.

    One select of aliases, so ``{'a': 'b', 'b': 'c'}`` swaps names instead
    of chaining them, and dotted names are taken literally.
    """
    return df.select([col(c).alias(mapping.get(c, c)) for c in df.columns])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the columns of ``schema``, in its order and types.

    Columns missing from ``df`` are added as typed nulls, so a result keeps
    its declared columns even when an input series is absent; extra columns are
    dropped.
    """
    present = set(df.columns)
    return df.select(
        [
            (col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )
