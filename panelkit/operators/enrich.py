"""Lookups against dimension tables.

Joins to dimension and label tables carry no broadcast hint: Spark
broadcasts a side only when its estimated (or, with adaptive execution,
measured) size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise falls back to a sort-merge join.  Explicit ``broadcast`` is used
only for sides whose size is bounded by construction, such as a top-k
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import col


def join_top_groups(detail: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Detail rows of the top groups, each carrying the group's columns from ``top``.

    ``top`` is a top-k result (k rows), so broadcasting it is safe.
    """
    return detail.join(F.broadcast(top), key, "inner")


def exclude_keys(df: DataFrame, key: str, keys: DataFrame, keys_col: str | None = None) -> DataFrame:
    """Anti join: drop rows whose key is in ``keys``; null and unknown keys stay."""
    other = keys.select(col(keys_col or key).alias("_excluded"))
    return df.join(other, col(key) == F.col("_excluded"), "left_anti")


def one_row_each(df: DataFrame, key: str) -> DataFrame:
    """A lookup table for a many-to-one join: the job that joins it fails, naming the key, if a key is repeated.

    Rows are counted per key before the shuffle, so even a key that fills
    the table stays cheap.  Rows with a null key match nothing and are left out.
    """
    rest = [c for c in df.columns if c != key]
    rows = df.where(col(key).isNotNull()).groupBy(col(key)).agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*map(col, rest))).alias("_row")
    )
    repeated = F.raise_error(F.concat(F.lit(f"{key} must not repeat in a lookup table, got "), col(key).cast("string")))
    once = rows.where(F.when(F.col("_n") > 1, repeated).isNull())
    return once.select(col(key), *[F.col("_row")[c].alias(c) for c in rest])


def latest_delivery(df: DataFrame, key: str, delivery: str) -> DataFrame:
    """Of every key the whole row that came with its latest delivery; keys missing there keep their earlier row.

    The same row delivered again changes nothing.  If one delivery holds
    different rows for a key, the largest counts, column by column.
    """
    rest = [c for c in df.columns if c not in (key, delivery)]
    newest = df.groupBy(col(key)).agg(F.max(F.struct(col(delivery).alias("_delivery"), *map(col, rest))).alias("_row"))
    return newest.select(col(key), *[F.col("_row")[c].alias(c) for c in rest])


def decode_with_fallback(
    df: DataFrame, code: str, labels: DataFrame, out: str, blank: str = ""
) -> DataFrame:
    """Code to label via a ``(code, label)`` table.

    An unknown code stays as the code, a blank code stays blank, a null code
    stays null and a table without the code column gets blanks.  No broadcast hint: label tables are tiny, so Spark's
    size check broadcasts them, and a large one would still join correctly.
    """
    if code not in df.columns:
        return df.withColumn(out, F.lit(blank))
    side = labels.select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    joined = df.join(side, col(code) == F.col("_code"), "left")
    decoded = (
        F.when(col(code) == F.lit(blank), F.lit(blank))
        .otherwise(F.coalesce(F.col("_label"), col(code)))
    )
    return joined.withColumn(out, decoded).drop("_code", "_label")


def decode_dimension(dim: DataFrame, code_labels: DataFrame, decodes: dict[str, tuple[str, str]]) -> DataFrame:
    """Decode several code columns of a dimension, each through its own label kind.

    ``decodes`` maps an output column to ``(code column, label kind)``;
    ``code_labels`` is a ``(kind, code, label)`` table.
    """
    for out, (code, kind) in decodes.items():
        labels = code_labels.where(F.col("kind") == kind).select("code", "label")
        dim = decode_with_fallback(dim, code, labels, out)
    return dim
