"""Guarded loads: typed empty tables on failure, both-or-neither label tables.

The guards resolve a table's own schema before the declared one is applied,
which opens a file and so finds a missing path or an unreadable footer.  Errors
raised later, while rows are read, still fail the job that reads them.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources import schemas
from panelkit.sources.tables import read_table

log = logging.getLogger("panelkit.sources")

_LOAD_ERRORS = (PySparkException, Py4JJavaError, OSError)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def load_or_empty(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Load ``path`` with a declared schema, or report and return a typed empty table.

    The declared schema is applied by name and the result has exactly its
    columns, in its order.  A path that is missing or whose schema cannot be
    resolved is logged at error level, and the caller gets zero rows of the
    declared shape instead of a failed job.
    """
    try:
        spark.read.format(fmt).load(path).schema  # opens a file, so a bad one fails here
        df = spark.read.format(fmt).schema(schema).load(path)
        return df.select([F.col(f"`{f.name}`") for f in schema])
    except _LOAD_ERRORS as err:
        log.error("could not load %s: %s", path, str(err)[:500])
        return empty_table(spark, schema)


def load_code_labels(
    spark: SparkSession,
    folder: str,
    tables: dict[str, str] | None = None,
) -> DataFrame:
    """Region and income code labels as one ``(kind, code, label)`` table.

    ``tables`` maps each kind to its table name (default ``region`` ->
    ``region_label`` and ``income`` -> ``income_label``).  The tables are
    read together: if any of them cannot be read, none is used and the result
    is empty, so decoding falls back to the codes for every kind alike.
    """
    tables = tables or {"region": "region_label", "income": "income_label"}
    parts = []
    try:
        for kind, name in tables.items():
            read_table(spark, folder, name).schema  # opens a file, so a bad one fails here
            t = read_table(spark, folder, name, schemas.CODE_LABEL)
            parts.append(t.select(F.lit(kind).alias("kind"), "code", "label"))
    except _LOAD_ERRORS as err:
        log.error("code labels unavailable, decoding falls back to codes: %s", str(err)[:500])
        return empty_table(spark, schemas.CODE_LABELS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_key(df: DataFrame, key: str) -> DataFrame:
    """Pass ``df`` through, failing the job if ``key`` is null or repeated.

    Lookups on this key must not multiply rows.  The check runs inside the
    job that reads the rows (a count per key after one shuffle), so nothing
    is collected to the driver; a violation raises and no rows are returned.
    """
    from pyspark.sql import Window

    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    checked = df.withColumn("_key_rows", n)
    bad = F.col(key).isNull() | (F.col("_key_rows") > 1)
    guard = F.when(bad, F.raise_error(F.concat(F.lit(f"{key} must be unique and not null, got "), F.coalesce(F.col(key), F.lit("null")))))
    return checked.where(guard.isNull()).drop("_key_rows")


def load_economy_dim(spark: SparkSession, folder: str, name: str = "economy_meta") -> DataFrame:
    """The economy dimension with its declared schema and a checked unique id."""
    dim = read_table(spark, folder, name, schemas.ECONOMY_META).select(
        "id", "name", "aggregate", "region", "incomeLevel"
    )
    return unique_key(dim, "id")
