"""Reading landed tables from a folder of Parquet tables.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Readers take the folder as an argument; nothing here knows
where any particular data set lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one table, with a declared schema when given.

    A declared schema skips inference and fixes types; Parquet still prunes
    columns and pushes filters into the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


# Spark would otherwise skip files whose modification time lies a week behind the newest one's.
_ANY_AGE = "36500d"


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open one table as a file stream with a declared schema.

    A file stream watches a folder.  The glob below matches exactly the
    table's own name, so a landed single file or a folder of part files can
    both act as the source, and new part files dropped into the folder are
    picked up by later micro-batches.
    """
    path = table_path(folder, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)
