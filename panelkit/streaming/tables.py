"""Result tables kept up to date by streaming queries.

Each micro-batch is merged with the current table, and the result is written as
the table's next version, ``version=<batch id>``.  A batch that is replayed after a
failure starts from the version before it again, so it counts exactly once.  The
stream itself keeps no state: its checkpoint folder holds only which files have
been read, and a stopped query goes on from there.

Earlier versions stay readable and can be removed by whoever owns the storage.
With a table format that supports ``MERGE`` the batches can be merged in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def newest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Number of the table's newest version, or of the newest one ``before`` a batch; None if there is none."""
    try:
        files = spark.read.format("binaryFile").load(table)  # lists the files, opens none
    except AnalysisException:
        return None
    if before is not None:
        files = files.where(F.col("version") < before)
    return files.select(F.max("version")).first()[0]


def current_rows(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest version of a table; no rows before its first batch."""
    version = newest_version(spark, table, before)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/version={version}")


def keep_current(
    stream: DataFrame, table: str, checkpoint: str, schema: T.StructType, merge: Callable[[DataFrame, DataFrame, int], DataFrame]
) -> None:
    """Merge everything that is available now into the table, then stop.

    ``merge(current, batch, batch_id)`` returns the table after a micro-batch.  Run
    it again, or on a schedule, to pick up new files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        current = current_rows(batch.sparkSession, table, schema, before=batch_id)
        merge(current, batch, batch_id).write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer.trigger(availableNow=True).start().awaitTermination()
