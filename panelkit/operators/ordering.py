"""Exact 1-based positions in a total order over a distributed table.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Here the rows are range-partitioned on the order, each partition is
sorted and numbered locally, and a tiny table of per-partition row counts
turns local numbers into global positions.  The numbered rows are
checkpointed first (to the session's checkpoint folder), so the counts and
the numbers come from the same materialised copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import shared_folder

_PART_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    Rows are never gathered into one task; only the per-partition counts
    (one row per partition) pass through a small window.
    """
    spark = df.sparkSession
    shared_folder(spark)
    columns = df.columns
    if partitions:
        ranged = df.repartitionByRange(partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    numbered = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _PART_SHIFT))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *[F.col(f"`{c}`") for c in columns],
        (F.col("_offset") + F.col("_local") + 1).cast("int").alias(name),
    )
