"""Ranks and running sums inside groups of any size.

A window partitioned by a group moves the whole group into one task.  Here
the rows are range-partitioned on the group and the order, so a large group
spans several partitions, and a small table carries what each group holds in
earlier partitions.  A caller adds that to its own window over
``(PART, group)``, which never exceeds one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.names import col
from panelkit.session import shared_folder

PART, BEFORE, WHOLE = "_part", "_before", "_whole"


def split_groups(df: DataFrame, group: str, order: Sequence[Column], amount: Column) -> DataFrame:
    """Add the partition and the group's ``amount`` in earlier partitions and in all.

    Rows equal in group and order share a partition.  The group must not be
    null.  The split rows are checkpointed, so that every use of them sees
    the same partitions.
    """
    shared_folder(df.sparkSession)
    split = df.repartitionByRange(col(group), *order).withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)
    sizes = split.groupBy(group, PART).agg(F.sum(amount).alias("_amount"))
    parts = Window.partitionBy(group)
    earlier = parts.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group,
        PART,
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias(BEFORE),
        F.sum("_amount").over(parts).alias(WHOLE),
    )
    return split.join(offsets, [group, PART])


def within_part(group: str, order: Sequence[Column]):
    """The window over a group's rows of one partition, in order."""
    return Window.partitionBy(PART, group).orderBy(*order)
