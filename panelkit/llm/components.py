"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.sizes import kept, small_side


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (a, b).

    Each round a node takes the smallest label around it and then the label of
    that label, so stars settle at once and chains in a logarithmic number of
    rounds.  Labels are written after every round, which cuts the plan and lets
    a lost executor's work be redone from there.

    All nodes of a large component soon share a label.  They don't meet at it in
    one task: only labels that themselves got a lower one are looked up, and those
    few are sent to the nodes.
    """
    both = kept(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near"))
        lower = kept(labels.join(near, "node").select("node", "component", F.least("component", "_near").alias("_low")))
        in_use = lower.select("_low").distinct()
        moved = lower.where("_low < node").select(F.col("node").alias("_low"), F.col("_low").alias("_next"))
        moved = small_side(kept(moved.join(in_use, "_low", "left_semi")))
        label = F.coalesce("_next", "_low")
        new = kept(lower.join(moved, "_low", "left").select("node", label.alias("component"), (label < F.col("component")).alias("_moved")))
        labels = new.drop("_moved")
        if not new.where("_moved").take(1):
            return labels
