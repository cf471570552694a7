"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancor.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``-``b``, every linked ``id`` with ``component``, the smallest id it can reach.

    Each round hands every node the smallest label around it and then that
    label's own label, so paths halve. Labels are written after each round.
    Hubs with many links are aggregated before they are shuffled.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "component-edges")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                    "component-labels")
    while True:
        around = (edges.join(labels.select(F.col("id").alias("b"), F.col("component").alias("near")), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near")))
        lowered = labels.join(around, "id").select("id", "component", F.least("component", "near").alias("near"))
        further = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        moved = stored(lowered.join(further, "near", "left").select(
            "id", F.col("component").alias("before"), F.least("near", "far").alias("component")), "component-labels")
        labels = moved.select("id", "component")
        if moved.filter("component < before").isEmpty():
            return labels
