"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``); a component is its smallest node.

    Every node takes the smallest label among its neighbours and then its label's own label, until nothing changes. Stars
    take two rounds whatever their size; minima are aggregated before they are shuffled, so a node may have any number of
    edges.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lowered = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = lowered.join(jump, "next").select("node", "component", F.least("next", "far").alias("next")).checkpoint()
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next < component").isEmpty():
            return labels
