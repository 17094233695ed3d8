"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for every node of ``links`` (``a``, ``b``).

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shorten by doubling. Each round's labels
    are written to the checkpoint folder; the driver sees only how many changed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component"))
    labels, changed = materialize(labels, "components"), 1
    while changed:
        near = (
            both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
            .join(labels, F.col("a") == F.col("node")).select("node", F.col("component").alias("old"), F.least("near", "component").alias("near"))
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        labels = materialize(
            near.join(jump, F.col("near") == F.col("via")).select("node", "old", F.least("near", "beyond").alias("component")), "components")
        changed = labels.where("old != component").limit(1).count()
    return labels.select("node", "component")


def merged_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """The ``components`` after further ``links``, which join whole components.

    Only the components that the links touch are computed again.
    """
    of = lambda end: components.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    lifted = materialize(links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")), "components")
    above = connected_components(lifted.where("a != b")).select(F.col("node").alias("below"), F.col("component").alias("above"))
    added = lifted.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(components, "node", "left_anti")
    every = components.select("node", "component").union(added.select("node", "node"))
    return every.join(above, F.col("component") == F.col("below"), "left").select("node", F.coalesce("above", "component").alias("component"))
