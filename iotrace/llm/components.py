"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iotrace.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, from undirected links ``a`` and ``b``.

    Each round a node takes the smallest label among its neighbours and then that
    label's own label, so the rounds grow with the logarithm of the longest path
    rather than with its length. Every round is a table on shared storage.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select(
        "node", F.least("node", "other").alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lowered = stored(labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("lowered")), "labels")
        parents = lowered.select(F.col("node").alias("lowered"), F.col("lowered").alias("component"))
        following = stored(lowered.join(parents, "lowered").select("node", "before", "component"), "labels")
        labels = following.select("node", "component")
        if following.filter(F.col("before") != F.col("component")).isEmpty():
            return labels
