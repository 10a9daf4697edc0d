"""Connected components of a table of links, by repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.config import discard, reusable


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of the links (a, b).

    In each round a node takes the smallest label among its neighbours and then that label's own label,
    so chains shorten by half or more; it ends when no label changes. Nothing is gathered in one place.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = reusable(both.distinct())
    stored = labels = reusable(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        stepped = (labels.join(hop, "component").join(near, "node")
                   .select("node", F.least("component", "near", "far").alias("component"),
                           (F.least("near", "far") < F.col("component")).alias("changed")))
        before, stored = stored, reusable(stepped)
        discard(before)
        labels = stored.drop("changed")
        if stored.where("changed").isEmpty():
            discard(both)
            return labels
