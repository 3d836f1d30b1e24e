"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: `node` and `component`.

    `links` has `a` and `b`.  Every node takes the smallest label among its neighbours,
    then the label of that label, so labels travel twice as far each time.  It ends when
    no label changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "components")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components"
    )
    while True:
        around = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        )
        nearer = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("near")
        )
        further = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = stored(
            nearer.join(further, "near").select("node", "old", F.least("near", "far").alias("component")), "components"
        )
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
