"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Every round gives a node the smallest label among its neighbours and then
    that label's own label, so long chains shorten quickly.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("beyond"))
        moved = stored(nearer.join(jump, F.col("next") == F.col("at")).select(
            "node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("changed")), "components")
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
