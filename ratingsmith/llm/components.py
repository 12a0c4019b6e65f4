"""Connected components of links between documents, however many links there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); a component is its smallest node.

    Each pass gives every node the smallest component among its neighbours, then the component
    which that one has reached itself, so the distance covered doubles with each pass.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    reached = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                          .select("node", F.least("node", "near").alias("component")))
    while True:
        near = (both.join(reached.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        spread = (reached.join(near, "node")
                  .select("node", F.least("component", "near").alias("next"), F.col("component").alias("last")))
        jump = reached.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = materialize(spread.join(jump, "next", "left").select(
            "node", F.least("next", "further").alias("component"), "last"))
        changed = moved.filter("component < last").limit(1).count()
        reached = moved.drop("last")
        if not changed:
            return reached
