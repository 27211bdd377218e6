"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirebook.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); a component is its smallest node.

    Every node takes the smallest label among its neighbours, then the label of that label,
    so long chains shrink by half each time. Labels are summed in each task before they
    move, and every round is written, so a lost executor costs one round.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        lowest = near.union(labels).groupBy("node").agg(F.min("component").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        new = lowest.join(up, "label").select("node", F.least("label", "next").alias("component"))
        new = written(new, "labels")
        if new.join(labels, ["node", "component"], "left_anti").isEmpty():
            return new
        labels = new
