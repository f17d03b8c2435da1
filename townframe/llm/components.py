"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townframe.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node that has a link in (a, b).

    Each node takes the smallest label among its neighbours, then the label of its
    label, until nothing changes. The second step halves the way to the root, so long
    chains settle in few rounds.
    """
    ways = links.select("a", "b").where("a != b")
    ways = written(ways.union(ways.select("b", "a")).distinct(), "ways")
    labels = ways.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"))
    while True:
        labels = written(labels, "labels")
        near = ways.join(labels.toDF("b", "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("label"))
        lower = labels.join(near, "node").select("node", "root", F.least("root", "label").alias("label"))
        further = lower.join(labels.toDF("label", "further"), "label")
        moved = written(further.select("node", "root", F.least("label", "further").alias("label")), "moved")
        if moved.where("root != label").isEmpty():
            return labels
        labels = moved.select("node", F.col("label").alias("root"))
