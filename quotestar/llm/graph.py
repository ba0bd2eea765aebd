"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import materialise


def component_labels(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``label``, a node that stands for its component.

    ``links`` has two columns of longs, ``a`` and ``b``; direction, repeats and loops don't matter.
    Every round each node joins the neighbour (or itself) that ranks lowest in an order drawn
    anew by hashing, and the graph shrinks to the nodes joined. A constant share of nodes goes
    each round whatever the shape, so the rounds grow with the logarithm of the graph. Only
    minima are taken per node, which Spark combines before shuffling, so a node with very many
    links is no hot key.
    """
    links = materialise(links.where("a <> b").select("a", "b").distinct())
    steps = []
    while not links.isEmpty():
        def rank(node: str):
            return F.struct(F.xxhash64(F.lit(len(steps)), node).alias("rank"), F.col(node).alias("node"))

        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("low"))
        joined = materialise(lowest.select(F.col("a").alias("node"), F.least("low", rank("a"))["node"].alias("label")))
        steps.append(joined)
        ends = [joined.select(F.col("node").alias(end), F.col("label").alias(f"to_{end}")) for end in "ab"]
        shrunk = links.join(ends[0], "a").join(ends[1], "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = materialise(shrunk.where("a <> b").distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = steps[0]
    for joined in steps[1:]:
        further = joined.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = labels.join(further, "label", "left").select("node", F.coalesce("further", "label").alias("label"))
    return labels
