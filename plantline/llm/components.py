"""Connected components of a graph given as a table of edges.

Each round maps every node to the neighbour (or itself) that comes first in a
random order, and keeps the edges between the nodes mapped to. About half of the
nodes go in each round, also on long chains, and a star goes in two. Every
round is checkpointed, so neither plans nor recovery from lost executors grow
with the number of rounds. Joins have one row a node on one side; adaptive
execution splits nodes with very many edges on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` for every node with an edge to another; a component
    is named by its smallest node. Edges with a null end are ignored."""
    checkpoint_root(edges.sparkSession)
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().checkpoint()
    steps: list[DataFrame] = []
    while not left.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(len(steps))), "b")
        own = F.struct(F.xxhash64("a", F.lit(len(steps))).alias("col1"), F.col("a").alias("b"))
        both = left.union(left.select("b", "a"))
        step = both.groupBy("a").agg(F.min(order).alias("near")).select("a", F.least("near", own)["b"].alias("to"))
        step = step.checkpoint()
        steps.append(step)
        ends = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        left = (
            left.join(step, "a")
            .join(ends, "b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps.pop().select(F.col("a").alias("to"), F.col("to").alias("root"))
    while steps:
        found = steps.pop().join(roots, "to", "left").select("a", F.coalesce("root", "to").alias("root"))
        roots = found.withColumnRenamed("a", "to")
    roots = roots.checkpoint()
    names = roots.groupBy("root").agg(F.min("to").alias("component"))
    return roots.join(names, "root").select(F.col("to").alias("node"), "component")
