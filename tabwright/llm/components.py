"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.scratch import stored


def components(edges: DataFrame, max_turns: int = 50) -> DataFrame:
    """(node, component) for every node of the edges ``(a, b)``.

    The component is the smallest node reachable.  Each turn links all larger
    neighbours of a node, then all smaller ones, to the smallest node seen,
    until every edge leads straight to its component: the number of turns
    grows with the logarithm of the longest path.  Every turn is written to
    the shared folder, so a lost executor repeats one turn at most.
    """
    def turn(pairs: DataFrame, larger_only: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else pairs
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        linked = both.join(low, "a")
        new = linked.where("b > a") if larger_only else linked
        new = new.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger_only:
            new = new.unionByName(low.select("a", F.col("low").alias("b")))
        return new.where("a != b").distinct()

    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a != b").distinct(), "edges")
    state = None
    for _ in range(max_turns):
        now = stored(turn(turn(now, True), False), "edges")
        seen = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = seen
    raise RuntimeError(f"components did not settle within {max_turns} turns")
