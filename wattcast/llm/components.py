"""Connected components of a large graph, by pointing nodes at smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, most_rounds: int = 50) -> DataFrame:
    """(node, root): the smallest node of each component, for every node that has an edge.

    ``edges`` has columns a and b. Each round every node's neighbours are linked
    to the smallest node around it, first those above it and then those below,
    until nothing changes. Rounds are cut off at the shared checkpoint folder;
    their number grows with the logarithm of the graph. A graph that isn't
    settled after ``most_rounds`` raises an error.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    for _ in range(most_rounds):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        above = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionAll(least.where("root < a").select("a", F.col("root").alias("b"))).distinct())
        least = above.groupBy("a").agg(F.min("b").alias("root"))
        links = (above.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionAll(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct().checkpoint())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
    raise RuntimeError(f"components not settled after {most_rounds} rounds")
