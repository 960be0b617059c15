"""Connected components of a link table, by star contraction."""

from pyspark.sql import DataFrame, functions as F

from tessella.llm.batches import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the component's lowest node) for every node with a link to another one.

    Each round first hangs the higher neighbours of a node below its lowest
    neighbour, then does the same among the lower ones, until only stars are left:
    logarithmically many rounds.  All joins are on nodes with one row on one
    side, so a hub's many links can be split over tasks.
    """
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        small = large.join(large.groupBy("high").agg(F.min("low").alias("root")), "high")
        edges = stored(small.select(F.when(F.col("low") > F.col("root"), F.col("low")).otherwise(F.col("high")).alias("high"),
                                    F.col("root").alias("low")).distinct(), "links")
        # Stars: every node hangs below one root, and no root below another.
        parents = edges.groupBy("high").agg(F.count("*").alias("parents"))
        roots = edges.select(F.col("low").alias("high"), F.lit(1).alias("root")).distinct()
        if parents.join(roots, "high", "left").where("parents > 1 or root = 1").limit(1).count() == 0:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
