"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balmarket.llm.stored import stored

# Links per task, so that a small graph does not leave hundreds of tiny files at every step.
LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; ``component`` is the component's least node.

    Each step links every node to the least node among its neighbours, first
    for the greater neighbours and then for the smaller ones, until all links
    of a component lead to its least node. Links of a node are only ever
    reduced to their minimum, never gathered. Every step is written out.
    """
    pair = F.struct(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
    edges = stored(links.select(pair.alias("e")).select("e.*").where("node != near").distinct())
    # No step adds links.
    tasks = edges.count() // LINKS_PER_TASK + 1

    def written(table: DataFrame) -> DataFrame:
        return stored(table.coalesce(tasks))

    while True:
        back = edges.select(F.col("near").alias("node"), F.col("node").alias("near"))
        least = edges.unionByName(back).groupBy("node").agg(F.min("near").alias("low"))
        least = written(least.select(F.col("node").alias("near"), F.least("node", "low").alias("low")))
        # Greater neighbours of a node now hang on its least neighbour.
        edges = written(edges.join(least, "near").select("node", F.col("low").alias("near")).distinct())
        # The smaller neighbours of a node, and the node itself, hang on the least of them.
        least = written(edges.groupBy("node").agg(F.min("near").alias("low")))
        hung = edges.join(least, "node").where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = written(least.select("node", F.col("low").alias("near")).unionByName(hung).distinct())
        # Done when every node has one link, to a node that has none itself.
        ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("near").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if roles.where("up > 1 OR (up = 1 AND down = 1)").coalesce(tasks).isEmpty():
            break
    lows = edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return written(edges.select("node", F.col("near").alias("component")).unionByName(lows))
