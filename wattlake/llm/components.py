"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import stored


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of a link.

    Rounds of large-star and small-star steps: each hangs a node's neighbours on the smallest of them, first the larger
    neighbours, then the smaller ones, until every component is a star around its smallest node. A round
    is a few joins and aggregations over the links, whatever their shape, and long chains take
    a number of rounds that grows with the logarithm of their length. Links of a node to itself and
    links with a null end say nothing.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    edges = stored(spark, edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low"))
                                      ).distinct(), "component_links")
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.first("high"), F.min("low")).alias("root"))
        # Large star: every larger neighbour of a node hangs on the node's smallest neighbour.
        large = edges.join(least, edges["low"] == least["node"]).select("high", F.col("root").alias("low")).distinct()
        # Small star: so do a node's smaller neighbours, and the node itself.
        roots = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        hung = large.join(roots, large["high"] == roots["node"]).select(
            F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        edges = stored(spark, hung.where("high > low").distinct(), "component_links")
    tops = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        tops.select("node", F.col("node").alias("component")))
