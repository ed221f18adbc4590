"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefleet.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node its component: columns ``node`` and ``root``, the smallest node.

    ``links`` has the node columns ``a`` and ``b``.  Every round moves each
    node's larger neighbours, then its smaller ones, to the smallest node
    around it; rounds grow with the logarithm of the graph's size.  A round is
    written to the shared checkpoint folder before the next reads it.  Links of
    a node to itself and repeated links change nothing; without links there are
    no rows.
    """
    stars = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        mark = now
        both = stars.union(stars.select("b", "a"))
        # Written out, so that the join can split a node with very many neighbours.
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select("b", "m").union(least)
        stars = stored(small.toDF("a", "b").distinct(), "stars")
