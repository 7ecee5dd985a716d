"""Connected components of a link table, as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capscope.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of one orderable type; direction, repeats and loops do not matter.
    Each pass hangs the larger neighbours of a node on its smallest one, then does the same with
    the smaller neighbours, so chains halve and the passes grow with the logarithm of the longest.
    A pass is stored before the next; only a row count and a checksum reach the driver.
    """
    u, v = (F.col(c) for c in links.columns)
    edges = store(links.select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b"))
                  .where("a > b").distinct(), "links")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
        edges = store(_hang_smaller(_hang_larger(edges)), "links")


def _hang_larger(edges: DataFrame) -> DataFrame:
    around = edges.union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    below = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.union(least.select("a", F.col("m").alias("b"))).distinct()
