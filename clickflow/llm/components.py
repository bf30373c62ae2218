"""Connected components of a graph that is held in tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of the edges (a, b) the smallest node that it is linked to, itself included.

    Returns node and component. Each round ties the larger neighbours of every node, then the
    smaller ones, to the smallest node beside them, until only stars are left; rounds grow with
    the logarithm of the longest path. Minima are summed up before rows move, and the joins can
    split a node with very many edges.
    """
    checkpoint_root(edges.sparkSession)
    kind = edges.schema["a"].dataType
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before:
            return links.select("a", "b").union(links.select("b", "b")).distinct().toDF("node", "component")
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").cast(kind).alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        links = small.where("a <> b").distinct().checkpoint()
