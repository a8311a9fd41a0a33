"""Connected groups of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.frames import saved


def hang_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def hang_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links point from larger to smaller."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    ends = F.explode(F.array("a", "b")).alias("a")
    return links.join(smallest, "a").select(ends, F.col("m").alias("b")).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Two alternating steps turn every group into a star around its smallest node
    in a number of rounds that grows with the square of the logarithm of the
    group's size.  Each round is written to the shared folder.  Links to oneself
    and repeated links are allowed; without links the result is empty.
    """
    oriented = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = saved(oriented.distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        stars = saved(hang_smaller(hang_larger(stars)), "links")
    roots = stars.select("b", "b").distinct()
    return stars.union(roots).toDF("node", "component")
