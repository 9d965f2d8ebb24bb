"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair with ``m``, the smallest id among ``a`` and all that ``a`` is paired with."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m"))
    return pairs.join(smallest, "a").select("a", "b", F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    near = _with_smallest(_both_ways(links))
    return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    near = _with_smallest(down)
    moved = near.select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = near.select("a", F.col("m").alias("b"))
    return moved.unionAll(own).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node reachable.

    Large-star and small-star steps alternate until every component is a star
    around its smallest node. Each round is two aggregations with map-side
    combining and two equi-joins that Spark can split where a node is hot, and
    ends in a reliable checkpoint, so lost executors cost one round at most.
    Links with a null end or from a node to itself say nothing and are ignored;
    nodes without another link are absent from the result.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == state or not now[0]:
            break
        state = now
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        roots.select("node", F.col("node").alias("root"))
    )
