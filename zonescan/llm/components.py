"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.session import shared_dir


def _with_smallest(links: DataFrame, *also: Column) -> DataFrame:
    """Distinct links, each with ``low``, the smallest among the first node ``a`` and its neighbours ``b``.

    One shuffle by node serves all of it.
    """
    links = links.where("a is not null and b is not null").repartition("a")
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), *also)
    return links.distinct().join(smallest, "a")


def _move_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it; ``moved`` tells if that is another."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # As low is never above a, this asks for b > a; naming both sides keeps it above the shared shuffle.
    larger = _with_smallest(both).where(F.greatest("b", "low") > F.col("a"))
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b"), (F.col("low") != F.col("a")).alias("moved"))


def _move_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``moved`` tells if any link changed yet."""
    # The link to the smallest neighbour stands for the node itself.
    own = F.col("b") == F.col("low")
    found = _with_smallest(links, F.bool_or("moved").alias("any_moved"))
    return found.select(F.when(own, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"), (~own | F.col("any_moved")).alias("moved"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); the smallest node names it.

    Links may repeat, run either way or join a node to itself; such a node alone is left out.  Each step
    is one shuffle by node.  A node with very many links passes through its task as a stream of number pairs.
    """
    shared_dir(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).checkpoint()
    moving = True
    while moving:
        now = _move_smaller(_move_larger(now.select("a", "b"))).checkpoint()
        moving = not now.where("moved").isEmpty()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
