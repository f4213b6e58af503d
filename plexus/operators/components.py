"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.session import Rounds


def _pull_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang neighbours of every node ``a`` to the smallest node around it.

    With ``larger_only`` the larger neighbours move, else the smaller ones and
    the node itself. The smallest neighbour is a partial aggregate, so a hub
    with very many links costs no more than its share of rows.
    """
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(back) if larger_only else links
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if larger_only:
        moved = back.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.union(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links(a, b)``.

    Alternates two local steps until nothing changes, which takes about as many
    rounds as the logarithm of the longest chain. Every round is written to the
    shared checkpoint folder and the one before it removed. Links with a null
    end and links of a node to itself have no effect.
    """
    rounds = Rounds(links.sparkSession, "components")
    current = rounds.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(found) == state or not found[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        state = tuple(found)
        current = rounds.write(_pull_to_smallest(_pull_to_smallest(current, True), False))
