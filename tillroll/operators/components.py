"""Connected groups of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or to the node itself, if it is smaller).

    The smallest neighbour is aggregated before the shuffle and joined back, so a node with very many
    neighbours is never held in one place. The join is a merge join: a broadcast would pass all nodes through
    the driver, in every pass anew.
    """
    if larger_only:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    hooked = edges.join(least.hint("merge"), "a")
    if larger_only:
        return hooked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    onward = hooked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return onward.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b`` long) is connected to.

    Alternates linking larger and smaller neighbours to the smallest one until nothing changes, which
    takes a number of passes that grows with the logarithm of the longest chain. ``stored`` writes the edges
    between passes and returns them read back. Returns ``a`` and ``b``, its smallest node, for all nodes but
    the smallest ones themselves.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = stored(_hook(_hook(edges, larger_only=True), larger_only=False))
