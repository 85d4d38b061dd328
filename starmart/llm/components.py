"""Connected components of a link table, computed with Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round hangs a node's larger neighbours on its smallest neighbour, then does the same with its smaller
    neighbours. Trees shrink to stars in a number of rounds that grows with the logarithm of the largest component.
    Only minima are aggregated, so a node with very many links costs no more memory than any other. Rounds are cut by
    ``checkpoint()``. Links with a null end and links of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").filter("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = hung.filter("a != b")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        state = Observation()
        edges = (
            down.join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b")))
            .filter("a != b")
            .distinct()
            .observe(state, F.count("a").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
            .checkpoint()
        )
        if state.get == before:
            break
        before = state.get
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct()
    )
