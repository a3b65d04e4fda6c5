"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with repeats.
    Alternating star contraction: each round hangs every node's larger neighbours on its
    smallest neighbour, then does the same for the smaller ones, until only stars remain.
    The number of rounds grows with the logarithm of the longest chain.  Nodes are only
    aggregated and joined, so a node with very many links never meets in one task.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        # The smallest neighbour of b among smaller nodes; b itself if it has none.
        lowest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        large = edges.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a > b")
            .union(lowest)
            .distinct()
        )
        edges = stored(small, "links")
