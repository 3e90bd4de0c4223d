"""Connected components of an undirected graph, as DataFrame rounds.

Every round links each node's larger neighbours to its smallest one, then does the same among the
smaller neighbours. A graph of any shape turns into stars around the smallest node of each
component within a logarithmic number of rounds; chains and hubs cost no more than other graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(links: DataFrame) -> DataFrame:
    """For links (node, other): every neighbour and the smallest node among them and the node."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").select("node", "other", F.least("node", "least").alias("least"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per node that has an edge; the component is its smallest node.

    Edges may repeat, point either way or join a node to itself; edges with a NULL end are no
    edges. Each round is checkpointed, so a lost executor costs one round at most.
    """
    links = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _towards_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _towards_smallest(large)
        small = small.select("node", F.col("least").alias("other")).unionByName(
            small.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        )
        links = small.distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
