"""Connected components of a link table, computed with joins and aggregates only.

Each round alternates two steps: every node's larger neighbours are linked to
the smallest node it knows, then its smaller ones are. The links shrink to
stars around each component's smallest node after a number of rounds that
grows with the logarithm of the component size. A node with very many links
costs a partial aggregate and a splittable join, never one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.storage import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and content checksum of a link table."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` holds undirected links in columns ``a`` and ``b``; loops, repeated
    links and links with a null end are ignored. Returns ``node`` and ``root``
    for every node of a component but its root, so an empty link table gives an
    empty result.
    """

    def directed(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    current = cut_lineage(directed(links.where("a IS NOT NULL AND b IS NOT NULL")))
    state = _fingerprint(current)
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        lifted = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lifted = lifted.where("a <> b").distinct()
        lowest = lifted.groupBy("a").agg(F.min("b").alias("m"))
        hung = lifted.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = cut_lineage(directed(hung.unionByName(lowest.select("a", F.col("m").alias("b")))))
        reached = _fingerprint(following)
        current, settled, state = following, reached == state, reached
        if settled:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
