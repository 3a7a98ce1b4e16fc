"""Connected components of large graphs, by alternating star operations on the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Connect neighbours to the smallest node of the star they form.

    ``edges`` hold ``(node, low)`` with ``low < node``.  Read both ways, every
    node hands its smallest neighbour to its larger ones; read one way, every
    node hands it to the smaller ones and itself.  Both keep the components.
    """
    if both_ways:
        near = edges.union(edges.select(F.col("low"), F.col("node"))).toDF("centre", "near")
    else:
        near = edges.toDF("centre", "near")
    least = near.groupBy("centre").agg(F.min("near").alias("least"))
    least = least.withColumn("least", F.least("centre", "least"))
    moved = near.join(least, "centre")
    if both_ways:
        return moved.filter("near > centre").select(F.col("near").alias("node"), F.col("least").alias("low")).distinct()
    inner = moved.select(F.col("near").alias("node"), F.col("least").alias("low"))
    own = least.select(F.col("centre").alias("node"), F.col("least").alias("low"))
    return inner.union(own).filter("node <> low").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The component of the linked nodes: ``node``, ``component`` (its smallest node, which has no row of its own).

    ``links`` has two columns of node numbers in any order; repeated links and
    links of a node with itself do no harm.  Nodes without a link to another
    node are not returned.  Each round works on the edge table with joins and
    aggregations only, and stores it; the number of rounds grows with the
    logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                   .filter("node <> low").distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        if now[0]:
            edges = stored(_stars(_stars(edges, both_ways=True), both_ways=False), "links")
    return edges.withColumnRenamed("low", "component")
