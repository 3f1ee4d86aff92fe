"""Connected components of a graph given as an edge table.

Alternates the large-star and small-star steps, which shorten paths so that the
number of rounds grows with the logarithm of the longest chain.  Every round is
a map-side combined minimum per node and one join; a node with very many
neighbours never gathers them in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import new_run_dir


def _stored(df: DataFrame) -> DataFrame:
    """Write a round's table to the shared folder and read it back.

    A checkpointed frame would carry the constraints of all earlier rounds into
    the planning of the next one.
    """
    path = new_run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _relink(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's chosen neighbours, and itself, to the smallest of them.

    ``edges`` holds (u, v) with u > v.  With ``both_ways`` a node passes its
    minimum to larger neighbours (large star), otherwise to smaller ones and
    itself (small star).  The minima are stored, so that both sides of the
    join are plain shuffles and Spark can split a node with very many links.
    """
    if both_ways:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _stored(around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        linked = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = _stored(edges.groupBy("u").agg(F.min("v").alias("m")))
        down = edges.join(least, "u")
        linked = down.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return linked.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    ``edges`` has two columns of one orderable type.  Edges with a null end are
    ignored; a node linked only to itself is its own component.
    """
    a, b = edges.columns
    pairs = _stored(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    alone = pairs.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    stars = pairs.where("u > v")
    seen = None
    while True:
        stars = _stored(_relink(_stored(_relink(stars, both_ways=True)), both_ways=False))
        # Done when each node has one link and no link leads to a linked node: the graph is stars.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            break
        seen = tuple(state)
    linked = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = linked.select(F.col("component").alias("node"), "component").distinct()
    return linked.unionByName(roots).unionByName(alone.join(linked.unionByName(roots), "node", "left_anti"))
