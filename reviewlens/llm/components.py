"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node``, ``component``.

    ``links`` has two columns of node ids; direction, repeats, self-links and
    links with a null do not matter. A table without links gives no rows.

    Alternates two steps until nothing changes: each node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Every
    component shrinks to a star around its smallest node in a number of rounds
    that grows with the logarithm of its size. A node's neighbours meet only
    in a minimum, which tasks aggregate before the shuffle. Each round is
    written to the session's shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct().checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = (
            joined.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
