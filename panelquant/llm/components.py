"""Connected components of a link table, computed with joins and aggregates.

Alternates two steps on the edge list until it no longer changes. The first
links every larger neighbour of a node to the smallest node it knows; the
second does the same for the smaller neighbours. Each component ends as a star
around its smallest node after a number of steps that grows with the logarithm
of its size, and no step makes more edges than it reads. Every step is written
to the working folder, so a lost executor repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelquant.session import cut_lineage


def _towards_min(edges: DataFrame) -> DataFrame:
    """Every neighbour of a node, and the node, linked to the smallest of them."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _towards_min(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Input edges point from the larger to the smaller node."""
    out = _towards_min(edges).select(F.explode(F.array(
        F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
        F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e"))
    return out.select("e.*").where("u <> v").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of one ordered type; direction, repeats, self
    links and links with a null end don't matter. Returns ``node`` and
    ``component``, the smallest node that can be reached. Nodes without a link
    to another node are left out; an empty link table gives an empty result.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        edges = cut_lineage(_small_star(_large_star(edges)), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
