"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import stored


def component_labels(pairs: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node reachable from each node of ``pairs (a, b)``.

    Every node is hung below the smallest neighbour that it or its neighbours
    know, from both ends in turn, until each component is a star around its
    smallest node.  The number of rounds grows with the logarithm of a
    component's size, and the number of links never grows.
    """
    links = stored(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        links = stored(_to_smallest_lower(_to_smallest_any(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Number and digest of the links, equal for equal sets of links."""
    digest = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(digest),
                           F.sum(F.pmod(digest, F.lit(1 << 31)))).first())


def _to_smallest_any(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node below the smallest node next to it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _to_smallest_lower(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours below the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = (links.join(least, "a").where("b <> least")
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
