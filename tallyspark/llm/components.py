"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``(node, root)`` for every node that ``links`` joins to another.

    ``root`` is the smallest node that can be reached. Each round hangs a
    node's larger neighbours, then its smaller ones, from its smallest
    neighbour, until every component is a star. The number of links never
    grows, and no step gathers a node's neighbours in one place: the smallest
    is a combined minimum and the rest is a join that adaptive execution can
    split. Each round is written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    pairs = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    state = _state(pairs)
    while True:
        pairs = _hang_smaller(_hang_larger(pairs)).checkpoint()
        before, state = state, _state(pairs)
        if state == before:
            roots = pairs.select(F.col("root").alias("node"), "root").distinct()
            return pairs.unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _hang_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.select("node", F.col("root").alias("near")).union(pairs.select("root", "node"))
    low = both.groupBy("node").agg(F.min("near").alias("low"))
    low = low.select("node", F.least("node", "low").alias("low"))
    return (
        both.join(low, "node")
        .where(F.col("near") > F.col("node"))
        .select(F.col("near").alias("node"), F.col("low").alias("root"))
        .distinct()
    )


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    low = pairs.groupBy("node").agg(F.min("root").alias("low"))
    moved = (
        pairs.join(low, "node")
        .where(F.col("root") != F.col("low"))
        .select(F.col("root").alias("node"), F.col("low").alias("root"))
    )
    return moved.union(low).distinct()
