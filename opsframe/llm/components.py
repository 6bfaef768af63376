"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked to over any number of steps.

    ``links`` has long columns ``a`` and ``b``. Each round ties every node's larger neighbours,
    then its smaller ones, to the smallest neighbour, until each component is one star. Neighbours
    are never gathered in a list, so a node may have any number of them.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _fingerprint(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        centre = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(centre, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = smaller.unionAll(centre.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        after = _fingerprint(edges)
        if after == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())
        before = after


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
