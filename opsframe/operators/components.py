"""Everything that is linked directly or through others, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.session import ensure_checkpoint_dir


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest one of the node and its neighbours."""
    seen = edges.union(edges.select("b", "a"))
    nearest = seen.groupBy("a").agg(F.min("b").alias("top")).select("a", F.least("a", "top").alias("top"))
    return seen.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of these."""
    nearest = edges.groupBy("a").agg(F.min("b").alias("top"))
    others = edges.join(nearest, "a").filter("b > top").select("b", "top")
    return nearest.union(others).toDF("a", "b").distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """``id`` and ``smallest``, the smallest id that it is linked to over any number of steps.

    ``links`` has two columns of one type that can be ordered. Links of an id to itself and those with
    a null count for nothing; ids that are in no other link are not in the result. Every round
    rewrites links only, never gathers the neighbours of a node, and shortens chains of any length,
    so few rounds are needed. Each is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").filter("a <> b")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        tied = _tie_smaller(_tie_larger(edges)).checkpoint()
        if tied.count() == edges.count() and tied.join(edges, ["a", "b"], "left_anti").isEmpty():
            return tied.union(tied.select("b", "b").distinct()).toDF("id", "smallest")
        edges = tied
