"""Joins with a chosen physical strategy.

Spark picks join strategies itself (and adaptive execution revises them with measured
sizes); a hint only pins one when the caller knows better, e.g. that a side is small by
construction. Every strategy returns the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")


def join_with_strategy(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                       strategy: str | None = None) -> DataFrame:
    """Equi-join on ``on``; ``strategy`` hints the right side (None lets Spark choose).

    ``broadcast`` should only be used for a side whose size is bounded by construction.
    """
    if strategy is not None and strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    hinted = right.hint(strategy) if strategy else right
    return left.join(hinted, list(on), how)
