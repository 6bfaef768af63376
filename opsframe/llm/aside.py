"""Columns that an operator does not use, carried along under neutral names.

So the names of an operator's own results never clash with those of the input, whatever these are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(column: str) -> Column:
    """The column of exactly this name, which may hold blanks and dots."""
    return F.col("`" + column.replace("`", "``") + "`")


def set_aside(rows: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in the struct ``rest``."""
    others = [column for column in rows.columns if column not in used]
    return rows.select(*map(named, used), F.struct(F.lit(0).alias("c"), *[named(column).alias(f"c{k}") for k, column in enumerate(others)]).alias("rest"))


def put_back(columns: list[str], *used: str) -> list[Column]:
    """All ``columns`` of a table from which ``set_aside`` was made, in their order."""
    others = [column for column in columns if column not in used]
    return [named(column) if column in used else F.col(f"rest.c{others.index(column)}").alias(column) for column in columns]
