"""Range partitions (range-right), storage tiers and partition maintenance.

Bounds are a short, ascending list held on the driver. A row's partition number is
``1 + (number of bounds <= value)``, so a boundary belongs to the range on its right and a
NULL value goes to range 1. The number is a plain column expression (one comparison per
bound) that stays inside whole-stage code generation; partitioned writes store one folder
per number, so later filters on the number prune folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_bounds(bounds: Sequence[str]) -> list[str]:
    parsed = [dt.date.fromisoformat(b) if len(b) == 10 else dt.datetime.fromisoformat(b) for b in bounds]
    if any(a >= b for a, b in zip(parsed, parsed[1:])):
        raise ValueError("bounds must be strictly ascending")
    return list(bounds)


def _lit(bound: str) -> Column:
    return F.lit(bound).cast("timestamp_ntz")


def partition_number(col: Column, bounds: Sequence[str]) -> Column:
    """``1 + count(bounds <= col)``; NULL goes to range 1."""
    out = F.lit(1)
    for b in bounds:
        out = out + F.when(col >= _lit(b), 1).otherwise(0)
    return out.cast("int")


def ranges_covering(bounds: Sequence[str], lo: str, hi: str) -> list[int]:
    """Numbers of the ranges that can hold values in ``[lo, hi]``."""
    def number(v: str) -> int:
        return 1 + sum(1 for b in bounds if parse_bound(b) <= parse_bound(v))

    return list(range(number(lo), number(hi) + 1))


def parse_bound(v: str) -> dt.datetime:
    d = dt.datetime.fromisoformat(v)
    return d if isinstance(d, dt.datetime) else dt.datetime.combine(d, dt.time())


def range_table(spark, bounds: Sequence[str], labels: Sequence[str] | None = None):
    """One row per range: number, lower bound (NULL for 1), upper bound (NULL for the last)."""
    n = len(bounds) + 1
    labels = list(labels) if labels is not None else [None] * n
    if len(labels) != n:
        raise ValueError(f"need {n} labels, got {len(labels)}")
    rows = [
        (i + 1, bounds[i - 1] if i > 0 else None, bounds[i] if i < len(bounds) else None, labels[i])
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, "partition_number int, lo string, hi string, label string")
    return df.select(
        "partition_number", F.col("lo").cast("timestamp_ntz").alias("lower_bound"),
        F.col("hi").cast("timestamp_ntz").alias("upper_bound"), "label",
    )


def rows_text(count: Column) -> Column:
    """Row count with thousands separators; 0 shows as an empty string (pattern ``#,###``)."""
    return F.when(count == 0, F.lit("")).otherwise(F.format_number(count, 0))


def partition_counts(df: DataFrame, col: str, bounds: Sequence[str], labels: Sequence[str]) -> DataFrame:
    counts = df.groupBy(partition_number(F.col(col), bounds).alias("partition_number")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    # The range table has len(bounds) + 1 rows, fixed by the parameter.
    ranges = F.broadcast(range_table(df.sparkSession, bounds, labels))
    return ranges.join(counts, "partition_number", "left").select(
        "partition_number", "lower_bound", "upper_bound", "label",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    ).withColumn("rows_text", rows_text(F.col("row_count"))).orderBy("partition_number")


def split_numbers(number: Column, value: Column, bounds: Sequence[str], at: str) -> Column:
    """Renumber after adding bound ``at``: only the split range compares values again."""
    if at in bounds:
        raise ValueError(f"{at} is already a bound")
    new_bounds = sorted([*bounds, at], key=parse_bound)
    k = new_bounds.index(at)  # ranges 1..k keep their number; range k+1 is split
    split = k + 1
    return (
        F.when(number < split, number)
        .when(number > split, number + 1)
        .otherwise(partition_number(value, new_bounds))
        .cast("int")
    )


def merge_numbers(number: Column, bounds: Sequence[str], at: str) -> Column:
    """Renumber after removing bound ``at``: the range starting at ``at`` joins the one before."""
    if at not in bounds:
        raise ValueError(f"{at} is not a bound")
    start = bounds.index(at) + 2  # number of the range that starts at ``at``
    return F.when(number >= start, number - 1).otherwise(number).cast("int")


def check_partition(bounds: Sequence[str], n: int) -> None:
    if not 1 <= n <= len(bounds) + 1:
        raise ValueError(f"partition {n} does not exist; valid numbers are 1..{len(bounds) + 1}")
