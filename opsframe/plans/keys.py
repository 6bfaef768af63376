"""Surrogate keys: dense keys in a global order and one counter shared by several tables.

Both use ``dense_number``: range partitioning orders the rows, partition-local positions
come from ``monotonically_increasing_id`` and one small table of per-partition counts gives
each partition its offset. No step gathers the rows in one task, and the keys depend only on
the ordering columns, not on how the input happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators.sequence import dense_number
from opsframe.sources.tables import read_table


def dense_keys(df: DataFrame, order: Sequence[str], seed: int = 1, step: int = 1, out: str = "surrogate_key") -> DataFrame:
    """``seed + step * (position - 1)`` in the (unique) order of ``order``."""
    numbered = dense_number(df, order, "_position")
    return numbered.withColumn(out, F.lit(seed) + F.lit(step) * F.col("_position")).drop("_position")


def shared_numbers(sources: dict[str, DataFrame], start: int = 1) -> tuple[DataFrame, int]:
    """Number rows of several tables with one counter.

    Each input has columns ``source_id`` and ``at``; rows are ordered by ``at``, then source
    name, then ``source_id``. Returns the numbered rows and the next free value.
    """
    parts = [df.select(F.lit(name).alias("source"), "source_id", "at") for name, df in sources.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    numbered = dense_number(rows, ["at", "source", "source_id"], "_position")
    out = numbered.select("source", "source_id", (F.lit(start) + F.col("_position")).alias("seq_value"))
    return out, start + numbered.count()


def dense_order_keys(spark: SparkSession, base_dir: str, seed: int = 1, step: int = 1) -> DataFrame:
    """A dense surrogate key for every rental order, in order of date and id."""
    orders = read_table(spark, base_dir, "rental_orders").select("order_id", "order_date")
    return dense_keys(orders, ["order_date", "order_id"], seed, step).select("order_id", "surrogate_key")


def shared_sequence(spark: SparkSession, base_dir: str, start: int = 1) -> DataFrame:
    """Rental orders and report catalog items numbered by one shared counter."""
    return shared_sequence_with_next(spark, base_dir, start)[0]


def shared_sequence_with_next(spark: SparkSession, base_dir: str, start: int = 1) -> tuple[DataFrame, int]:
    """The shared-sequence numbering and the next free value."""
    orders = read_table(spark, base_dir, "rental_orders").select(
        F.col("order_id").alias("source_id"), F.col("order_date").alias("at"))
    items = read_table(spark, base_dir, "report_catalog").select(
        F.col("item_id").alias("source_id"), F.col("creation_date").alias("at"))
    return shared_numbers({"rental_orders": orders, "report_catalog": items}, start)


# Reference SQL (DuckDB) ----------------------------------------------------------------

DENSE_ORDER_KEYS_SQL = """
SELECT order_id, 1 + (row_number() OVER (ORDER BY order_date, order_id) - 1) AS surrogate_key
FROM rental_orders
"""

SHARED_SEQUENCE_SQL = """
WITH rows AS (
  SELECT 'rental_orders' AS source, order_id AS source_id, order_date AS "at" FROM rental_orders
  UNION ALL
  SELECT 'report_catalog', item_id, creation_date FROM report_catalog
)
SELECT source, source_id, row_number() OVER (ORDER BY "at", source, source_id) AS seq_value FROM rows
"""
