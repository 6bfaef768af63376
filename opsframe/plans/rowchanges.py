"""Bulk row changes on rental orders and feed landing tables, and pre-load constraint checks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.dates import ts
from opsframe.operators import dml
from opsframe.session import work_path
from opsframe.sources.tables import read_table

# Pre-load checks of the customer feeds: key, required columns and text length limits.
FEED_KEY = ("feed", "customer_id")
FEED_NOT_NULL = ("first_name", "last_name", "phone_number")
FEED_MAX_LEN = {"first_name": 50, "last_name": 50, "address_line1": 50}


def orders_update(
    spark: SparkSession, base_dir: str, cutoff: str = "2024-06-01 00:00:00",
    ship_time: str = "2024-12-31 12:00:00",
) -> DataFrame:
    """Ship unshipped orders placed before ``cutoff`` at ``ship_time``; other rows unchanged."""
    orders = read_table(spark, base_dir, "rental_orders")
    where = F.col("ship_date").isNull() & (F.col("order_date") < ts(cutoff))
    return dml.update_rows(orders, {"ship_date": ts(ship_time)}, where)


def orders_delete(spark: SparkSession, base_dir: str, cutoff: str = "2024-03-01 00:00:00") -> DataFrame:
    """Remove orders of an empty customer id or shipped before ``cutoff``; unknown stays."""
    orders = read_table(spark, base_dir, "rental_orders")
    return dml.delete_rows(orders, (F.col("customer_id") == "") | (F.col("ship_date") < ts(cutoff)))


def feed_truncate_reload(spark: SparkSession, base_dir: str, feed: str = "retail") -> DataFrame:
    """Landing table that held the previous full delivery, emptied and loaded with one feed."""
    feeds = read_table(spark, base_dir, "feed_customers")
    name = f"landing_feed_{uuid.uuid4().hex[:12]}"
    feeds.write.format("parquet").option("path", work_path(spark, "landing")).saveAsTable(name)
    return dml.truncate_reload(spark, name, feeds.filter(F.col("feed") == F.lit(feed)))


def feed_constraint_check(
    spark: SparkSession, base_dir: str, key: Sequence[str] = FEED_KEY,
    not_null: Sequence[str] = FEED_NOT_NULL, max_len: dict[str, int] | None = None,
) -> DataFrame:
    """Duplicate keys, missing required values and over-long text in the customer feeds.

    Violating rows are written to a quarantine dataset and the rest to a clean dataset
    before the report is returned.
    """
    feeds = read_table(spark, base_dir, "feed_customers")
    limits = FEED_MAX_LEN if max_len is None else max_len
    clean, bad = dml.quarantine(feeds, key, not_null, limits)
    folder = work_path(spark, "feed-checks")
    clean.write.parquet(f"{folder}/clean")
    bad.write.parquet(f"{folder}/quarantine")
    return dml.check_constraints(feeds, key, not_null, limits)


# Reference SQL (DuckDB) ----------------------------------------------------------------

ORDERS_UPDATE_SQL = """
SELECT order_id, customer_id, order_date,
       CASE WHEN ship_date IS NULL AND order_date < TIMESTAMP '2024-06-01 00:00:00'
            THEN TIMESTAMP '2024-12-31 12:00:00' ELSE ship_date END AS ship_date, total_cost
FROM rental_orders
"""

ORDERS_DELETE_SQL = """
SELECT * FROM rental_orders
WHERE NOT coalesce(customer_id = '' OR ship_date < TIMESTAMP '2024-03-01 00:00:00', false)
"""

FEED_TRUNCATE_RELOAD_SQL = "SELECT * FROM feed_customers WHERE feed = 'retail'"

FEED_CONSTRAINT_CHECK_SQL = """
SELECT 'duplicate_key' AS "check", 'feed,customer_id' AS "column",
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n FROM feed_customers GROUP BY feed, customer_id)
UNION ALL SELECT 'not_null', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM feed_customers
UNION ALL SELECT 'not_null', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM feed_customers
UNION ALL SELECT 'not_null', 'phone_number', count(*) FILTER (WHERE phone_number IS NULL) FROM feed_customers
UNION ALL SELECT 'max_length', 'first_name', count(*) FILTER (WHERE length(first_name) > 50) FROM feed_customers
UNION ALL SELECT 'max_length', 'last_name', count(*) FILTER (WHERE length(last_name) > 50) FROM feed_customers
UNION ALL SELECT 'max_length', 'address_line1', count(*) FILTER (WHERE length(address_line1) > 50) FROM feed_customers
"""
