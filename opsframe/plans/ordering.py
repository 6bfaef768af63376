"""Placing order requests: resolve names to ids, number new orders and customer links, and
report a status for every request.

A request names a customer and a product. A name shared by several rows resolves to the
lowest id. Requests whose customer or product does not resolve are rejected and create no
order. New order ids and link ids are dense and follow the request order, so a failed run
can simply be repeated from the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.operators.sequence import dense_number


def place(requests: DataFrame, customers: DataFrame, products: DataFrame,
          first_order_id: int = 1, first_link_id: int = 1) -> dict[str, DataFrame]:
    """``requests``: ``request_id, customer_name, product_name, quantity``.

    Returns ``status`` (one row per request), ``orders`` and ``links``.
    """
    cust = customers.groupBy(F.col("c_name").alias("customer_name")).agg(F.min("c_custkey").alias("customer_id"))
    prod = products.groupBy(F.col("p_name").alias("product_name")).agg(F.min("p_partkey").alias("product_id"))
    resolved = requests.join(cust, "customer_name", "left").join(prod, "product_name", "left")
    status = (
        F.when(F.col("customer_id").isNull() & F.col("product_id").isNull(), "unknown customer and product")
        .when(F.col("customer_id").isNull(), "unknown customer")
        .when(F.col("product_id").isNull(), "unknown product")
        .otherwise("placed")
    )
    with_status = resolved.withColumn("status", status)
    placed = dense_number(with_status.filter(F.col("status") == "placed"), ["request_id"], "_n")
    orders = placed.select(
        "request_id", (F.lit(first_order_id) + F.col("_n")).alias("order_id"), "customer_id", "product_id", "quantity")
    links = orders.select((F.lit(first_link_id) + F.col("order_id") - F.lit(first_order_id)).alias("link_id"),
                          "customer_id", "order_id")
    status_rows = with_status.join(orders.select("request_id", "order_id"), "request_id", "left").select(
        "request_id", "customer_name", "product_name", "quantity", "status", "order_id", "customer_id", "product_id")
    return {"status": status_rows, "orders": orders.drop("request_id"), "links": links}
