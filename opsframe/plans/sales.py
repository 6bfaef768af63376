"""Sales analytics over the star schema: customers, orders, order lines and products.

A sales line is an order line joined to its order, its customer and its product. Price is
the product's retail price as money; quantity is the line quantity cut to a whole number.

Plan shape: lines are joined to products and orders and aggregated by customer key *before*
the customer table is joined, so the customer join sees one row per customer instead of one
per line. Spark's partial aggregation combines rows map-side, so a customer or product that
holds a large share of the lines never lands whole in one task. Join strategies are left to
adaptive execution, which broadcasts a side only when its measured size is under the
session's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.money import MONEY_SUM, plain_mean, to_money, with_tax
from opsframe.sources.tables import read_table


def line_facts(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One row per order line: ``custkey, p_name, price, quantity``."""
    lines = lineitem.select(
        "l_orderkey", "l_partkey", F.col("l_quantity").cast("int").alias("quantity")
    )
    products = part.select("p_partkey", "p_name", to_money("p_retailprice").alias("price"))
    heads = orders.select("o_orderkey", F.col("o_custkey").alias("custkey"))
    return (
        lines.join(products, lines.l_partkey == products.p_partkey)
        .join(heads, lines.l_orderkey == heads.o_orderkey)
        .select("custkey", "p_name", "price", "quantity")
    )


def _measures() -> list[Column]:
    return [
        F.sum(F.col("price") * F.col("quantity")).cast(MONEY_SUM).alias("total_cost"),
        plain_mean(F.col("price")).alias("mean_price"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    ]


def totals_by_customer(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame
) -> DataFrame:
    """Total cost, plain mean line price and total quantity per customer key."""
    per_key = line_facts(orders, lineitem, part).groupBy("custkey").agg(*_measures())
    names = customer.select("c_custkey", "c_name")
    return per_key.join(names, per_key.custkey == names.c_custkey).select(
        "c_custkey", "c_name", "total_cost", "mean_price", "total_quantity"
    )


def totals_by_customer_product(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame
) -> DataFrame:
    """Sum of price times quantity per customer key and product name, largest first."""
    per_key = (
        line_facts(orders, lineitem, part)
        .groupBy("custkey", "p_name")
        .agg(F.sum(F.col("price") * F.col("quantity")).cast(MONEY_SUM).alias("line_total"))
    )
    names = customer.select("c_custkey", "c_name")
    return (
        per_key.join(names, per_key.custkey == names.c_custkey)
        .select("c_custkey", "c_name", "p_name", "line_total")
        .orderBy(F.desc("line_total"), "c_custkey", "p_name")
    )


def totals_for_country(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    part: DataFrame,
    nation: DataFrame,
    country: str,
) -> DataFrame:
    """The three sales measures for one country; an unknown country gives no row.

    The country filter runs on the nation table first, so only that country's customers
    reach the order join. Grouping by the country name (not a global aggregate) is what makes
    an empty selection produce no row.
    """
    chosen = nation.filter(F.col("n_name") == F.lit(country)).select("n_nationkey", "n_name")
    buyers = customer.join(chosen, customer.c_nationkey == chosen.n_nationkey).select(
        F.col("c_custkey").alias("buyer"), F.col("n_name").alias("country")
    )
    # The country's orders are selected before the line join, so only their lines are read
    # past the scan.
    heads = orders.join(buyers, orders.o_custkey == buyers.buyer).select("o_orderkey", "country")
    lines = lineitem.select("l_orderkey", "l_partkey", F.col("l_quantity").cast("int").alias("quantity"))
    products = part.select("p_partkey", to_money("p_retailprice").alias("price"))
    return (
        lines.join(heads, lines.l_orderkey == heads.o_orderkey)
        .join(products, F.col("l_partkey") == products.p_partkey)
        .groupBy("country")
        .agg(*_measures())
    )


def prices_with_tax(part: DataFrame, rate: str = "0.07") -> DataFrame:
    """Each part's retail price as money and the price including tax."""
    price = to_money("p_retailprice")
    return part.select(
        "p_partkey", price.alias("price"), with_tax(price, rate).alias("price_with_tax")
    )


# Jobs over stored tables --------------------------------------------------------------


def _star(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, base_dir, t) for t in ("customer", "orders", "lineitem", "part"))


def customer_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: total cost, mean line price and total quantity for each customer."""
    return totals_by_customer(*_star(spark, base_dir))


def sales_by_customer_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of price times quantity per customer and product name, largest first."""
    return totals_by_customer_product(*_star(spark, base_dir))


def sales_by_country(spark: SparkSession, base_dir: str, country: str = "NATION_1") -> DataFrame:
    """The three sales measures for one country; an unknown country gives no row."""
    return totals_for_country(*_star(spark, base_dir), read_table(spark, base_dir, "nation"), country)


def price_with_tax(spark: SparkSession, base_dir: str, rate: str = "0.07") -> DataFrame:
    """Each part's retail price including sales tax, as money."""
    return prices_with_tax(read_table(spark, base_dir, "part"), rate)


# Reference SQL (DuckDB) ----------------------------------------------------------------

_LINES_SQL = """
WITH lines AS (
  SELECT o.o_custkey AS custkey, p.p_name,
         CAST(p.p_retailprice AS DECIMAL(19,4)) AS price,
         CAST(trunc(l.l_quantity) AS INTEGER) AS quantity
  FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN part p ON l.l_partkey = p.p_partkey
)
"""

CUSTOMER_SALES_TOTALS_SQL = _LINES_SQL + """
SELECT c.c_custkey, c.c_name,
       CAST(SUM(price * quantity) AS DECIMAL(38,4)) AS total_cost,
       CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS mean_price,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM lines JOIN customer c ON lines.custkey = c.c_custkey
GROUP BY c.c_custkey, c.c_name
"""

SALES_BY_CUSTOMER_PRODUCT_SQL = _LINES_SQL + """
SELECT c.c_custkey, c.c_name, lines.p_name,
       CAST(SUM(price * quantity) AS DECIMAL(38,4)) AS line_total
FROM lines JOIN customer c ON lines.custkey = c.c_custkey
GROUP BY c.c_custkey, c.c_name, lines.p_name
ORDER BY line_total DESC, c.c_custkey, lines.p_name
"""

SALES_BY_COUNTRY_SQL = _LINES_SQL + """
SELECT n.n_name AS country,
       CAST(SUM(price * quantity) AS DECIMAL(38,4)) AS total_cost,
       CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS mean_price,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM lines
JOIN customer c ON lines.custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE n.n_name = 'NATION_1'
GROUP BY n.n_name
"""

PRICE_WITH_TAX_SQL = """
SELECT p_partkey, CAST(p_retailprice AS DECIMAL(19,4)) AS price,
       CAST(round(CAST(p_retailprice AS DECIMAL(19,4)) * CAST(1.07 AS DECIMAL(10,6)), 4)
            AS DECIMAL(19,4)) AS price_with_tax
FROM part
"""
