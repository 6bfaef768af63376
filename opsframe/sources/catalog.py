"""Named relations in the session catalog: views, temporary views and SQL functions.

A view stores a query and evaluates it on each read; a temporary view names a DataFrame
for SQL in the same session, a global temporary view for other sessions of the same
application. SQL functions make the sales measures callable from plain SQL: a scalar
function for the price with tax and a table function returning one country's measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_view(spark: SparkSession, name: str, query: str, temporary: bool = False) -> DataFrame:
    """A stored (catalog) view over catalog tables, or a temporary view for this session.

    A stored view may only read stored tables and views, not temporary ones.
    """
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {name} AS {query}")
    return spark.table(name)


def name_dataframe(df: DataFrame, name: str, scope: str = "session") -> DataFrame:
    """Register ``df`` as a temporary view for this session or, with ``global``, the app."""
    if scope == "global":
        df.createOrReplaceGlobalTempView(name)
        return df.sparkSession.table(f"global_temp.{name}")
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_sales_functions(spark: SparkSession, default_rate: str = "0.07") -> None:
    """``price_with_tax(price[, rate])`` and ``sales_by_country(country)`` for SQL users.

    The table function reads the temporary views ``customer``, ``orders``, ``lineitem``,
    ``part`` and ``nation``, which the caller registers first.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION price_with_tax(price DECIMAL(19,4),
                                                            rate DECIMAL(10,6) DEFAULT {default_rate})
        RETURNS DECIMAL(19,4)
        RETURN CAST(round(price * (1 + rate), 4) AS DECIMAL(19,4))
    """)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION sales_by_country(code STRING)
        RETURNS TABLE (country STRING, total_cost DECIMAL(38,4), mean_price DOUBLE, total_quantity BIGINT)
        RETURN
          SELECT n.n_name,
                 CAST(sum(CAST(p.p_retailprice AS DECIMAL(19,4)) * CAST(l.l_quantity AS INT)) AS DECIMAL(38,4)),
                 CAST(sum(CAST(p.p_retailprice AS DECIMAL(19,4))) AS DOUBLE) / count(p.p_retailprice),
                 CAST(sum(CAST(l.l_quantity AS INT)) AS BIGINT)
          FROM lineitem l
          JOIN orders o ON l.l_orderkey = o.o_orderkey
          JOIN customer c ON o.o_custkey = c.c_custkey
          JOIN nation n ON c.c_nationkey = n.n_nationkey
          JOIN part p ON l.l_partkey = p.p_partkey
          WHERE n.n_name = code
          GROUP BY n.n_name
    """)
