from decimal import Decimal

import pytest
from pyspark.sql import types as T

from opsframe.plans import sales
from tests.oracle import assert_matches


@pytest.mark.parametrize(
    "job, sql, order",
    [
        (sales.customer_sales_totals, sales.CUSTOMER_SALES_TOTALS_SQL, None),
        (sales.sales_by_customer_product, sales.SALES_BY_CUSTOMER_PRODUCT_SQL, ["line_total"]),
        (sales.sales_by_country, sales.SALES_BY_COUNTRY_SQL, None),
        (sales.price_with_tax, sales.PRICE_WITH_TAX_SQL, None),
    ],
)
def test_sales_jobs_match_reference_sql(spark, sf001, job, sql, order):
    assert assert_matches(job(spark, sf001), sf001, sql, order) > 0


def _star(spark):
    customer = spark.createDataFrame(
        [(1, "Ann", 0), (2, "Bo", 0), (3, "Cy", 1), (4, "Ann", 1)],
        "c_custkey long, c_name string, c_nationkey int",
    )
    orders = spark.createDataFrame(
        [(10, 1), (11, 1), (12, 1), (20, 2), (21, 2), (22, 2), (30, 3), (31, 3), (32, 3)],
        "o_orderkey long, o_custkey long",
    )
    part = spark.createDataFrame(
        [(1000, "A", 99.99), (1001, "B", 125.0), (1002, "C", 89.99), (1003, "D", 75.0)],
        "p_partkey long, p_name string, p_retailprice double",
    )
    lineitem = spark.createDataFrame(
        [(10, 1000, 1.0), (11, 1000, 2.0), (12, 1001, 2.9), (20, 1002, 2.0), (21, 1002, 2.0),
         (22, 1001, 1.0), (30, 1002, 1.0), (31, 1001, 3.0), (32, 1003, 7.0)],
        "l_orderkey long, l_partkey long, l_quantity double",
    )
    nation = spark.createDataFrame([(0, "USA"), (1, "UK")], "n_nationkey int, n_name string")
    return customer, orders, lineitem, part, nation


def test_customer_totals_small_case(spark):
    customer, orders, lineitem, part, _ = _star(spark)
    got = {r.c_custkey: r for r in sales.totals_by_customer(customer, orders, lineitem, part).collect()}
    assert set(got) == {1, 2, 3}  # customer 4 (a namesake of 1) has no lines
    assert got[1].total_cost == Decimal("549.9700")
    assert round(got[1].mean_price, 4) == 108.3267
    assert got[1].total_quantity == 5  # 2.9 is cut to 2
    assert got[3].total_cost == Decimal("989.9900") and got[3].total_quantity == 11


def test_country_totals_and_unknown_country(spark):
    customer, orders, lineitem, part, nation = _star(spark)
    usa = sales.totals_for_country(customer, orders, lineitem, part, nation, "USA").collect()
    assert len(usa) == 1
    assert usa[0].total_cost == Decimal("1034.9300")
    assert round(usa[0].mean_price, 4) == 104.9933 and usa[0].total_quantity == 10
    assert sales.totals_for_country(customer, orders, lineitem, part, nation, "Atlantis").count() == 0


def test_price_with_tax_rounds_half_up(spark):
    part = spark.createDataFrame(
        [(1, 99.99), (2, 75.0), (3, None)], "p_partkey long, p_retailprice double"
    )
    rows = {r.p_partkey: r.price_with_tax for r in sales.prices_with_tax(part).collect()}
    assert rows == {1: Decimal("106.9893"), 2: Decimal("80.2500"), 3: None}
    assert sales.prices_with_tax(part).schema["price_with_tax"].dataType == T.DecimalType(19, 4)
