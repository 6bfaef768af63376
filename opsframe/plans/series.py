"""Daily test-count series: daily and cumulative positive rates, and running-total checks.

The series holds one published row per state and day (``report_date`` as ``yyyyMMdd``
text) with cumulative counts and daily increases. Repeated identical rows count once.
Percentages divide with ``try_divide``, so a zero or missing total gives NULL instead of an
error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.dates import from_yyyymmdd
from opsframe.sources.tables import read_table

DAILY_ORDERS = {
    "percent_positive": ["percent_positive"],
    "positive_increase": ["positive_increase"],
    "report_date": [],
}


def percent(part: Column, total: Column) -> Column:
    return F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)


def state_days(tests: DataFrame, state: str, since: str) -> DataFrame:
    """One row per report day of one state from ``since`` on, repeats removed."""
    return (
        tests.filter(F.col("state") == F.lit(state))
        .withColumn("day", from_yyyymmdd("report_date"))
        .filter(F.col("day") >= from_yyyymmdd(F.lit(since)))
        .dropDuplicates(["report_date", "state"])
    )


def daily_rates(tests: DataFrame, state: str, since: str, order: str = "percent_positive") -> DataFrame:
    if order not in DAILY_ORDERS:
        raise ValueError(f"order must be one of {sorted(DAILY_ORDERS)}")
    days = state_days(tests, state, since)
    out = days.select(
        F.col("day").alias("report_date"),
        "total_test_results_increase",
        "positive_increase",
        "negative_increase",
        percent(F.col("positive_increase"), F.col("total_test_results_increase")).alias("percent_positive"),
        percent(F.col("negative_increase"), F.col("total_test_results_increase")).alias("percent_negative"),
    )
    keys = [F.desc_nulls_last(c) for c in DAILY_ORDERS[order]] + [F.desc("report_date")]
    return out.orderBy(*keys)


def cumulative_rates(tests: DataFrame, state: str, since: str) -> DataFrame:
    days = state_days(tests, state, since)
    return days.select(
        F.col("day").alias("report_date"),
        "total_test_results",
        "positive",
        "negative",
        percent(F.col("positive"), F.col("total_test_results")).alias("percent_positive"),
        percent(F.col("negative"), F.col("total_test_results")).alias("percent_negative"),
    ).orderBy("report_date")


def test_totals(tests: DataFrame) -> DataFrame:
    """Latest cumulative counts and summed increases per state."""
    days = tests.dropDuplicates(["report_date", "state"]).withColumn("day", from_yyyymmdd("report_date"))
    per_state = days.groupBy("state").agg(
        F.max("day").alias("last_date"),
        F.max_by(F.struct("positive", "total_test_results"), F.col("day")).alias("_last"),
        F.sum("positive_increase").alias("sum_positive_increase"),
        F.sum("total_test_results_increase").alias("sum_total_increase"),
    )
    return per_state.select(
        "state",
        "last_date",
        F.col("_last.positive").alias("positive"),
        F.col("_last.total_test_results").alias("total_test_results"),
        "sum_positive_increase",
        "sum_total_increase",
        (F.col("_last.positive") - F.col("sum_positive_increase")).alias("positive_gap"),
    )


# Jobs over stored tables --------------------------------------------------------------


def daily_positive_rates(
    spark: SparkSession, base_dir: str, state: str = "AA00", since: str = "20200601",
    order: str = "percent_positive",
) -> DataFrame:
    """Each day's positive and negative share of that day's new tests, in percent."""
    return daily_rates(read_table(spark, base_dir, "daily_tests"), state, since, order)


def cumulative_positive_rates(
    spark: SparkSession, base_dir: str, state: str = "AA00", since: str = "20200601"
) -> DataFrame:
    """Positive and negative share of all tests so far, in percent, by date."""
    return cumulative_rates(read_table(spark, base_dir, "daily_tests"), state, since)


def state_test_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: latest published totals against the sum of daily increases."""
    return test_totals(read_table(spark, base_dir, "daily_tests"))


# Reference SQL (DuckDB) ----------------------------------------------------------------

_DAYS_SQL = """
WITH days AS (
  SELECT DISTINCT * FROM daily_tests
  WHERE state = 'AA00' AND strptime(report_date, '%Y%m%d')::DATE >= DATE '2020-06-01'
)
"""

DAILY_POSITIVE_RATES_SQL = _DAYS_SQL + """
SELECT strptime(report_date, '%Y%m%d')::DATE AS report_date, total_test_results_increase,
       positive_increase, negative_increase,
       positive_increase::DOUBLE / NULLIF(total_test_results_increase, 0)::DOUBLE * 100.0
         AS percent_positive,
       negative_increase::DOUBLE / NULLIF(total_test_results_increase, 0)::DOUBLE * 100.0
         AS percent_negative
FROM days ORDER BY percent_positive DESC NULLS LAST, report_date DESC
"""

CUMULATIVE_POSITIVE_RATES_SQL = _DAYS_SQL + """
SELECT strptime(report_date, '%Y%m%d')::DATE AS report_date, total_test_results, positive, negative,
       positive::DOUBLE / NULLIF(total_test_results, 0)::DOUBLE * 100.0 AS percent_positive,
       negative::DOUBLE / NULLIF(total_test_results, 0)::DOUBLE * 100.0 AS percent_negative
FROM days ORDER BY report_date
"""

STATE_TEST_TOTALS_SQL = """
WITH days AS (
  SELECT DISTINCT *, strptime(report_date, '%Y%m%d')::DATE AS day FROM daily_tests
)
SELECT state, max(day) AS last_date, arg_max(positive, day) AS positive,
       arg_max(total_test_results, day) AS total_test_results,
       CAST(sum(positive_increase) AS BIGINT) AS sum_positive_increase,
       CAST(sum(total_test_results_increase) AS BIGINT) AS sum_total_increase,
       arg_max(positive, day) - CAST(sum(positive_increase) AS BIGINT) AS positive_gap
FROM days GROUP BY state
"""
