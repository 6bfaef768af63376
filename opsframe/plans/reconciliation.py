"""Checks before figures are published or plans are forced: order totals against their lines, and
queries that run under a worse plan than they could."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.sources.tables import read_table


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total does not agree with the sum of their lines, with the reason."""
    amount = F.coalesce("quantity", F.lit(0)).cast("decimal(10,0)") * F.col("unit_cost")
    sums = lines.groupBy("order_id").agg(F.sum(amount).cast("decimal(38,4)").alias("line_total"), F.count(F.lit(1)).alias("lines"))
    stored = orders.select("order_id", F.col("total_cost").alias("order_total"), F.lit(True).alias("stored"))
    status = (
        F.when(F.col("stored").isNull(), "no_order").when(F.col("lines").isNull(), "no_lines")
        .when(F.col("order_total").isNull(), "no_total").when(F.col("order_total") != F.col("line_total"), "differs")
    )
    return stored.join(sums, "order_id", "full_outer").withColumn("status", status).filter("status is not null").select(
        "order_id", "status", "order_total", "line_total",
        (F.col("order_total") - F.col("line_total")).cast("decimal(38,4)").alias("difference"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def regressions(stats: DataFrame) -> DataFrame:
    """Queries whose latest plan has a higher mean CPU per execution than their best one."""
    plans = stats.groupBy("server_name", "query_hash", "query_plan_hash").agg(
        F.sum("total_worker_time").alias("cpu"), F.sum("execution_count").alias("executions"), F.max("last_execution_time").alias("last"))
    plans = plans.filter("executions <> 0").withColumn("mean", F.col("cpu").cast("double") / F.col("executions").cast("double"))
    plan = F.struct("mean", "query_plan_hash", "executions")
    # Smallest mean first, then smallest hash; the current plan is the latest one before that order.
    latest = F.struct((-F.unix_micros(F.col("last").cast("timestamp"))).alias("age"), "mean", "query_plan_hash")
    best = plans.groupBy("server_name", "query_hash").agg(
        F.count(F.lit(1)).alias("plans"), F.min(plan).alias("good"), F.min_by(plan, latest).alias("current"))
    return best.filter("current.mean > good.mean").select(
        "server_name", "query_hash", "plans", F.col("current.query_plan_hash").alias("current_plan"), F.col("good.query_plan_hash").alias("good_plan"),
        F.col("current.mean").alias("current_cpu_us"), F.col("good.mean").alias("good_cpu_us"), F.col("current.executions").alias("current_executions"))


def order_total_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental orders whose total does not agree with their lines."""
    return order_totals(read_table(spark, base_dir, "rental_orders"), read_table(spark, base_dir, "rental_lines"))


def plan_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queries whose current plan costs more CPU than another of their plans."""
    return regressions(read_table(spark, base_dir, "query_stats"))


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH s AS (SELECT order_id, sum(coalesce(quantity, 0) * unit_cost) AS line_total, count(*) AS lines FROM rental_lines GROUP BY 1)
SELECT coalesce(o.order_id, s.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN s.order_id IS NULL THEN 'no_lines'
            WHEN o.total_cost IS NULL THEN 'no_total' ELSE 'differs' END AS status,
       o.total_cost AS order_total, CAST(line_total AS DECIMAL(38,4)) AS line_total,
       CAST(o.total_cost - line_total AS DECIMAL(38,4)) AS difference, coalesce(lines, 0) AS lines
FROM rental_orders o FULL OUTER JOIN s ON o.order_id = s.order_id
WHERE o.total_cost IS DISTINCT FROM line_total OR o.order_id IS NULL OR s.order_id IS NULL OR o.total_cost IS NULL
"""

PLAN_REGRESSIONS_SQL = """
WITH p AS (
  SELECT server_name, query_hash, query_plan_hash, sum(execution_count) AS n, max(last_execution_time) AS last,
         CAST(sum(total_worker_time) AS DOUBLE) / CAST(sum(execution_count) AS DOUBLE) AS mean
  FROM query_stats GROUP BY ALL HAVING sum(execution_count) <> 0
),
r AS (
  SELECT *, count(*) OVER q AS plans,
         row_number() OVER (PARTITION BY server_name, query_hash ORDER BY mean, query_plan_hash) AS good,
         row_number() OVER (PARTITION BY server_name, query_hash ORDER BY last DESC, mean, query_plan_hash) AS cur
  FROM p WINDOW q AS (PARTITION BY server_name, query_hash)
)
SELECT c.server_name, c.query_hash, c.plans, c.query_plan_hash AS current_plan, g.query_plan_hash AS good_plan,
       c.mean AS current_cpu_us, g.mean AS good_cpu_us, CAST(c.n AS BIGINT) AS current_executions
FROM r c JOIN r g ON c.server_name = g.server_name AND c.query_hash = g.query_hash
WHERE c.cur = 1 AND g.good = 1 AND c.mean > g.mean
"""
