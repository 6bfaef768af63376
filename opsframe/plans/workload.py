"""Workload reports from exported query statistics: costly query shapes and statements.

Statistics come from many servers, one row per cached statement. A statement's text is cut
from its batch by UTF-16 byte offsets. Top-k reports use ``orderBy().limit(k)``, which Spark
runs as a per-partition top-k followed by one small merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsframe.functions.text import one_line, utf16_slice
from opsframe.sources.tables import read_table

DISPLAY_CHARS = 512


def statement_text(stats: DataFrame) -> Column:
    return utf16_slice(F.col("batch_text"), F.col("statement_start_offset"), F.col("statement_end_offset"))


def ranked(top: DataFrame, order: list[Column]) -> Column:
    """Rank 1..k over an already limited top-k result (k rows, one small window)."""
    return F.row_number().over(Window.orderBy(*order)).alias("rank")


def avg_cpu_by_shape(stats: DataFrame, k: int = 5) -> DataFrame:
    per_hash = stats.withColumn("statement_text", statement_text(stats)).groupBy("query_hash").agg(
        F.sum("total_worker_time").alias("cpu"),
        F.sum("execution_count").alias("runs"),
        F.min("statement_text").alias("statement_text"),
    )
    avg = F.when(F.col("runs") == 0, F.lit(None)).otherwise(
        F.expr("cpu div nullif(runs, 0)")).cast("bigint")
    order = [F.desc_nulls_last("avg_cpu_time"), F.asc("query_hash")]
    top = per_hash.select("query_hash", avg.alias("avg_cpu_time"), "statement_text").orderBy(*order).limit(k)
    return top.select(ranked(top, order), "query_hash", "avg_cpu_time", "statement_text")


def top_total_cpu(stats: DataFrame, k: int = 50) -> DataFrame:
    order = [F.desc("total_worker_time"), F.asc("server_name"), F.asc("plan_handle"), F.asc("statement_start_offset")]
    return (
        stats.select("server_name", "plan_handle", "statement_start_offset", "total_worker_time", "batch_text")
        .orderBy(*order)
        .limit(k)
    )


def cpu_by_statement(stats: DataFrame) -> DataFrame:
    text = one_line(statement_text(stats), DISPLAY_CHARS)
    return (
        stats.withColumn("statement_text", text)
        .filter(F.col("statement_text").isNotNull())
        .groupBy("query_hash", "statement_text")
        .agg(
            F.sum("execution_count").alias("executions"),
            F.sum("total_worker_time").alias("total_worker_time"),
            F.sum("total_logical_reads").alias("total_logical_reads"),
            F.count_distinct("server_name").alias("servers"),
        )
    )


def active_requests(stats: DataFrame, k: int = 10) -> DataFrame:
    """Costliest cached requests by CPU, with the statement on one line, cut to 512 characters.

    Each row of the statistics export stands for one request seen on a server at sampling
    time; the costliest ``k`` by CPU are shown with elapsed time and reads.
    """
    order = [F.desc("cpu_time"), F.asc("server_name"), F.asc("plan_handle"), F.asc("statement_start_offset")]
    return (
        stats.select(
            "server_name", "plan_handle", "statement_start_offset", "query_hash",
            F.col("total_worker_time").alias("cpu_time"),
            F.col("total_elapsed_time").alias("elapsed_time"),
            F.col("total_logical_reads").alias("logical_reads"),
            one_line(statement_text(stats), DISPLAY_CHARS).alias("statement_text"),
        )
        .orderBy(*order)
        .limit(k)
    )


# Jobs over stored tables --------------------------------------------------------------


def _stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "query_stats")


def workload_avg_cpu(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top query shapes by average CPU per execution, with one example statement."""
    return avg_cpu_by_shape(_stats(spark, base_dir), k)


def workload_total_cpu(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Statements with the highest cumulative CPU, with plan handle and batch text."""
    return top_total_cpu(_stats(spark, base_dir), k)


def workload_statement_cpu(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU, reads and executions per distinct statement text across all servers."""
    return cpu_by_statement(_stats(spark, base_dir))


def workload_active(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Costliest cached requests by CPU with their statement on one line."""
    return active_requests(_stats(spark, base_dir), k)


# Reference SQL (DuckDB) ----------------------------------------------------------------
# DuckDB has no UTF-16 codec; character positions equal UTF-16 units for texts without
# characters outside the basic plane, which is what these statements hold.

_STMT_SQL = """
CASE WHEN statement_end_offset = -1
     THEN substr(batch_text, statement_start_offset // 2 + 1)
     ELSE substr(batch_text, statement_start_offset // 2 + 1,
                 statement_end_offset // 2 - statement_start_offset // 2 + 1) END
"""

WORKLOAD_AVG_CPU_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_cpu_time DESC NULLS LAST, query_hash) AS INTEGER) AS rank,
       query_hash, avg_cpu_time, statement_text
FROM (
  SELECT query_hash,
         CAST(sum(total_worker_time) // NULLIF(sum(execution_count), 0) AS BIGINT) AS avg_cpu_time,
         min({_STMT_SQL}) AS statement_text
  FROM query_stats GROUP BY query_hash
) ORDER BY avg_cpu_time DESC NULLS LAST, query_hash LIMIT 5
"""

WORKLOAD_TOTAL_CPU_SQL = """
SELECT server_name, plan_handle, statement_start_offset, total_worker_time, batch_text
FROM query_stats
ORDER BY total_worker_time DESC, server_name, plan_handle, statement_start_offset LIMIT 50
"""

WORKLOAD_STATEMENT_CPU_SQL = f"""
SELECT query_hash, statement_text, CAST(sum(execution_count) AS BIGINT) AS executions,
       CAST(sum(total_worker_time) AS BIGINT) AS total_worker_time,
       CAST(sum(total_logical_reads) AS BIGINT) AS total_logical_reads,
       COUNT(DISTINCT server_name) AS servers
FROM (SELECT *, substr(replace(replace({_STMT_SQL}, chr(13), ' '), chr(10), ' '), 1, 512) AS statement_text
      FROM query_stats)
WHERE statement_text IS NOT NULL
GROUP BY query_hash, statement_text
"""
