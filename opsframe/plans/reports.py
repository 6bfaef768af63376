"""Report-server usage: run counts by day, hour, user and report, performance and catalog URLs.

A run is a row of the run log; rows with equal ``log_entry_id`` are redelivered copies and
count once. Counts are always taken on the run log first and only then joined to the
catalog, so the catalog join sees one row per report (or report and user) instead of one
per run; a report that holds a large share of all runs is combined map-side by Spark's
partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsframe.functions.dates import us_day_text
from opsframe.operators.sequence import running_by_key
from opsframe.sources.tables import read_table

# Execution-source codes of the run log and their names.
SOURCE_NAMES = [
    (1, "live"), (2, "cache"), (3, "snapshot"), (4, "history"), (5, "ad hoc"), (6, "session"),
    (7, "extension"),
]
# Catalog item types that are reports (report, linked report).
REPORT_TYPES = (2, 4)
SUCCESS = "rsSuccess"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Each run once. Copies are equal, so filters belong before this shuffle."""
    return runs.dropDuplicates(["log_entry_id"])


def user_key(col: str = "user_name") -> Column:
    return F.lower(F.col(col))


def exclude_users(runs: DataFrame, users: Sequence[str]) -> DataFrame:
    """Leave out the listed users (ignoring case) and, when the list is non-empty, NULL users."""
    if not users:
        return runs
    return runs.filter(user_key().isNotNull() & ~user_key().isin(*[u.lower() for u in users]))


def catalog_names(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("item_id").alias("report_id"), "name")


def count(alias: str = "run_count") -> Column:
    return F.count(F.lit(1)).alias(alias)


def runs_by_day(runs: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    days = distinct_runs(exclude_users(runs, exclude)).groupBy(F.to_date("time_start").alias("run_date"))
    return days.agg(count()).select(us_day_text(F.col("run_date")).alias("run_day"), "run_date", "run_count").orderBy("run_date")


def runs_by_hour(runs: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    hours = distinct_runs(exclude_users(runs, exclude)).groupBy(F.hour("time_start").alias("hour"))
    return hours.agg(count()).orderBy("hour")


def runs_by_user_report(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    per_id = distinct_runs(runs).groupBy(user_key().alias("user_name"), "report_id").agg(count("n"))
    joined = per_id.join(catalog_names(catalog), "report_id")
    return joined.groupBy("user_name", "name").agg(F.sum("n").alias("run_count")).orderBy("user_name", "name")


def runs_by_report(runs: DataFrame, catalog: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    per_id = distinct_runs(exclude_users(runs, exclude)).groupBy("report_id").agg(count("n"))
    joined = per_id.join(catalog_names(catalog), "report_id")
    return joined.groupBy("name").agg(F.sum("n").alias("run_count")).orderBy(F.desc("run_count"), "name")


def last_run(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest start per report name; copies do not change a maximum, so no dedup is needed."""
    per_id = runs.groupBy("report_id").agg(F.max("time_start").alias("t"))
    joined = per_id.join(catalog_names(catalog), "report_id")
    return joined.groupBy("name").agg(F.max("t").alias("last_time_start")).orderBy("name")


def run_detail(
    runs: DataFrame, catalog: DataFrame, user: str | None = None, path_pattern: str | None = None
) -> DataFrame:
    chosen = runs if user is None else runs.filter(user_key() == F.lit(user.lower()))
    items = catalog.select(F.col("item_id").alias("report_id"), "name", "path")
    if path_pattern is not None:
        items = items.filter(F.lower(F.col("path")).like(path_pattern.lower()))
    return (
        distinct_runs(chosen.join(items, "report_id"))
        .select("log_entry_id", "user_name", "name", "time_start", "time_end", "parameters", "source")
        .orderBy(F.desc("time_start"), "log_entry_id")
    )


def source_counts(runs: DataFrame) -> DataFrame:
    """Runs per source code; every known code shows, unknown codes get a NULL name."""
    spark = runs.sparkSession
    names = spark.createDataFrame(SOURCE_NAMES, "source int, source_name string")
    counts = distinct_runs(runs).groupBy("source").agg(count())
    # The name list has a fixed size of seven rows.
    return (
        counts.join(F.broadcast(names), "source", "full_outer")
        .select("source", "source_name", F.coalesce("run_count", F.lit(0)).alias("run_count"))
        .orderBy("source")
    )


def top_users(runs: DataFrame, k: int = 10) -> DataFrame:
    per_user = (
        distinct_runs(runs).filter(F.col("user_name").isNotNull())
        .groupBy(user_key().alias("user_name")).agg(count())
    )
    top = per_user.orderBy(F.desc("run_count"), "user_name").limit(k)
    # k rows at most: a single ordered window over them is small.
    rank = F.row_number().over(Window.orderBy(F.desc("run_count"), "user_name"))
    return top.select(rank.alias("rank"), "user_name", "run_count")


def performance(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    # Means are an exact integer sum divided once, so they do not depend on summation order.
    micros = F.timestamp_diff("MICROSECOND", F.col("time_start"), F.col("time_end"))
    per_id = distinct_runs(runs).groupBy("report_id").agg(
        count("runs"),
        F.count_if(F.col("status") != SUCCESS).alias("failed_runs"),
        (F.try_divide(F.sum(micros).cast("double"), F.count(micros).cast("double")) / F.lit(1e6))
        .alias("mean_seconds"),
        (F.max(micros).cast("double") / F.lit(1e6)).alias("max_seconds"),
        F.try_divide(F.sum("time_data_retrieval").cast("double"),
                     F.count("time_data_retrieval").cast("double")).alias("mean_retrieval_ms"),
    )
    items = catalog.select(F.col("item_id").alias("report_id"), "path")
    return per_id.join(items, "report_id").select(
        F.col("report_id").alias("item_id"), "path", "runs", "failed_runs", "mean_seconds",
        "max_seconds", "mean_retrieval_ms",
    )


def hour_grid(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs of every report in every hour 0-23, zeros included."""
    grid = catalog.filter(F.col("type").isin(*REPORT_TYPES)).select(
        "item_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    counts = distinct_runs(runs).groupBy(
        F.col("report_id").alias("item_id"), F.hour("time_start").alias("hour")
    ).agg(count())
    return grid.join(counts, ["item_id", "hour"], "left").select(
        "item_id", "hour", F.coalesce("run_count", F.lit(0)).alias("run_count")
    )


def catalog_urls(catalog: DataFrame, base_url: str) -> DataFrame:
    path = F.col("path")
    after_first = "substring(path, locate('/', path) + 1)"
    folder = F.expr(
        f"CASE WHEN locate('/', {after_first}) > 0 "
        f"THEN substring({after_first}, 1, locate('/', {after_first}) - 1) "
        "ELSE substring(path, 2) END"
    )
    return catalog.filter(
        ~F.col("type").isin(1, 5)
        & ~path.isin("/Data Sources", " ")
        & (F.col("name") != "Reports Catalog")
    ).select(
        "item_id", "name", "creation_date", "modified_date", "execution_time",
        folder.alias("folder_path"),
        F.concat(F.lit(base_url), F.lit("%2f"), F.expr("substring(path, 2)")).alias("report_url"),
    )


# Jobs over stored tables --------------------------------------------------------------

# Service accounts left out by the per-day, per-hour and per-report counts by default.
SERVICE_ACCOUNTS = ("CORP\\svc_reporting", "CORP\\svc_cache_refresh", "NT AUTHORITY\\SYSTEM")
DEFAULT_BASE_URL = "http://reports.example.com/Reports/Pages/Report.aspx?ItemPath="


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_runs")


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_catalog")


def report_runs_by_day(spark: SparkSession, base_dir: str, exclude=SERVICE_ACCOUNTS) -> DataFrame:
    """Runs per calendar day, without service accounts."""
    return runs_by_day(_runs(spark, base_dir), exclude)


def report_runs_by_hour(spark: SparkSession, base_dir: str, exclude=SERVICE_ACCOUNTS) -> DataFrame:
    """Runs per hour of day, without service accounts."""
    return runs_by_hour(_runs(spark, base_dir), exclude)


def report_runs_by_user_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of each report by each user."""
    return runs_by_user_report(_runs(spark, base_dir), _catalog(spark, base_dir))


def report_runs_by_report(spark: SparkSession, base_dir: str, exclude=SERVICE_ACCOUNTS) -> DataFrame:
    """Reports ranked by number of runs, without service accounts."""
    return runs_by_report(_runs(spark, base_dir), _catalog(spark, base_dir), exclude)


def concurrency(runs: DataFrame) -> DataFrame:
    """Per server instance and hour in which a run started: ``runs_started``, the most runs at one
    moment (``peak_runs``) and the first such moment (``peak_at``).

    Starts and ends are added up for each moment first. The number of running runs is then a running
    sum that carries over ranges of time, so long runs from earlier hours count and no task holds a
    whole instance.
    """
    done = runs.filter(F.col("time_end") > F.col("time_start")).select("log_entry_id", "instance_name", "time_start", "time_end").distinct()
    edges = done.select("instance_name", F.explode(F.array(
        F.struct(F.col("time_start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("time_end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))).alias("edge"))
    moments = edges.groupBy("instance_name", F.col("edge.at").alias("at")).agg(F.sum("edge.change").alias("change"), F.sum("edge.started").alias("started"))
    counted = running_by_key(moments, ["instance_name"], "at", {"running": ("sum", F.col("change"))})
    # What runs when an hour begins is what ran after the last change before it.
    hour = F.date_trunc("HOUR", "at").cast("timestamp_ntz")
    hours = counted.groupBy("instance_name", hour.alias("hour_start")).agg(
        F.sum("started").alias("runs_started"), F.min(F.struct((-F.col("running")).alias("runs"), "at")).alias("peak"),
        F.min_by(F.struct("at", (F.col("running") - F.col("change")).alias("before")), "at").alias("first"))
    # The hour's first moment has no change of its own unless it is the first one.
    begins = F.when(F.col("first.at") > F.col("hour_start"), F.struct((-F.col("first.before")).alias("runs"), F.col("hour_start").alias("at")))
    return hours.filter("runs_started > 0").withColumn("top", F.least(begins, "peak")).select(
        "instance_name", "hour_start", "runs_started", (-F.col("top.runs")).alias("peak_runs"), F.col("top.at").alias("peak_at"))


def report_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most report runs at the same moment, per report server instance and hour, to size the servers."""
    return concurrency(read_table(spark, base_dir, "report_runs"))


def latest_runs(catalog: DataFrame, runs: DataFrame, k: int) -> DataFrame:
    """Every report with its ``k`` latest runs, numbered by ``recency``; one row with recency 0 if it never ran.

    The runs are a lateral subquery of each report, which Spark turns into a ranked join that keeps
    ``k`` rows of a report in each task before any are shuffled.
    """
    reports = catalog.filter(F.col("type").isin(*REPORT_TYPES)).select("item_id", "path")
    seconds = (F.timestamp_diff("MICROSECOND", "time_start", "time_end") / F.lit(1_000_000.0)).alias("seconds")
    single = runs.select("log_entry_id", "report_id", "time_start", "status", "user_name", seconds).distinct()
    latest = [F.desc("time_start"), F.desc("log_entry_id")]
    own = single.filter(F.col("report_id") == F.col("item_id").outer()).orderBy(*latest).limit(k).select(
        "log_entry_id", "time_start", "status", "user_name", "seconds")
    recency = F.row_number().over(Window.partitionBy("item_id").orderBy(*latest))
    found = reports.lateralJoin(own, how="left").withColumn("recency", F.when(F.col("log_entry_id").isNull(), 0).otherwise(recency))
    return found.select("item_id", "path", "recency", "log_entry_id", "time_start", "status", "user_name", "seconds")


def latest_report_runs(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The latest runs of every report with their outcome; reports that never ran have one row."""
    return latest_runs(read_table(spark, base_dir, "report_catalog"), read_table(spark, base_dir, "report_runs"), k)


def report_last_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest start time of each report that has run, by report name."""
    return last_run(_runs(spark, base_dir), _catalog(spark, base_dir))


def report_run_detail(
    spark: SparkSession, base_dir: str, user: str | None = None, path_pattern: str | None = None
) -> DataFrame:
    """Single runs with user, report, times, parameters and source, newest first."""
    return run_detail(_runs(spark, base_dir), _catalog(spark, base_dir), user, path_pattern)


def report_source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per execution source, every known source shown."""
    return source_counts(_runs(spark, base_dir))


def top_report_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most report runs."""
    return top_users(_runs(spark, base_dir), k)


def report_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report: runs, failed runs, mean and longest duration, mean retrieval time."""
    return performance(_runs(spark, base_dir), _catalog(spark, base_dir))


def report_hour_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of every report in every hour of the day, zeros included."""
    return hour_grid(_runs(spark, base_dir), _catalog(spark, base_dir))


def report_catalog_urls(spark: SparkSession, base_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Catalog items with their top folder and browse URL, housekeeping entries excluded."""
    return catalog_urls(_catalog(spark, base_dir), base_url)


# Reference SQL (DuckDB) ----------------------------------------------------------------

_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT ON (log_entry_id) * FROM report_runs),
kept AS (
  SELECT * FROM runs WHERE user_name IS NOT NULL
    AND lower(user_name) NOT IN ('corp\\svc_reporting', 'corp\\svc_cache_refresh', 'nt authority\\system')
)
"""

REPORT_RUNS_BY_DAY_SQL = _RUNS_SQL + """
SELECT strftime(CAST(time_start AS DATE), '%m/%d/%Y') AS run_day, CAST(time_start AS DATE) AS run_date,
       COUNT(*) AS run_count
FROM kept GROUP BY 1, 2 ORDER BY run_date
"""

REPORT_RUNS_BY_HOUR_SQL = _RUNS_SQL + """
SELECT CAST(hour(time_start) AS INTEGER) AS hour, COUNT(*) AS run_count FROM kept GROUP BY 1 ORDER BY 1
"""

REPORT_RUNS_BY_USER_REPORT_SQL = _RUNS_SQL + """
SELECT lower(r.user_name) AS user_name, c.name, COUNT(*) AS run_count
FROM runs r JOIN report_catalog c ON r.report_id = c.item_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

REPORT_RUNS_BY_REPORT_SQL = _RUNS_SQL + """
SELECT c.name, COUNT(*) AS run_count FROM kept r JOIN report_catalog c ON r.report_id = c.item_id
GROUP BY 1 ORDER BY run_count DESC, name
"""

REPORT_LAST_RUN_SQL = """
SELECT c.name, max(r.time_start) AS last_time_start
FROM report_runs r JOIN report_catalog c ON r.report_id = c.item_id GROUP BY 1 ORDER BY 1
"""

REPORT_RUN_DETAIL_SQL = _RUNS_SQL + """
SELECT r.log_entry_id, r.user_name, c.name, r.time_start, r.time_end, r.parameters, r.source
FROM runs r JOIN report_catalog c ON r.report_id = c.item_id
ORDER BY r.time_start DESC, r.log_entry_id
"""

REPORT_SOURCE_COUNTS_SQL = _RUNS_SQL + """
, names(source, source_name) AS (VALUES (1, 'live'), (2, 'cache'), (3, 'snapshot'), (4, 'history'),
  (5, 'ad hoc'), (6, 'session'), (7, 'extension'))
SELECT coalesce(n.source, c.source) AS source, n.source_name, coalesce(c.run_count, 0) AS run_count
FROM names n FULL OUTER JOIN (SELECT source, COUNT(*) AS run_count FROM runs GROUP BY 1) c
  ON n.source = c.source
ORDER BY 1
"""

TOP_REPORT_USERS_SQL = _RUNS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY run_count DESC, user_name) AS INTEGER) AS rank, user_name, run_count
FROM (SELECT lower(user_name) AS user_name, COUNT(*) AS run_count FROM runs
      WHERE user_name IS NOT NULL GROUP BY 1)
ORDER BY run_count DESC, user_name LIMIT 10
"""

REPORT_PERFORMANCE_SQL = _RUNS_SQL + """
SELECT c.item_id, c.path, COUNT(*) AS runs, COUNT(*) FILTER (WHERE r.status <> 'rsSuccess') AS failed_runs,
       CAST(sum(epoch_us(r.time_end) - epoch_us(r.time_start)) AS DOUBLE)
         / NULLIF(count(r.time_end), 0) / 1e6 AS mean_seconds,
       CAST(max(epoch_us(r.time_end) - epoch_us(r.time_start)) AS DOUBLE) / 1e6 AS max_seconds,
       CAST(sum(r.time_data_retrieval) AS DOUBLE) / NULLIF(count(r.time_data_retrieval), 0)
         AS mean_retrieval_ms
FROM runs r JOIN report_catalog c ON r.report_id = c.item_id GROUP BY 1, 2
"""

REPORT_HOUR_GRID_SQL = _RUNS_SQL + """
SELECT c.item_id, CAST(h.hour AS INTEGER) AS hour, COUNT(r.log_entry_id) AS run_count
FROM report_catalog c CROSS JOIN range(24) h(hour)
LEFT JOIN runs r ON r.report_id = c.item_id AND hour(r.time_start) = h.hour
WHERE c.type IN (2, 4)
GROUP BY 1, 2
"""

REPORT_CATALOG_URLS_SQL = """
SELECT item_id, name, creation_date, modified_date, execution_time,
       CASE WHEN strpos(substr(path, strpos(path, '/') + 1), '/') > 0
            THEN substr(path, strpos(path, '/') + 1, strpos(substr(path, strpos(path, '/') + 1), '/') - 1)
            ELSE substr(path, 2) END AS folder_path,
       'http://reports.example.com/Reports/Pages/Report.aspx?ItemPath=' || '%2f' || substr(path, 2) AS report_url
FROM report_catalog
WHERE type NOT IN (1, 5) AND path NOT IN ('/Data Sources', ' ') AND name <> 'Reports Catalog'
"""

LATEST_REPORT_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT ON (log_entry_id) * FROM report_runs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY time_start DESC, log_entry_id DESC) AS place FROM runs)
SELECT c.item_id, c.path, CAST(coalesce(r.place, 0) AS INTEGER) AS recency, r.log_entry_id, r.time_start, r.status, r.user_name,
       date_diff('microsecond', r.time_start, r.time_end) / 1000000.0::DOUBLE AS seconds
FROM report_catalog c LEFT JOIN ranked r ON r.report_id = c.item_id AND r.place <= 5
WHERE c.type IN (2, 4)
"""

REPORT_CONCURRENCY_SQL = """
WITH runs AS (SELECT DISTINCT log_entry_id, instance_name, time_start, time_end FROM report_runs WHERE time_end > time_start),
hours AS (SELECT instance_name, date_trunc('hour', time_start) AS hour_start, count(*) AS runs_started FROM runs GROUP BY 1, 2),
moments AS (
  SELECT instance_name, hour_start, hour_start AS moment FROM hours
  UNION
  SELECT instance_name, date_trunc('hour', time_start), time_start FROM runs
),
counted AS (
  SELECT m.instance_name, m.hour_start, m.moment, count(r.log_entry_id) AS running
  FROM moments m LEFT JOIN runs r ON r.instance_name = m.instance_name AND r.time_start <= m.moment AND r.time_end > m.moment GROUP BY 1, 2, 3
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY instance_name, hour_start ORDER BY running DESC, moment) AS place FROM counted)
SELECT h.instance_name, CAST(h.hour_start AS TIMESTAMP) AS hour_start, h.runs_started, r.running AS peak_runs, r.moment AS peak_at
FROM hours h JOIN ranked r ON r.instance_name = h.instance_name AND r.hour_start = h.hour_start AND r.place = 1
"""
