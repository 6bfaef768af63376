"""Storage layout jobs: range partitions, hot and cold tiers, clustered and compacted copies,
column profiles and fact-table scans on several layouts.

Range partitions are written with ``partitionBy("partition_number")``; reads that know
their date range add the matching partition numbers to the filter, which Spark turns into
partition pruning (the plan's ``PartitionFilters``) on top of the Parquet row-group filters
for the date itself.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.dates import ts
from opsframe.operators import ranges as rg
from opsframe.operators.snapshots import set_digest
from opsframe.session import work_path
from opsframe.sources import sinks
from opsframe.sources.tables import read_table

# Default quarterly boundaries of the rental orders' range partitions.
DEFAULT_BOUNDS = ("2024-04-01", "2024-07-01", "2024-10-01")
DEFAULT_LABELS = ("FG_2024Q1", "FG_2024Q2", "FG_2024Q3", "FG_2024Q4")
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "ship_date", "total_cost"]


def store_partitioned(df: DataFrame, col: str, bounds: Sequence[str], path: str) -> DataFrame:
    """Write ``df`` partitioned by range number of ``col`` and read the stored table back."""
    rg.as_bounds(bounds)
    (
        df.withColumn("partition_number", rg.partition_number(F.col(col), bounds))
        .write.mode("overwrite").partitionBy("partition_number").parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def read_date_range(stored: DataFrame, col: str, bounds: Sequence[str], lo: str, hi: str) -> DataFrame:
    """Rows with ``lo <= col <= hi`` from a stored range-partitioned table, pruning ranges."""
    parts = rg.ranges_covering(bounds, lo, hi)
    return stored.filter(F.col("partition_number").isin(*parts) & F.col(col).between(ts(lo), ts(hi)))


def switch_out(stored: DataFrame, n: int, bounds: Sequence[str], table_path: str, archive_path: str):
    """Move range ``n`` to an archive dataset; returns ``(table, archive)`` as stored.

    ``table_path`` must be a new place: files that ``stored`` is read from are not overwritten.
    """
    rg.check_partition(bounds, n)
    spark = stored.sparkSession
    for target in (table_path, archive_path):
        if sinks.path_exists(spark, target):
            raise ValueError(f"{target} already exists")
    stored.filter(F.col("partition_number") == n).write.partitionBy("partition_number").parquet(archive_path)
    stored.filter(F.col("partition_number") != n).write.partitionBy("partition_number").parquet(table_path)
    return spark.read.parquet(table_path), spark.read.parquet(archive_path)


def switch_in(
    table_path: str, staging: DataFrame, col: str, bounds: Sequence[str], n: int
) -> DataFrame:
    """Load staged rows into the empty range ``n`` of a stored table; only range ``n`` is written.

    Refused when a staged row falls outside range ``n`` or range ``n`` already holds rows.
    """
    rg.check_partition(bounds, n)
    spark = staging.sparkSession
    numbered = staging.withColumn("partition_number", rg.partition_number(F.col(col), bounds))
    outside = numbered.filter(F.col("partition_number") != n).limit(1).count()
    if outside:
        raise ValueError(f"staged rows fall outside partition {n}")
    occupied = spark.read.parquet(table_path).filter(F.col("partition_number") == n).limit(1).count()
    if occupied:
        raise ValueError(f"partition {n} of the target is not empty")
    (
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("partition_number").parquet(table_path)
    )
    return spark.read.parquet(table_path)


# Physical layout keyed by range start. Rows lie in folders named by the lower bound they were
# written under, and a manifest says which folders make up the table. Range numbers are derived
# from the current bounds when the table is read, so removing a bound (merge) moves no data.
# Adding one (split) writes the rows of that range to new folders and then a new manifest; until
# that is complete, readers see the old folders, which stay in place.
RANGE_START = "range_start"
FIRST_START = "0001-01-01"
MANIFEST = "_manifest"


def range_start(col, bounds: Sequence[str]):
    out = F.lit(FIRST_START)
    for b in sorted(bounds, key=rg.parse_bound):
        out = F.when(col >= ts(b), F.lit(b)).otherwise(out)
    return out


def _manifest(spark: SparkSession, path: str) -> tuple[int, list[tuple[str, str]]]:
    """The latest version and its ``(range start, folder)`` entries: one for each range and split."""
    entries = spark.read.parquet(f"{path}/{MANIFEST}").collect()
    version = max(e["version"] for e in entries)
    return version, [(e["start"], e["folder"]) for e in entries if e["version"] == version and e["folder"]]


def _write_ranges(df: DataFrame, col: str, bounds: Sequence[str], path: str) -> list[tuple[str, str]]:
    """Write rows to a new folder of ``path`` and return its manifest entries."""
    name = f"rows-{uuid.uuid4().hex}"
    df.withColumn(RANGE_START, range_start(F.col(col), bounds)).write.partitionBy(RANGE_START).parquet(f"{path}/{name}")
    starts = [FIRST_START, *bounds]
    found = [b for b in starts if sinks.path_exists(df.sparkSession, f"{path}/{name}/{RANGE_START}={b}")]
    return [(b, f"{name}/{RANGE_START}={b}") for b in found]


def _write_manifest(spark: SparkSession, path: str, version: int, entries: list[tuple[str, str]]) -> None:
    # An empty table keeps one entry without a folder. One file makes the commit a single rename.
    rows = [(version, start, folder) for start, folder in entries or [(FIRST_START, None)]]
    spark.createDataFrame(rows, "version int, start string, folder string").coalesce(1).write.mode("append").parquet(f"{path}/{MANIFEST}")


def store_by_range_start(df: DataFrame, col: str, bounds: Sequence[str], path: str) -> DataFrame:
    """Store a table at ``path``, a new folder, by the range that each row falls in."""
    rg.as_bounds(bounds)
    entries = _write_ranges(df, col, bounds, path)
    _write_manifest(df.sparkSession, path, 1, entries)
    return read_by_range_start(df.sparkSession, path, df.schema)


def read_by_range_start(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows of a stored table; ``schema`` is needed only where it may be empty."""
    folders = [f"{path}/{folder}" for _, folder in _manifest(spark, path)[1]]
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], schema)


def numbered_by_bounds(stored: DataFrame, col: str, bounds: Sequence[str]) -> DataFrame:
    """Rows of a range-start table with their range number under ``bounds``."""
    return stored.withColumn("partition_number", rg.partition_number(F.col(col), bounds))


def split_stored_range(spark: SparkSession, path: str, col: str, bounds: Sequence[str], at: str) -> list[str]:
    """Add bound ``at``; only rows of the range that holds ``at`` are rewritten.

    A split that stopped before its manifest was written left the table as it was and can be
    run again. An empty range needs no rewrite.
    """
    if at in bounds:
        raise ValueError(f"{at} is already a bound")
    new_bounds = sorted([*bounds, at], key=rg.parse_bound)
    i = new_bounds.index(at)
    lower = rg.parse_bound(new_bounds[i - 1] if i > 0 else FIRST_START)
    upper = rg.parse_bound(new_bounds[i + 1]) if i + 1 < len(new_bounds) else None
    version, entries = _manifest(spark, path)
    # Ranges merged earlier may have left several folders in this range.
    inside = [e for e in entries if rg.parse_bound(e[0]) >= lower and (upper is None or rg.parse_bound(e[0]) < upper)]
    if inside:
        rows = spark.read.parquet(*[f"{path}/{folder}" for _, folder in inside])
        written = _write_ranges(rows, col, new_bounds, path)
        _write_manifest(spark, path, version + 1, [e for e in entries if e not in inside] + written)
    return new_bounds


def merge_stored_ranges(bounds: Sequence[str], at: str) -> list[str]:
    """Remove bound ``at``: the range starting at ``at`` joins the one before. No data moves;
    its directory simply maps to the earlier range under the new bounds."""
    if at not in bounds:
        raise ValueError(f"{at} is not a bound")
    return [b for b in bounds if b != at]


def split_tiers(df: DataFrame, is_cold, hot_path: str, cold_path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows matching ``is_cold`` to the cold dataset and all others (NULL too) to hot."""
    cold = F.coalesce(is_cold, F.lit(False))
    df.filter(cold).write.mode("overwrite").parquet(cold_path)
    df.filter(~cold).write.mode("overwrite").parquet(hot_path)
    spark = df.sparkSession
    return spark.read.parquet(hot_path), spark.read.parquet(cold_path)


def query_tiers(
    hot: DataFrame, cold: DataFrame, mode: str, col: str, cutoff: str,
    lo: str | None = None, hi: str | None = None,
) -> DataFrame:
    """Row counts per tier for ``local`` (hot), ``remote`` (cold) or ``all``.

    With a date range, a tier whose value range cannot overlap it is not read at all.
    """
    if mode not in ("local", "remote", "all"):
        raise ValueError("mode must be 'local', 'remote' or 'all'")
    # Hot rows have values >= cutoff (or NULL); cold rows have values < cutoff.
    hot_can_match = hi is None or rg.parse_bound(hi) >= rg.parse_bound(cutoff)
    cold_can_match = lo is None or rg.parse_bound(lo) < rg.parse_bound(cutoff)
    tiers = []
    if mode in ("local", "all") and hot_can_match:
        tiers.append(("hot", hot))
    if mode in ("remote", "all") and cold_can_match:
        tiers.append(("cold", cold))
    if not tiers:
        return hot.sparkSession.createDataFrame([], "tier string, row_count bigint")
    parts = []
    for name, df in tiers:
        if lo is not None:
            df = df.filter(F.col(col) >= ts(lo))
        if hi is not None:
            df = df.filter(F.col(col) <= ts(hi))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("tier"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if mode == "all":
        out = out.unionByName(out.agg(F.sum("row_count").alias("row_count")).select(F.lit("all").alias("tier"), "row_count"))
    return out


def cluster_copy(df: DataFrame, keys: Sequence[str], path: str, files: int | None = None) -> DataFrame:
    """Sorted copy: files hold disjoint, ascending key ranges and are sorted inside."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def file_key_ranges(stored: DataFrame, key: str) -> DataFrame:
    """Per stored file: its row count and the min and max of ``key``."""
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("lo"), F.max(key).alias("hi")
    )


def compact(df: DataFrame, path: str, rows_per_file: int, codec: str) -> DataFrame:
    """Rewrite into few files with ``codec``, at a new location.

    Adaptive execution sizes the tasks by bytes; a task's output is only split into several files
    where it has more than ``rows_per_file`` rows.
    """
    (
        df.hint("rebalance").write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file).option("compression", codec).parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def profile(df: DataFrame, column: str, buckets: int = 10) -> DataFrame:
    """Rows, NULLs, exact distinct count, density and an equal-width histogram of a column."""
    v = F.col(column).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count(v).alias("n"), F.count_distinct(F.col(column)).alias("distinct_values"),
        F.min(v).alias("lo"), F.max(v).alias("hi"),
    ).first()  # one summary row
    rows, n, distinct, lo, hi = stats["rows"], stats["n"], stats["distinct_values"], stats["lo"], stats["hi"]
    spark = df.sparkSession
    density = None if distinct == 0 else 1.0 / distinct
    summary = [F.lit(rows).cast("bigint").alias("rows"), F.lit(rows - n).cast("bigint").alias("nulls"),
               F.lit(distinct).cast("bigint").alias("distinct_values"),
               F.lit(density).cast("double").alias("density")]
    if n == 0:
        return spark.range(1).select(
            F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"), F.lit(rows).cast("bigint").alias("bucket_rows"), *summary,
        )
    width = (hi - lo) / buckets
    if hi == lo:
        bucket = F.lit(1)
    else:
        raw = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets)).cast("int") + 1
        bucket = F.least(raw, F.lit(buckets))
    counts = df.filter(v.isNotNull()).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("bucket_rows"))
    grid = spark.range(1, buckets + 1).select(F.col("id").cast("int").alias("bucket"))
    return grid.join(counts, "bucket", "left").select(
        "bucket",
        (F.lit(lo) + (F.col("bucket") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bucket") * F.lit(width)).alias("hi"),
        F.coalesce("bucket_rows", F.lit(0)).cast("bigint").alias("bucket_rows"),
        *summary,
    )


def date_range_lines(lineitem: DataFrame, lo: str, hi: str) -> DataFrame:
    return lineitem.filter(F.col("l_shipdate").between(ts(lo), ts(hi))).select("l_orderkey", "l_linenumber")


def global_totals(lineitem: DataFrame) -> DataFrame:
    """Ungrouped totals. Sums are exact decimals converted once, so they do not depend on
    the order in which partitions are combined."""
    exact = "decimal(38,10)"
    sales = F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))
    return lineitem.agg(
        F.sum(F.col("l_quantity").cast(exact)).cast("double").alias("sum_quantity"),
        F.try_divide(F.sum(F.col("l_extendedprice").cast(exact)).cast("double"),
                     F.count("l_extendedprice").cast("double")).alias("average_cost"),
        F.sum(sales.cast(exact)).cast("double").alias("sum_sales"),
        F.count(F.lit(1)).alias("line_count"),
        F.max(sales).alias("max_sales_line"),
    )


def fact_layouts(lineitem: DataFrame, folder: str, clustered_path: str | None = None) -> dict[str, DataFrame]:
    """The fact table as stored, as a copy clustered on ship date, and cached in memory.

    ``clustered_path`` is where a copy already stands; without it, one is written below ``folder``.
    """
    if clustered_path is None:
        clustered = cluster_copy(lineitem, ["l_shipdate"], os.path.join(folder, "clustered"))
    else:
        clustered = lineitem.sparkSession.read.parquet(clustered_path)
    cached = lineitem.persist(StorageLevel.MEMORY_AND_DISK)
    return {"plain": lineitem, "clustered": clustered, "cached": cached}


# Jobs over stored tables --------------------------------------------------------------


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rental_orders")


def partition_assign(spark: SparkSession, base_dir: str, bounds: Sequence[str] = DEFAULT_BOUNDS) -> DataFrame:
    """Range-right partition number of every rental order, stored partitioned by it."""
    stored = store_partitioned(_orders(spark, base_dir), "order_date", bounds, work_path(spark, "ranges"))
    return stored.select("order_id", "order_date", F.col("partition_number").cast("int"))


def partition_stats(
    spark: SparkSession, base_dir: str, bounds: Sequence[str] = DEFAULT_BOUNDS,
    labels: Sequence[str] = DEFAULT_LABELS,
) -> DataFrame:
    """Bounds, label and row count of every range partition, empty ranges included."""
    return rg.partition_counts(_orders(spark, base_dir), "order_date", bounds, labels)


def partition_storage_map(
    spark: SparkSession, base_dir: str, bounds: Sequence[str] = DEFAULT_BOUNDS,
    default_label: str = "PRIMARY", overrides: dict[int, str] | None = None,
) -> DataFrame:
    """Storage label of every range: its override, else the table's default."""
    overrides = {2: "ARCHIVE_2024Q2", 4: "FAST_2024Q4"} if overrides is None else overrides
    labels = [overrides.get(i, default_label) for i in range(1, len(bounds) + 2)]
    stats = rg.partition_counts(_orders(spark, base_dir), "order_date", bounds, labels)
    return stats.select("partition_number", "label", "row_count")


def partition_read_range(
    spark: SparkSession, base_dir: str, lo: str = "2024-05-01", hi: str = "2024-08-15",
    bounds: Sequence[str] = DEFAULT_BOUNDS,
) -> DataFrame:
    """Orders of ``[lo, hi]`` read from the partitioned table, scanning only overlapping ranges."""
    stored = store_partitioned(_orders(spark, base_dir), "order_date", bounds, work_path(spark, "ranges"))
    return read_date_range(stored, "order_date", bounds, lo, hi).select(*ORDER_COLUMNS)


def partition_split(
    spark: SparkSession, base_dir: str, at: str = "2024-08-15", bounds: Sequence[str] = DEFAULT_BOUNDS
) -> DataFrame:
    """Add a bound to the stored range-partitioned orders; only the split range is rewritten."""
    path = work_path(spark, "split")
    store_by_range_start(_orders(spark, base_dir), "order_date", bounds, path)
    new_bounds = split_stored_range(spark, path, "order_date", bounds, at)
    stored = read_by_range_start(spark, path)
    return numbered_by_bounds(stored, "order_date", new_bounds).select("order_id", "partition_number")


def partition_merge(
    spark: SparkSession, base_dir: str, at: str = "2024-07-01", bounds: Sequence[str] = DEFAULT_BOUNDS
) -> DataFrame:
    """Remove a bound from the stored range-partitioned orders; no stored rows are rewritten."""
    path = work_path(spark, "merge")
    store_by_range_start(_orders(spark, base_dir), "order_date", bounds, path)
    new_bounds = merge_stored_ranges(bounds, at)
    stored = read_by_range_start(spark, path)
    return numbered_by_bounds(stored, "order_date", new_bounds).select("order_id", "partition_number")


def partition_switch_out(
    spark: SparkSession, base_dir: str, n: int = 1, bounds: Sequence[str] = DEFAULT_BOUNDS
) -> DataFrame:
    """Move range ``n`` to an archive dataset; every order once with its new location."""
    folder = work_path(spark, "switch-out")
    stored = store_partitioned(_orders(spark, base_dir), "order_date", bounds, os.path.join(folder, "source"))
    table, archive = switch_out(stored, n, bounds, os.path.join(folder, "table"), os.path.join(folder, "archive"))
    return (
        table.select(*ORDER_COLUMNS, F.lit("table").alias("location"))
        .unionByName(archive.select(*ORDER_COLUMNS, F.lit("archive").alias("location")))
    )


def tier_split(spark: SparkSession, base_dir: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Orders before ``cutoff`` go to cold storage, the rest stay hot."""
    folder = work_path(spark, "tiers")
    hot, cold = split_tiers(_orders(spark, base_dir), F.col("order_date") < ts(cutoff),
                            os.path.join(folder, "hot"), os.path.join(folder, "cold"))
    return hot.withColumn("tier", F.lit("hot")).unionByName(cold.withColumn("tier", F.lit("cold")))


def tier_query(spark: SparkSession, base_dir: str, mode: str = "all", cutoff: str = "2024-07-01") -> DataFrame:
    """Row counts of the hot tier, the cold tier or both."""
    folder = work_path(spark, "tiers")
    hot, cold = split_tiers(_orders(spark, base_dir), F.col("order_date") < ts(cutoff),
                            os.path.join(folder, "hot"), os.path.join(folder, "cold"))
    return query_tiers(hot, cold, mode, "order_date", cutoff)


def layout_cluster(
    spark: SparkSession, base_dir: str, keys: Sequence[str] = ("report_id", "time_start")
) -> DataFrame:
    """Copy of the run log range-clustered and sorted by report and start time."""
    copy = cluster_copy(read_table(spark, base_dir, "report_runs"), keys, work_path(spark, "clustered"))
    return copy.select("log_entry_id", "report_id", "user_name", "time_start", "time_end", "status")


def layout_compact(
    spark: SparkSession, base_dir: str, rows_per_file: int = 10_000_000, codec: str = "zstd"
) -> DataFrame:
    """The audit log rewritten into fewer, larger files with ``codec``."""
    return compact(read_table(spark, base_dir, "audit_log"), work_path(spark, "compacted"), rows_per_file, codec)


def profile_column(
    spark: SparkSession, base_dir: str, column: str = "time_data_retrieval", buckets: int = 10
) -> DataFrame:
    """Rows, NULLs, distinct values, density and histogram of one run-log column."""
    return profile(read_table(spark, base_dir, "report_runs"), column, buckets)


def fact_date_range(
    spark: SparkSession, base_dir: str, lo: str = "1996-01-01", hi: str = "1996-03-31", clustered_path: str | None = None
) -> DataFrame:
    """Order numbers of fact lines shipped in ``[lo, hi]``, from the copy clustered by ship date.

    The plain and the cached table must give the same lines, which digests of all of them tell.
    """
    layouts = fact_layouts(read_table(spark, base_dir, "lineitem"), work_path(spark, "facts"), clustered_path)
    found = {name: date_range_lines(df, lo, hi) for name, df in layouts.items()}
    digests = {name: df.agg(set_digest(df.columns)).first()[0] for name, df in found.items()}
    layouts["cached"].unpersist()
    if len(set(digests.values())) > 1:
        raise ValueError(f"layouts differ: {digests}")
    return found["clustered"]


def fact_global_totals(spark: SparkSession, base_dir: str, clustered_path: str | None = None) -> DataFrame:
    """Ungrouped totals over the whole fact table, which must agree on all of its layouts."""
    layouts = fact_layouts(read_table(spark, base_dir, "lineitem"), work_path(spark, "facts"), clustered_path)
    totals = {name: global_totals(df).first() for name, df in layouts.items()}
    layouts["cached"].unpersist()
    if len(set(totals.values())) > 1:
        raise ValueError(f"layouts differ: {totals}")
    return global_totals(layouts["plain"])


# Reference SQL (DuckDB) ----------------------------------------------------------------

_PN_SQL = """(1 + (order_date >= TIMESTAMP '2024-04-01')::INT + (order_date >= TIMESTAMP '2024-07-01')::INT
   + (order_date >= TIMESTAMP '2024-10-01')::INT)"""

PARTITION_ASSIGN_SQL = f"""
SELECT order_id, order_date, CAST(coalesce({_PN_SQL}, 1) AS INTEGER) AS partition_number FROM rental_orders
"""

PARTITION_STATS_SQL = f"""
WITH ranges(partition_number, lower_bound, upper_bound, label) AS (VALUES
  (1, NULL, TIMESTAMP '2024-04-01', 'FG_2024Q1'),
  (2, TIMESTAMP '2024-04-01', TIMESTAMP '2024-07-01', 'FG_2024Q2'),
  (3, TIMESTAMP '2024-07-01', TIMESTAMP '2024-10-01', 'FG_2024Q3'),
  (4, TIMESTAMP '2024-10-01', NULL, 'FG_2024Q4')),
counts AS (SELECT coalesce({_PN_SQL}, 1) AS partition_number, COUNT(*) AS row_count FROM rental_orders GROUP BY 1)
SELECT CAST(r.partition_number AS INTEGER) AS partition_number, r.lower_bound, r.upper_bound, r.label,
       coalesce(c.row_count, 0) AS row_count,
       CASE WHEN coalesce(c.row_count, 0) = 0 THEN '' ELSE format('{{:,}}', c.row_count) END AS rows_text
FROM ranges r LEFT JOIN counts c USING (partition_number) ORDER BY 1
"""

PARTITION_STORAGE_MAP_SQL = f"""
WITH ranges(partition_number, label) AS (VALUES (1, 'PRIMARY'), (2, 'ARCHIVE_2024Q2'), (3, 'PRIMARY'),
  (4, 'FAST_2024Q4')),
counts AS (SELECT coalesce({_PN_SQL}, 1) AS partition_number, COUNT(*) AS row_count FROM rental_orders GROUP BY 1)
SELECT CAST(r.partition_number AS INTEGER) AS partition_number, r.label, coalesce(c.row_count, 0) AS row_count
FROM ranges r LEFT JOIN counts c USING (partition_number)
"""

PARTITION_READ_RANGE_SQL = """
SELECT order_id, customer_id, order_date, ship_date, total_cost FROM rental_orders
WHERE order_date BETWEEN TIMESTAMP '2024-05-01' AND TIMESTAMP '2024-08-15'
"""

PARTITION_SPLIT_SQL = f"""
SELECT order_id, CAST(coalesce({_PN_SQL}, 1) + (order_date >= TIMESTAMP '2024-08-15')::INT AS INTEGER)
  AS partition_number FROM rental_orders
"""

PARTITION_MERGE_SQL = """
SELECT order_id, CAST(coalesce(1 + (order_date >= TIMESTAMP '2024-04-01')::INT
  + (order_date >= TIMESTAMP '2024-10-01')::INT, 1) AS INTEGER) AS partition_number FROM rental_orders
"""

PARTITION_SWITCH_OUT_SQL = f"""
SELECT order_id, customer_id, order_date, ship_date, total_cost,
       CASE WHEN coalesce({_PN_SQL}, 1) = 1 THEN 'archive' ELSE 'table' END AS location
FROM rental_orders
"""

TIER_SPLIT_SQL = """
SELECT *, CASE WHEN order_date < TIMESTAMP '2024-07-01' THEN 'cold' ELSE 'hot' END AS tier FROM rental_orders
"""

TIER_QUERY_SQL = """
WITH t AS (SELECT CASE WHEN order_date < TIMESTAMP '2024-07-01' THEN 'cold' ELSE 'hot' END AS tier
           FROM rental_orders)
SELECT tier, COUNT(*) AS row_count FROM t GROUP BY tier
UNION ALL SELECT 'all', COUNT(*) FROM t
"""

LAYOUT_CLUSTER_SQL = """
SELECT log_entry_id, report_id, user_name, time_start, time_end, status FROM report_runs
"""

LAYOUT_COMPACT_SQL = "SELECT * FROM audit_log"

PROFILE_COLUMN_SQL = """
WITH s AS (
  SELECT COUNT(*) AS rows, COUNT(time_data_retrieval) AS n,
         COUNT(DISTINCT time_data_retrieval) AS distinct_values,
         min(time_data_retrieval)::DOUBLE AS lo, max(time_data_retrieval)::DOUBLE AS hi FROM report_runs
),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1
              ELSE least(CAST(floor((r.time_data_retrieval::DOUBLE - s.lo) / (s.hi - s.lo) * 10) AS INTEGER) + 1, 10)
         END AS bucket, COUNT(*) AS bucket_rows
  FROM report_runs r, s WHERE r.time_data_retrieval IS NOT NULL GROUP BY 1
)
SELECT CAST(g.bucket AS INTEGER) AS bucket, s.lo + (g.bucket - 1) * ((s.hi - s.lo) / 10) AS lo,
       s.lo + g.bucket * ((s.hi - s.lo) / 10) AS hi, coalesce(b.bucket_rows, 0) AS bucket_rows,
       s.rows, s.rows - s.n AS nulls, s.distinct_values,
       CASE WHEN s.distinct_values = 0 THEN NULL ELSE 1.0 / s.distinct_values END AS density
FROM range(1, 11) g(bucket) CROSS JOIN s LEFT JOIN b ON b.bucket = g.bucket
"""

FACT_DATE_RANGE_SQL = """
SELECT l_orderkey, l_linenumber FROM lineitem
WHERE l_shipdate BETWEEN TIMESTAMP '1996-01-01' AND TIMESTAMP '1996-03-31'
"""

FACT_GLOBAL_TOTALS_SQL = """
SELECT CAST(sum(CAST(l_quantity AS DECIMAL(38,10))) AS DOUBLE) AS sum_quantity,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(38,10))) AS DOUBLE) / NULLIF(count(l_extendedprice), 0)::DOUBLE
         AS average_cost,
       CAST(sum(CAST(l_extendedprice * (1.0 - l_discount) AS DECIMAL(38,10))) AS DOUBLE) AS sum_sales,
       COUNT(*) AS line_count, max(l_extendedprice * (1.0 - l_discount)) AS max_sales_line
FROM lineitem
"""
