"""Backup history: restore chains, retention marking and gaps in log-backup chains.

The history holds one row per backup: full (``D``), differential (``I``) and log (``L``)
backups with the log positions they cover. Per-database aggregates are partial aggregates;
ordered steps run only over the few backups of one restore chain (a chain spans one full
backup's period), so no window ever spans a database's whole history except in
``log_chain_gaps``, which uses the chunked neighbour operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsframe.functions.dates import ts
from opsframe.operators.sequence import neighbor_by_key, running_by_key
from opsframe.sources.tables import read_table

DB = "database_name"


def chain_gaps(history: DataFrame) -> DataFrame:
    """Missing log ranges ``[gap_from, gap_to)`` of each database's log-backup chain."""
    logs = history.filter(F.col("kind") == "L").select(DB, "backup_id", "first_seq", "last_seq")
    linked = neighbor_by_key(logs, [DB], "first_seq", ["last_seq"], "prev", prefix="_prev_",
                             width=None, tiebreak=["backup_id"])
    return linked.filter(F.col("first_seq") > F.col("_prev_last_seq")).select(
        DB, F.col("_prev_last_seq").alias("gap_from"), F.col("first_seq").alias("gap_to")
    )


def retention(history: DataFrame, now: str, window_days: int) -> DataFrame:
    """Mark backups older than the full backup that the retention window's start needs."""
    start = F.timestamp_add("DAY", F.lit(-window_days), ts(now))
    keep = (
        history.filter((F.col("kind") == "D") & ~F.col("is_copy_only") & (F.col("finished_at") <= start))
        .groupBy(DB).agg(F.max("finished_at").alias("keep_from"))
    )
    return history.join(keep, DB, "left").select(
        "backup_id", DB, "kind", "finished_at",
        F.coalesce(F.col("finished_at") < F.col("keep_from"), F.lit(False)).alias("obsolete"),
    )


def restore_plan(history: DataFrame, target: str) -> DataFrame:
    """Backups to restore each database to ``target``: full, differential, then logs."""
    t = ts(target)
    done = history.filter(F.col("finished_at").isNotNull())
    full = (
        done.filter((F.col("kind") == "D") & ~F.col("is_copy_only") & (F.col("finished_at") <= t))
        .groupBy(DB).agg(F.max_by(F.struct("backup_id", "first_seq", "last_seq"), F.col("finished_at")).alias("f"))
    )
    bases = full.select(F.col(DB).alias("_db"), F.col("f.first_seq").alias("_full_first"))
    diff = (
        done.filter((F.col("kind") == "I") & (F.col("finished_at") <= t))
        .join(bases, (F.col(DB) == F.col("_db")) & (F.col("base_seq") == F.col("_full_first")))
        .groupBy(DB).agg(F.max_by(F.struct("backup_id", "last_seq"), F.col("finished_at")).alias("i"))
    )
    base = full.join(diff, DB, "left").select(
        DB, "f", "i", F.coalesce(F.col("i.last_seq"), F.col("f.last_seq")).alias("s"),
    )
    logs = done.filter(F.col("kind") == "L").join(base.select(DB, "s"), DB).filter(F.col("last_seq") > F.col("s"))
    # Logs through the first one that finishes at or after the target.
    stop = logs.filter(F.col("finished_at") >= t).groupBy(DB).agg(F.min("first_seq").alias("stop_seq"))
    chain = logs.join(stop, DB, "left").filter(F.col("stop_seq").isNull() | (F.col("first_seq") <= F.col("stop_seq")))
    # These windows span only the logs of one restore chain.
    by_seq = Window.partitionBy(DB).orderBy("first_seq", "backup_id")
    chain = chain.withColumn("_prev", F.coalesce(F.lag("last_seq").over(by_seq), F.col("s")))
    chain = chain.withColumn("_break", F.col("first_seq") > F.col("_prev"))
    chain = chain.withColumn("_broken", F.max(F.col("_break").cast("int")).over(
        by_seq.rowsBetween(Window.unboundedPreceding, 0)))
    complete = chain.groupBy(DB).agg((F.max(F.col("_break").cast("int")) == 0).alias("chain_ok"))
    kept = chain.filter(F.col("_broken") == 0)
    base = base.join(complete, DB, "left").withColumn("complete", F.coalesce("chain_ok", F.lit(True)))
    head = base.select(DB, F.lit(1).alias("step"), F.col("f.backup_id").alias("backup_id"),
                       F.lit("D").alias("kind"), "complete")
    mid = base.filter(F.col("i").isNotNull()).select(DB, F.lit(2).alias("step"), F.col("i.backup_id").alias("backup_id"),
                                                     F.lit("I").alias("kind"), "complete")
    first_log_step = F.when(F.col("i").isNotNull(), F.lit(3)).otherwise(F.lit(2))
    tail = kept.join(base.select(DB, "i", "complete"), DB).select(
        DB, (first_log_step + F.row_number().over(by_seq) - 1).alias("step"), "backup_id",
        F.lit("L").alias("kind"), "complete",
    )
    return head.unionByName(mid).unionByName(tail).withColumn("step", F.col("step").cast("int"))


def usable_backups(history: DataFrame) -> DataFrame:
    """Finished backups that a restore can use: ``database_name, backup_id, finished_at``.

    Fulls always are, differentials with a full that is not copy-only to build on, and log backups
    that follow a usable full or differential without a gap in the log.
    """
    done = history.filter(F.col("finished_at").isNotNull())
    fulls = done.filter(F.col("kind") == "D")
    bases = fulls.filter(~F.col("is_copy_only")).select(DB, F.col("first_seq").alias("base_seq")).distinct()
    images = fulls.unionByName(done.filter(F.col("kind") == "I").join(bases, [DB, "base_seq"], "left_semi"))

    # Log ranges that overlap or touch form one stretch; it begins where all earlier ranges have ended.
    logs = done.filter(F.col("kind") == "L").select(DB, "backup_id", "finished_at", "first_seq", "last_seq")
    ended = running_by_key(logs, [DB], "first_seq", {"_ended": ("max", F.col("last_seq"))}, ["last_seq", "backup_id"], include_own=False)
    begins = F.when(F.col("_ended").isNull() | (F.col("first_seq") > F.col("_ended")), F.col("first_seq"))
    stretches = running_by_key(ended, [DB], "first_seq", {"_stretch": ("max", begins)}, ["last_seq", "backup_id"])

    # The last image at or before a log's end must lie on the log's own stretch.
    both = stretches.withColumn("_is_log", F.lit(1)).unionByName(
        images.select(DB, "backup_id", "finished_at", "first_seq", "last_seq", F.lit(0).alias("_is_log")), allowMissingColumns=True)
    image_end = F.when(F.col("_is_log") == 0, F.col("last_seq"))
    placed = running_by_key(both, [DB], "last_seq", {"_image": ("max", image_end)}, ["_is_log", "backup_id"])
    return placed.filter((F.col("_is_log") == 0) | (F.col("_image") >= F.col("_stretch"))).select(DB, "backup_id", "finished_at")


def exposure(history: DataFrame, rpo_minutes: float) -> DataFrame:
    """Per database, the longest time between two usable backups and how many exceed the objective."""
    linked = neighbor_by_key(usable_backups(history), [DB], "finished_at", [], "prev", prefix="_prev_", width=None, tiebreak=["backup_id"])
    minutes = F.timestamp_diff("MICROSECOND", "_prev_finished_at", "finished_at") / F.lit(60_000_000.0)
    spans = linked.withColumn("_minutes", minutes)
    # The smallest struct is the longest span and, on ties, the earliest.
    worst = F.min(F.when(F.col("_minutes").isNotNull(), F.struct((-F.col("_minutes")).alias("m"), "_prev_finished_at", "finished_at")))
    return spans.groupBy(DB).agg(
        F.count(F.lit(1)).alias("usable_backups"), worst.alias("_worst"), F.count_if(F.col("_minutes") > rpo_minutes).alias("breaches"),
    ).select(
        DB, "usable_backups", F.abs("_worst.m").alias("worst_minutes"), F.col("_worst._prev_finished_at").alias("worst_from"),
        F.col("_worst.finished_at").alias("worst_until"), "breaches",
    )


def recovery_point_exposure(spark: SparkSession, base_dir: str, rpo_minutes: float = 30) -> DataFrame:
    """The longest time whose work a failure could have lost, for each database, and how often
    backups missed the recovery point objective."""
    return exposure(read_table(spark, base_dir, "backup_history"), rpo_minutes)


def log_chain_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing log ranges in each database's chain of log backups."""
    return chain_gaps(read_table(spark, base_dir, "backup_history"))


def backup_retention(
    spark: SparkSession, base_dir: str, now: str = "2024-12-31 00:00:00", window_days: int = 30
) -> DataFrame:
    """Mark backups outside the retention window, keeping the full backup its start needs."""
    return retention(read_table(spark, base_dir, "backup_history"), now, window_days)


def restore_chain(spark: SparkSession, base_dir: str, target: str = "2024-12-15 12:00:00") -> DataFrame:
    """Backups needed to restore each database to a target time: full, differential, logs."""
    return restore_plan(read_table(spark, base_dir, "backup_history"), target)


# Reference SQL (DuckDB) ----------------------------------------------------------------

LOG_CHAIN_GAPS_SQL = """
SELECT database_name, prev_last AS gap_from, first_seq AS gap_to FROM (
  SELECT database_name, first_seq,
         lag(last_seq) OVER (PARTITION BY database_name ORDER BY first_seq, backup_id) AS prev_last
  FROM backup_history WHERE kind = 'L'
) WHERE first_seq > prev_last
"""

BACKUP_RETENTION_SQL = """
WITH keep AS (
  SELECT database_name, max(finished_at) AS keep_from FROM backup_history
  WHERE kind = 'D' AND NOT is_copy_only AND finished_at <= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 30 DAY
  GROUP BY 1
)
SELECT b.backup_id, b.database_name, b.kind, b.finished_at, coalesce(b.finished_at < k.keep_from, false) AS obsolete
FROM backup_history b LEFT JOIN keep k USING (database_name)
"""

RESTORE_CHAIN_SQL = """
WITH done AS (SELECT * FROM backup_history WHERE finished_at IS NOT NULL),
fulls AS (
  SELECT database_name, arg_max(backup_id, finished_at) AS f_id, arg_max(first_seq, finished_at) AS f_first,
         arg_max(last_seq, finished_at) AS f_last
  FROM done WHERE kind = 'D' AND NOT is_copy_only AND finished_at <= TIMESTAMP '2024-12-15 12:00:00' GROUP BY 1
),
diff AS (
  SELECT d.database_name, arg_max(d.backup_id, d.finished_at) AS i_id, arg_max(d.last_seq, d.finished_at) AS i_last
  FROM done d JOIN fulls f ON d.database_name = f.database_name AND d.base_seq = f.f_first
  WHERE d.kind = 'I' AND d.finished_at <= TIMESTAMP '2024-12-15 12:00:00' GROUP BY 1
),
base AS (
  SELECT f.*, d.i_id, coalesce(d.i_last, f.f_last) AS s FROM fulls f LEFT JOIN diff d USING (database_name)
),
logs AS (
  SELECT l.*, b.s FROM done l JOIN base b USING (database_name) WHERE l.kind = 'L' AND l.last_seq > b.s
),
stop AS (
  SELECT database_name, min(first_seq) AS stop_seq FROM logs
  WHERE finished_at >= TIMESTAMP '2024-12-15 12:00:00' GROUP BY 1
),
chain AS (
  SELECT l.*, coalesce(lag(l.last_seq) OVER w, l.s) AS prev FROM logs l LEFT JOIN stop USING (database_name)
  WHERE stop.stop_seq IS NULL OR l.first_seq <= stop.stop_seq
  WINDOW w AS (PARTITION BY l.database_name ORDER BY l.first_seq, l.backup_id)
),
flagged AS (
  SELECT *, max(CAST(first_seq > prev AS INTEGER)) OVER (PARTITION BY database_name ORDER BY first_seq, backup_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS broken,
         max(CAST(first_seq > prev AS INTEGER)) OVER (PARTITION BY database_name) AS any_break
  FROM chain
),
ok AS (SELECT b.database_name, coalesce(max(f.any_break), 0) = 0 AS complete
       FROM base b LEFT JOIN flagged f USING (database_name) GROUP BY 1)
SELECT b.database_name, 1 AS step, b.f_id AS backup_id, 'D' AS kind, ok.complete FROM base b JOIN ok USING (database_name)
UNION ALL
SELECT b.database_name, 2, b.i_id, 'I', ok.complete FROM base b JOIN ok USING (database_name) WHERE b.i_id IS NOT NULL
UNION ALL
SELECT f.database_name,
       CAST(CASE WHEN b.i_id IS NULL THEN 2 ELSE 3 END
            + row_number() OVER (PARTITION BY f.database_name ORDER BY f.first_seq, f.backup_id) - 1 AS INTEGER),
       f.backup_id, 'L', ok.complete
FROM flagged f JOIN base b USING (database_name) JOIN ok USING (database_name) WHERE f.broken = 0
"""

RECOVERY_POINT_EXPOSURE_SQL = """
WITH done AS (SELECT * FROM backup_history WHERE finished_at IS NOT NULL),
images AS (
  SELECT * FROM done WHERE kind = 'D'
  UNION ALL
  SELECT * FROM done i WHERE kind = 'I' AND EXISTS (
    SELECT 1 FROM done f WHERE f.kind = 'D' AND NOT f.is_copy_only AND f.database_name = i.database_name AND f.first_seq = i.base_seq)
),
ended AS (
  SELECT *, max(last_seq) OVER (PARTITION BY database_name ORDER BY first_seq, last_seq, backup_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM done WHERE kind = 'L'
),
stretches AS (
  SELECT *, max(CASE WHEN ended IS NULL OR first_seq > ended THEN first_seq END)
            OVER (PARTITION BY database_name ORDER BY first_seq, last_seq, backup_id) AS stretch
  FROM ended
),
usable AS (
  SELECT database_name, backup_id, finished_at FROM images
  UNION ALL
  SELECT database_name, backup_id, finished_at FROM stretches l WHERE EXISTS (
    SELECT 1 FROM images i WHERE i.database_name = l.database_name AND i.last_seq BETWEEN l.stretch AND l.last_seq)
),
spans AS (
  SELECT database_name, lag(finished_at) OVER (PARTITION BY database_name ORDER BY finished_at, backup_id) AS start, finished_at
  FROM usable
),
timed AS (SELECT *, date_diff('microsecond', start, finished_at) / 60000000.0::DOUBLE AS minutes FROM spans),
ranked AS (SELECT *, row_number() OVER (PARTITION BY database_name ORDER BY minutes DESC NULLS LAST, start) AS place FROM timed)
SELECT database_name, count(*) AS usable_backups, max(minutes) AS worst_minutes, max(start) FILTER (place = 1) AS worst_from,
       max(CASE WHEN start IS NOT NULL THEN finished_at END) FILTER (place = 1) AS worst_until, count(*) FILTER (minutes > 30) AS breaches
FROM ranked GROUP BY 1
"""
