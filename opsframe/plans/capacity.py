"""Capacity and maintenance reports over exported server telemetry: data-file space, index
fragmentation advice, buffer-cache use by database and by relation, and session activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.session import ensure_checkpoint_dir
from opsframe.sources.tables import read_table

# Fragmentation thresholds (percent): reorganize up to REBUILD_ABOVE, rebuild above it;
# columnstore row groups are reorganized above COLUMNSTORE_DELETED_ABOVE deleted rows.
REBUILD_ABOVE = 30.0
COLUMNSTORE_DELETED_ABOVE = 20.0
PAGE_KB = 8
PAGES_PER_MB = 128.0


def file_space(files: DataFrame) -> DataFrame:
    """Size and free space of data files in pages, KB and MB (8 KB pages)."""
    size, used = F.col("size_pages").cast("bigint"), F.col("used_pages").cast("bigint")
    return files.select(
        "file_name", size.alias("size_pages"),
        (size / F.lit(PAGES_PER_MB)).alias("size_mb"),
        (size / F.lit(PAGES_PER_MB) - used / F.lit(PAGES_PER_MB)).alias("free_mb"),
        ((size - used) * F.lit(PAGE_KB)).alias("free_kb"),
        (size - used).alias("free_pages"),
    )


def maintenance_advice(rowstore: DataFrame, columnstore: DataFrame) -> DataFrame:
    """REBUILD or REORGANIZE per row-store index; REORGANIZE or NONE per columnstore group.

    ``rowstore``: ``object_id, fragmentation_pct``; ``columnstore``: ``object_id,
    deleted_rows, total_rows``.
    """
    rows = rowstore.select(
        F.col("object_id").cast("bigint"), F.lit("rowstore").alias("kind"),
        F.col("fragmentation_pct").cast("double").alias("pct"),
    ).withColumn("action", F.when(F.col("pct") > REBUILD_ABOVE, "REBUILD").otherwise("REORGANIZE"))
    cols = columnstore.select(
        F.col("object_id").cast("bigint"), F.lit("columnstore").alias("kind"),
        F.try_divide(F.col("deleted_rows") * F.lit(100.0), F.col("total_rows")).alias("pct"),
    ).withColumn("action", F.when(F.col("pct") > COLUMNSTORE_DELETED_ABOVE, "REORGANIZE").otherwise("NONE"))
    return rows.unionByName(cols)


def cache_by_database(buffers: DataFrame, databases: DataFrame) -> DataFrame:
    """Cached blocks per database id; ids NULL and 0 get a blank name but stay apart."""
    counts = buffers.groupBy("reldatabase").agg(
        F.count(F.lit(1)).alias("buffers"), F.count_if(F.col("isdirty")).alias("dirty"))
    names = databases.select(F.col("oid").alias("reldatabase"), "datname")
    out = counts.join(names, "reldatabase", "left")
    label = F.when(F.col("reldatabase").isNull() | (F.col("reldatabase") == 0), F.lit("")).otherwise(F.col("datname"))
    return out.select("reldatabase", label.alias("database_name"), "buffers", "dirty").orderBy(F.desc("buffers"))


def cache_by_relation(buffers: DataFrame, relations: DataFrame, namespaces: DataFrame, k: int = 10,
                      by: str = "namespace") -> DataFrame:
    """Top ``k`` cached relations with namespace and kind, or totals per namespace or kind."""
    counts = buffers.groupBy("relfilenode").agg(F.count(F.lit(1)).alias("buffers"))
    rels = relations.join(namespaces.select(F.col("oid").alias("relnamespace"), "nspname"), "relnamespace", "left")
    joined = counts.join(rels, "relfilenode")
    if by == "relation":
        return joined.select("nspname", "relname", "relkind", "buffers").orderBy(F.desc("buffers"), "relname").limit(k)
    group = "nspname" if by == "namespace" else "relkind"
    return joined.groupBy(group).agg(F.sum("buffers").alias("buffers")).orderBy(F.desc("buffers"), group).limit(k)


def session_activity(activity: DataFrame) -> DataFrame:
    """Connected users, active statements per user and sessions per database.

    ``activity``: ``user_name, database_name, session_id, statement`` (one row per event of
    an activity snapshot). One report table with ``report, name, value``.
    """
    users = activity.agg(F.count_distinct("user_name").alias("value")).select(
        F.lit("connected_users").alias("report"), F.lit(None).cast("string").alias("name"), "value")
    active = activity.filter(F.col("statement").isNotNull()).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("value")).select(F.lit("active_statements").alias("report"),
                                                  F.col("user_name").alias("name"), "value")
    sessions = activity.groupBy("database_name").agg(F.count_distinct("session_id").alias("value")).select(
        F.lit("sessions").alias("report"), F.col("database_name").alias("name"), "value")
    return users.unionByName(active).unionByName(sessions)


def workload_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session activity from the audit log: each event is a sample of a session's activity."""
    events = read_table(spark, base_dir, "audit_log").select(
        F.col("server_principal_name").alias("user_name"), "database_name", "session_id", "statement")
    return session_activity(events)


WORKLOAD_SESSIONS_SQL = """
SELECT 'connected_users' AS report, CAST(NULL AS VARCHAR) AS name, COUNT(DISTINCT server_principal_name) AS value
FROM audit_log
UNION ALL
SELECT 'active_statements', server_principal_name, COUNT(*) FROM audit_log WHERE statement IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sessions', database_name, COUNT(DISTINCT session_id) FROM audit_log GROUP BY 2
"""


def blocked_sessions(requests: DataFrame, databases: DataFrame) -> DataFrame:
    """Blocked sessions with their blocker, wait type, wait time and database name.

    ``requests``: ``session_id, blocking_session_id, wait_type, wait_time_ms, database_id``
    (a snapshot of running requests); ``databases``: ``database_id, database_name``.
    """
    names = databases.select("database_id", "database_name")
    return (
        requests.filter(F.col("blocking_session_id") > 0)
        .join(names, "database_id", "left")
        .select("session_id", "blocking_session_id", "wait_type", "wait_time_ms", "database_name")
    )


def chain_heads(requests: DataFrame) -> DataFrame:
    """``request_id, blocked_by, head_id, steps``: the request that each blocked one waits for in the end.

    ``requests``: ``request_id, blocked_by`` (NULL if not blocked). Each round joins what is known of a
    request with what is known of the one it has reached, which doubles the steps, so a chain of a
    million requests takes twenty rounds. Requests that wait for each other in a circle have no head.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    blocked = requests.filter(F.col("blocked_by").isNotNull()).select("request_id", "blocked_by").checkpoint()
    reached = blocked.withColumns({"head_id": F.col("blocked_by"), "steps": F.lit(1).cast("long")})
    for _ in range(blocked.count().bit_length() + 1):
        further = reached.select(F.col("request_id").alias("head_id"), F.col("head_id").alias("_next"), F.col("steps").alias("_more"))
        joined = reached.join(further, "head_id", "left").select(
            "request_id", "blocked_by", F.coalesce("_next", "head_id").alias("head_id"),
            (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps"), F.col("_next").isNotNull().alias("_moved"),
        ).checkpoint()
        reached = joined.drop("_moved")
        if joined.filter("_moved").isEmpty():
            return reached
    in_circle = F.col("_moved")
    return joined.select("request_id", "blocked_by", *[F.when(~in_circle, F.col(c)).alias(c) for c in ("head_id", "steps")])


def replica_lag(status: DataFrame) -> DataFrame:
    """Per replica, from its latest status sample: sent minus replayed position and time lag.

    ``status``: ``replica, sampled_at, sent_seq, replay_seq, replayed_at``. The latest sample
    is a partial ``max_by`` aggregate, so a replica with many samples costs one row per task.
    """
    latest = status.groupBy("replica").agg(
        F.max_by(F.struct("sampled_at", "sent_seq", "replay_seq", "replayed_at"), F.col("sampled_at")).alias("s"))
    return latest.select(
        "replica", F.col("s.sampled_at").alias("sampled_at"), F.col("s.sent_seq").alias("sent_seq"),
        F.col("s.replay_seq").alias("replay_seq"),
        (F.col("s.sent_seq") - F.col("s.replay_seq")).alias("lag_positions"),
        (F.timestamp_diff("MICROSECOND", F.col("s.replayed_at"), F.col("s.sampled_at")) / F.lit(1e6))
        .alias("lag_seconds"),
    )
