"""Login sessions rebuilt from audited logons and logoffs.

Servers reuse session numbers, so a session is a stretch of one connection's events: from a logon
until the connection's next logon or logoff. Events are first added up by connection and moment;
each moment then takes over the last logon or logoff before it, which needs no task that holds a
whole connection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.dates import ts
from opsframe.operators.sequence import neighbor_by_key, running_by_key
from opsframe.sources.tables import read_table

CONNECTION = ["server_instance_name", "session_id"]
LOGON, LOGOFF, FAILED_LOGON = "LGIS", "LGO", "LGIF"


def _moments(events: DataFrame) -> DataFrame:
    """What happened on each connection at each moment; events that were delivered twice count once."""
    long_texts = {c: F.sha2(c, 256) for c in ("statement", "user_defined_information")}
    action = F.rtrim("action_id")
    return events.filter("succeeded").withColumns(long_texts).distinct().groupBy(*CONNECTION, "event_time").agg(
        F.min(F.when(action == LOGON, F.col("server_principal_name"))).alias("login"),
        F.bool_or(action.isin(LOGON, LOGOFF)).alias("turn"),
        F.count("statement").alias("statements"), F.collect_set("database_name").alias("databases"),
    )


def rebuild_sessions(events: DataFrame, at: Column | None = None) -> DataFrame:
    """All sessions with their end (NULL while open), number of statements and databases; with
    ``at``, only those open at that moment. A logoff at the very time of a logon does not end it."""
    moments = _moments(events)
    turns = neighbor_by_key(moments.filter("turn"), CONNECTION, "event_time", [], "next", prefix="_next_", width=None)
    ends = turns.filter(F.col("login").isNotNull()).select(*CONNECTION, F.col("event_time").alias("logon_at"), "login", F.col("_next_event_time").alias("ended_at"))
    if at is not None:
        ends = ends.filter((F.col("logon_at") <= at) & (F.col("ended_at").isNull() | (F.col("ended_at") > at)))
    placed = running_by_key(moments, CONNECTION, "event_time", {"logon_at": ("max", F.when(F.col("turn"), F.col("event_time")))})
    done = placed.groupBy(*CONNECTION, "logon_at").agg(
        F.sum("statements").alias("statements"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("databases")))).alias("databases"))
    return ends.join(done, [*CONNECTION, "logon_at"]).select(*CONNECTION, "login", "logon_at", "ended_at", "statements", "databases")


def login_sessions(spark: SparkSession, base_dir: str, at: str | None = None) -> DataFrame:
    """Every login session, or those open at one moment, with its databases and number of statements."""
    return rebuild_sessions(read_table(spark, base_dir, "audit_log"), None if at is None else ts(at))


# Reference SQL (DuckDB) ----------------------------------------------------------------

LOGIN_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT * REPLACE (rtrim(action_id, ' ') AS action_id) FROM audit_log WHERE succeeded),
logons AS (
  SELECT server_instance_name, session_id, event_time AS logon_at, min(server_principal_name) AS login
  FROM events WHERE action_id = 'LGIS' GROUP BY ALL
),
ends AS (
  SELECT l.*, (SELECT min(event_time) FROM events e WHERE e.server_instance_name = l.server_instance_name AND e.session_id = l.session_id
               AND e.action_id IN ('LGIS', 'LGO') AND e.event_time > l.logon_at) AS ended_at
  FROM logons l
)
SELECT s.server_instance_name, s.session_id, s.login, s.logon_at, s.ended_at, count(e.statement) AS statements,
       coalesce(list_sort(list(DISTINCT e.database_name) FILTER (e.database_name IS NOT NULL)), []) AS databases
FROM ends s JOIN events e ON e.server_instance_name = s.server_instance_name AND e.session_id = s.session_id
 AND e.event_time >= s.logon_at AND (s.ended_at IS NULL OR e.event_time < s.ended_at)
GROUP BY ALL
"""


def failed_logon_bursts(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Failed logons of each login, grouped while each comes at most ``gap_minutes`` after the one before.

    ``entered_at`` is the login's first successful logon from the start of the burst until
    ``gap_minutes`` after its end, as when a password was guessed. Logins are compared in lower case,
    and events that were delivered twice count once.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    logons = events.filter(F.rtrim("action_id").isin(LOGON, FAILED_LOGON)).distinct()
    logons = logons.withColumns({"login": F.lower("server_principal_name"), "failed": F.rtrim("action_id") == FAILED_LOGON})
    moments = logons.filter("failed").groupBy("login", "event_time").agg(F.count("failed").alias("failures"), F.collect_set("host_name").alias("hosts"))
    spaced = neighbor_by_key(moments, ["login"], "event_time", [], "prev", prefix="_last_", width=None)
    begins = F.col("_last_event_time").isNull() | (F.col("event_time") > F.col("_last_event_time") + gap)
    placed = running_by_key(spaced, ["login"], "event_time", {"first_at": ("max", F.when(begins, F.col("event_time")))})
    # A moment's failures count with its first host only.
    by_host = placed.select("login", "first_at", "event_time", "failures", F.posexplode_outer("hosts").alias("place", "host"))
    bursts = by_host.groupBy("login", "first_at").agg(
        F.max("event_time").alias("last_at"), F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("failures")).otherwise(0)).alias("failures"),
        F.count_distinct("host").alias("hosts"))
    # Read backwards in time, the earliest logon so far is the next one after the burst's start.
    entered = logons.filter("succeeded and not failed").select("login", F.col("event_time").alias("first_at")).distinct()
    timeline = bursts.withColumn("burst", F.lit(True)).unionByName(entered.withColumn("burst", F.lit(False)), allowMissingColumns=True)
    timeline = timeline.withColumn("_back", ts("2000-01-01") - F.col("first_at"))
    logon_at = F.when(~F.col("burst"), F.col("first_at"))
    followed = running_by_key(timeline, ["login"], "_back", {"next_logon": ("min", logon_at)}, tiebreak=["burst"]).filter("burst")
    in_time = F.when(F.col("next_logon") <= F.col("last_at") + gap, F.col("next_logon"))
    return followed.select("login", "first_at", "last_at", "failures", "hosts", in_time.alias("entered_at"))


FAILED_LOGON_BURSTS_SQL = """
WITH e AS (SELECT DISTINCT *, lower(server_principal_name) AS login, rtrim(action_id) AS action FROM audit_log),
gaps AS (
  SELECT login, event_time, host_name,
         CASE WHEN event_time <= lag(event_time) OVER (PARTITION BY login ORDER BY event_time) + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
  FROM e WHERE action = 'LGIF'
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY login ORDER BY event_time) AS burst FROM gaps),
bursts AS (
  SELECT login, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS failures, count(DISTINCT host_name) AS hosts
  FROM numbered GROUP BY login, burst
)
SELECT b.login, first_at, last_at, failures, hosts, min(s.event_time) AS entered_at
FROM bursts b LEFT JOIN e s
  ON s.login = b.login AND s.action = 'LGIS' AND s.succeeded AND s.event_time BETWEEN first_at AND last_at + INTERVAL 60 MINUTE
GROUP BY ALL
"""
