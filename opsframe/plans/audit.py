"""Server audit: rule-based event selection, per-audit reports and restricted-logon checks.

Audit events come from rollover audit files, so overlapping files can deliver the same
event twice. Selection keeps every delivered row; reports count identical rows once.
Rules are short parameter lists held on the driver and applied as ``isin`` filters inside
the scan's stage, so matching needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.sources.tables import read_table

LOGON_SUCCEEDED = "LGIS"


@dataclass(frozen=True)
class AuditRules:
    """Enabled audit rules: action ids, ``schema.object`` names and principals."""

    action_ids: Sequence[str] = field(default_factory=tuple)
    objects: Sequence[str] = field(default_factory=tuple)
    principals: Sequence[str] = field(default_factory=tuple)


# Rules used by the audit jobs when none are given: failed logons, deletes, user-defined
# events, one audited table and one watched login.
DEFAULT_RULES = AuditRules(
    action_ids=("LGIF", "DL", "UDAU"),
    objects=("sales.Jorul",),
    principals=("corp\\ororhal",),
)


def rule_match(rules: AuditRules) -> Column:
    """True when an event matches any rule; NULL fields never match."""
    checks = [F.lit(False)]
    if rules.action_ids:
        checks.append(F.rtrim(F.col("action_id")).isin(*rules.action_ids))
    if rules.objects:
        checks.append(F.concat(F.col("schema_name"), F.lit("."), F.col("object_name")).isin(*rules.objects))
    if rules.principals:
        checks.append(F.lower(F.col("server_principal_name")).isin(*[p.lower() for p in rules.principals]))
    out = checks[0]
    for c in checks[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return out


def select_events(events: DataFrame, rules: AuditRules) -> DataFrame:
    return events.filter(rule_match(rules))


def audit_events_report(events: DataFrame, actions: DataFrame, audit_name: str) -> DataFrame:
    """One audit's distinct events with action names, in time order."""
    chosen = events.filter(F.col("audit_name") == F.lit(audit_name)).dropDuplicates()
    # The action lookup is a fixed catalog of the server's audit actions (tens of rows).
    names = F.broadcast(actions.select("action_id", F.col("name").alias("action_name")).distinct())
    return (
        chosen.join(names, "action_id")
        .select(
            "event_time", "action_name", "succeeded", "server_principal_name",
            "database_principal_name", "database_name", "schema_name", "object_name", "statement",
            "user_defined_information",
        )
        .orderBy("event_time")
    )


def restricted_logon_events(
    events: DataFrame, logins: Sequence[str], hour_lo: int, hour_hi: int
) -> DataFrame:
    hour = F.hour("event_time")
    return (
        events.filter(
            (F.rtrim(F.col("action_id")) == LOGON_SUCCEEDED)
            & F.lower(F.col("server_principal_name")).isin(*[x.lower() for x in logins])
            & hour.between(hour_lo, hour_hi)
        )
        .dropDuplicates()
        .select(F.col("server_principal_name").alias("login"), "event_time", "host_name")
        .orderBy("event_time")
    )


# Jobs over stored tables --------------------------------------------------------------

DEFAULT_RESTRICTED = ("CORP\\ostsor", "CORP\\calgim")


def audit_select(spark: SparkSession, base_dir: str, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Every audit event that matches an enabled rule, repeats kept."""
    return select_events(read_table(spark, base_dir, "audit_log"), rules)


def audit_report(spark: SparkSession, base_dir: str, audit_name: str = "SecurityAudit") -> DataFrame:
    """One audit's distinct events with readable action names, in time order."""
    return audit_events_report(
        read_table(spark, base_dir, "audit_log"), read_table(spark, base_dir, "audit_actions"), audit_name
    )


def restricted_logons(
    spark: SparkSession, base_dir: str, logins: Sequence[str] = DEFAULT_RESTRICTED,
    hour_lo: int = 1, hour_hi: int = 23,
) -> DataFrame:
    """Successful logons of restricted logins inside a forbidden range of hours."""
    return restricted_logon_events(read_table(spark, base_dir, "audit_log"), logins, hour_lo, hour_hi)


# Reference SQL (DuckDB) ----------------------------------------------------------------

AUDIT_SELECT_SQL = """
SELECT * FROM audit_log
WHERE coalesce(rtrim(action_id) IN ('LGIF', 'DL', 'UDAU'), false)
   OR coalesce(schema_name || '.' || object_name IN ('sales.Jorul'), false)
   OR coalesce(lower(server_principal_name) IN ('corp\\ororhal'), false)
"""

AUDIT_REPORT_SQL = """
SELECT e.event_time, a.name AS action_name, e.succeeded, e.server_principal_name,
       e.database_principal_name, e.database_name, e.schema_name, e.object_name, e.statement,
       e.user_defined_information
FROM (SELECT DISTINCT * FROM audit_log WHERE audit_name = 'SecurityAudit') e
JOIN (SELECT DISTINCT action_id, name FROM audit_actions) a ON e.action_id = a.action_id
ORDER BY e.event_time
"""

RESTRICTED_LOGONS_SQL = """
SELECT server_principal_name AS login, event_time, host_name
FROM (SELECT DISTINCT * FROM audit_log) e
WHERE rtrim(action_id) = 'LGIS'
  AND lower(server_principal_name) IN ('corp\\ostsor', 'corp\\calgim')
  AND hour(event_time) BETWEEN 1 AND 23
ORDER BY event_time
"""
