"""Entitlements from audited security statements: effective permissions and orphaned users.

The audit log records every GRANT, DENY and REVOKE statement and every CREATE USER ... FOR
LOGIN statement; those that failed changed nothing. Parsing the others with regular
expressions gives the permission entries and the user-to-login mapping; the events themselves
show which database principals (users and roles) each login acts as.

Rules: the latest statement per (database, grantee, permission, securable) decides that
entry, and a REVOKE removes only that entry. A login holds an entry granted to itself or to
any principal it acts as; schema entries reach every object of the schema; a DENY anywhere
wins over any GRANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.sources.tables import read_table

# Audit action ids of permission statements and of successful logons.
PERMISSION_ACTIONS = ("G", "D", "R")
LOGON_ACTION = "LGIS"

# A name in brackets (in which ]] stands for ]) or without.
NAME = r"(?:\[(?:[^\]]|\]\])*\]|[^\s\[\],;]+)"
#: Permissions, securable and principals of a permission statement.
STATEMENT = (
    rf"(?is)^\s*(?:GRANT|DENY|REVOKE)\s+(.+?)\s+ON\s+(.+?)\s+(?:TO|FROM)\s+({NAME}(?:\s*,\s*{NAME})*)"
    r"(?:\s+WITH\s+GRANT\s+OPTION)?\s*;?\s*$"
)
USER_FOR_LOGIN = r"CREATE\s+USER\s+\[([^\]]+)\]\s+FOR\s+LOGIN\s+\[([^\]]+)\]"


def names_in(text: Column) -> Column:
    """All names in a list or a dotted path, without their brackets."""
    bare = lambda name: F.when(name.startswith("["), F.replace(name.substr(F.lit(2), F.length(name) - 2), F.lit("]]"), F.lit("]"))).otherwise(name)
    return F.transform(F.regexp_extract_all(text, F.lit(rf"({NAME.replace(',;', ',;.')})"), 1), bare)


def permission_name(text: Column) -> Column:
    """A permission's name in upper case, with single blanks."""
    return F.upper(F.trim(F.regexp_replace(text, r"\s+", " ")))


def permission_statements(events: DataFrame) -> DataFrame:
    """Succeeded GRANT, DENY and REVOKE events, one row for each permission and principal they name:
    ``permission`` in upper case, ``principal``, ``securable`` as written, and all columns of the event.
    Statements of another form are left out."""
    own = events.filter(F.col("succeeded") & F.rtrim("action_id").isin(*PERMISSION_ACTIONS) & F.col("statement").rlike(STATEMENT))
    part = lambda number: F.regexp_extract("statement", STATEMENT, number)
    permissions = F.transform(F.split(part(1), ","), permission_name)
    principals = F.transform(F.regexp_extract_all(part(3), F.lit(f"({NAME})"), 1), lambda name: F.get(names_in(name), F.lit(0)))
    return own.withColumn("permission", F.explode(permissions)).withColumn("principal", F.explode(principals)).withColumn("securable", part(2))


def permission_entries(events: DataFrame) -> DataFrame:
    """Current permission entries: ``database_name, grantee, permission, schema_name,
    object_name (NULL for a schema entry), state ('GRANT' or 'DENY')``."""
    path = names_in(F.regexp_replace("securable", r"(?i)^\s*(SCHEMA|OBJECT)\s*::\s*", ""))
    on_schema = F.col("securable").rlike(r"(?i)^\s*SCHEMA\s*::") | (F.size("path") == 1)
    parsed = permission_statements(events).withColumn("path", path).select(
        "database_name", "event_time", "sequence_number", F.rtrim("action_id").alias("verb"), "permission",
        # The last two names of a path are those of the schema and the object. Spark may look at them
        # before it has left out other statements, which have none.
        F.when(on_schema, F.try_element_at("path", F.lit(-1))).otherwise(F.try_element_at("path", F.lit(-2))).alias("schema_name"),
        F.when(~on_schema, F.try_element_at("path", F.lit(-1))).alias("object_name"),
        F.col("principal").alias("grantee"),
    )
    key = ["database_name", "grantee", "permission", "schema_name", "object_name"]
    latest = parsed.groupBy(*key).agg(F.max_by("verb", F.struct("event_time", "sequence_number")).alias("verb"))
    state = F.when(F.col("verb") == "G", "GRANT").otherwise("DENY")
    return latest.filter(F.col("verb") != "R").select(*key, state.alias("state"))


def never_used(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Latest grants of object permissions that nothing has taken back or used since.

    Grants, revocations, denials and uses all become events of one permission, object and principal,
    so a single aggregate tells whether anything follows the latest grant.
    """
    place = ["database_name", "schema_name", "object_name"]
    named = events.filter("succeeded").dropna(subset=place)
    stated = permission_statements(named).select(*place, "permission", F.col("principal").alias("principal_name"), "event_time", (F.rtrim("action_id") == "G").alias("granted"))
    kinds = actions.select(F.rtrim("action_id").alias("action"), permission_name(F.col("name")).alias("permission")).distinct()
    used = named.filter(F.col("database_principal_name").isNotNull()).withColumn("action", F.rtrim("action_id")).join(kinds, "action").select(
        *place, "permission", F.col("database_principal_name").alias("principal_name"), "event_time", F.lit(False).alias("granted"))
    latest = stated.unionByName(used).groupBy(*place, "permission", "principal_name").agg(
        F.max(F.when(F.col("granted"), F.col("event_time"))).alias("granted_at"), F.max(F.when(~F.col("granted"), F.col("event_time"))).alias("other_at"))
    return latest.filter(F.col("granted_at").isNotNull() & (F.col("other_at").isNull() | (F.col("other_at") < F.col("granted_at")))).drop("other_at")


def principal_membership(events: DataFrame) -> DataFrame:
    """Each login with itself and every database principal it acted as, per database."""
    acts = events.filter(F.col("database_principal_name").isNotNull()).select(
        "database_name", F.col("server_principal_name").alias("login"),
        F.col("database_principal_name").alias("principal"))
    own = events.select("database_name", F.col("server_principal_name").alias("login"),
                        F.col("server_principal_name").alias("principal"))
    return acts.unionByName(own).distinct()


def effective(events: DataFrame) -> DataFrame:
    """``database_name, login, schema_name, object_name, permission, allowed`` for every
    object-level securable a login reaches through its own or its principals' entries."""
    entries = permission_entries(events)
    members = principal_membership(events)
    held = entries.join(members, (entries.grantee == members.principal)
                        & (entries.database_name == members.database_name)).select(
        entries.database_name, "login", "permission", "schema_name", "object_name", "state")
    # Schema entries reach every object that any event names, with or without an entry of its own.
    place = ["database_name", "schema_name", "object_name"]
    objects = entries.select(*place).unionByName(events.select(*place)).dropna().distinct()
    on_schema = held.filter(F.col("object_name").isNull()).drop("object_name").join(
        objects, ["database_name", "schema_name"])
    on_object = held.filter(F.col("object_name").isNotNull())
    all_entries = on_object.unionByName(on_schema.select(*on_object.columns))
    return all_entries.groupBy("database_name", "login", "schema_name", "object_name", "permission").agg(
        (F.bool_or(F.col("state") == "GRANT") & ~F.bool_or(F.col("state") == "DENY")).alias("allowed"))


def orphans(events: DataFrame) -> DataFrame:
    """Users mapped to a login that no longer logs on, relinked to a login of the same
    name (ignoring case) where one exists."""
    users = events.filter(F.col("succeeded") & F.col("statement").rlike(USER_FOR_LOGIN)).select(
        "database_name",
        F.regexp_extract("statement", USER_FOR_LOGIN, 1).alias("user_name"),
        F.regexp_extract("statement", USER_FOR_LOGIN, 2).alias("login_name"),
    ).distinct()
    logins = events.filter(F.rtrim("action_id") == LOGON_ACTION).select(
        F.col("server_principal_name").alias("login")).distinct()
    gone = users.join(logins, users.login_name == logins.login, "left_anti")
    by_name = logins.select(F.lower("login").alias("_name"), "login").groupBy("_name").agg(
        F.min("login").alias("relinked_login"))
    return gone.join(by_name, F.lower(gone.user_name) == by_name._name, "left").select(
        "database_name", "user_name", "login_name", "relinked_login")


def effective_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who may do what on which object, from audited GRANT, DENY and REVOKE statements."""
    return effective(read_table(spark, base_dir, "audit_log"))


def unused_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object permissions that were granted but never used since, to cut accounts back to what they need."""
    return never_used(read_table(spark, base_dir, "audit_log"), read_table(spark, base_dir, "audit_actions"))


def orphan_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Database users whose login no longer logs on, relinked by name where possible."""
    return orphans(read_table(spark, base_dir, "audit_log"))
