"""Dependencies between database objects: what a change could break, and which tables a login
reaches through views and procedures without a permission on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.plans.entitlements import effective
from opsframe.session import ensure_checkpoint_dir
from opsframe.sources.tables import read_table

NAMES = ["database_name", "schema_name", "object_name"]


def references(deps: DataFrame) -> DataFrame:
    """Each reference once: ``dependent`` refers to ``object``, both as structs of three names."""
    own, other = (F.struct(*[F.col(prefix + n).alias(n) for n in NAMES]) for prefix in ("", "referenced_"))
    return deps.select(own.alias("dependent"), other.alias("object")).distinct()


def reachable(edges: DataFrame) -> DataFrame:
    """All pairs of ``dependent`` and ``object`` with the fewest ``steps`` between them.

    Each round adds one step to the pairs found in the last one and keeps the new pairs, so
    circles end by themselves. The joins are merges, so that no round gathers pairs in the driver to
    send them to all tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    found = latest = edges.withColumn("steps", F.lit(1))
    steps = 1
    while not latest.isEmpty():
        steps += 1
        longer = latest.select(F.col("dependent").alias("through"), "object").join(
            edges.select("dependent", F.col("object").alias("through")).hint("merge"), "through")
        pairs = longer.select("dependent", "object").distinct()
        latest = pairs.join(found.hint("merge"), ["dependent", "object"], "left_anti").withColumn("steps", F.lit(steps)).checkpoint()
        found = found.unionByName(latest)
    return found


def change_impact(deps: DataFrame) -> DataFrame:
    """Every object with all views and procedures that depend on it over any number of steps."""
    return reachable(references(deps)).select(
        *[F.col(f"object.{n}").alias(n) for n in NAMES], *[F.col(f"dependent.{n}").alias(f"dependent_{n}") for n in NAMES], "steps")


def tables_through_code(deps: DataFrame, permissions: DataFrame) -> DataFrame:
    """Tables that logins reach through a view or procedure they may use.

    Permissions on a table are not checked where the code that refers to it has the same owner, at
    every step on the way. A step into another database also needs ownership chaining in both.
    """
    same_place = F.col("database_name") == F.col("referenced_database_name")
    chained = deps.filter((F.col("owner_name") == F.col("referenced_owner_name"))
                          & (same_place | (F.col("database_chaining") & F.col("referenced_database_chaining"))))
    tables = deps.filter(F.col("referenced_type") == "TABLE").select(
        F.struct(*[F.col(f"referenced_{n}").alias(n) for n in NAMES]).alias("object")).distinct()
    paths = reachable(references(chained)).join(tables.hint("merge"), "object", "left_semi")
    entry = F.struct(*[F.col(n) for n in NAMES])
    allowed = permissions.filter("allowed and permission in ('SELECT', 'EXECUTE')").select("login", entry.alias("dependent")).distinct()
    return paths.join(allowed.hint("merge"), "dependent").select(
        "login", *[F.col(f"dependent.{n}").alias(n) for n in NAMES], *[F.col(f"object.{n}").alias(f"table_{n}") for n in NAMES], "steps")


def object_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every database object, the views and procedures that a change to it could break."""
    return change_impact(read_table(spark, base_dir, "object_dependencies"))


def indirect_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables that logins reach through views and procedures by ownership chains."""
    return tables_through_code(read_table(spark, base_dir, "object_dependencies"), effective(read_table(spark, base_dir, "audit_log")))


OBJECT_CHANGE_IMPACT_SQL = """
WITH RECURSIVE refs AS (
  SELECT DISTINCT row(database_name, schema_name, object_name) AS dep,
         row(referenced_database_name, referenced_schema_name, referenced_object_name) AS obj
  FROM object_dependencies
),
walk(dep, obj, steps) AS (
  SELECT dep, obj, 1 FROM refs
  UNION
  SELECT r.dep, w.obj, w.steps + 1 FROM walk w JOIN refs r ON r.obj = w.dep WHERE w.steps < 40
)
SELECT obj[1] AS database_name, obj[2] AS schema_name, obj[3] AS object_name,
       dep[1] AS dependent_database_name, dep[2] AS dependent_schema_name, dep[3] AS dependent_object_name,
       CAST(min(steps) AS INTEGER) AS steps
FROM walk GROUP BY obj, dep
"""
