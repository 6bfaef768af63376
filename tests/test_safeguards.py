"""Cases in which rows, differences or keys could slip through unnoticed."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import uuid
from types import SimpleNamespace

import pytest

from opsframe.operators import dml, snapshots
from opsframe.plans import dependencies, entitlements, reconciliation
from opsframe.session import ensure_checkpoint_dir
from tests.oracle import assert_matches

KEY = "made-up-key-for-this-test-012345"

ENCRYPT = """
import sys
from opsframe.plans import protection
from opsframe.session import build_session
folder, key = sys.argv[1:]
conf = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://" + folder, "spark.eventLog.compress": "false", "spark.checkpoint.dir": folder + "/c"}
spark = build_session(master="local[1]", conf=conf)
rows = spark.createDataFrame([("1", "555")], "id string, phone string")
cipher = protection.encrypt_columns(rows, {"phone": "c"}, key, ["id"])
cipher.collect()
protection.searchable(rows, "phone", key, key, ["id"], "p").collect()
protection.rekey(cipher, "c", key, key[::-1], ["id"]).collect()
spark.stop()
"""


def test_copy_check_sees_a_value_moved_to_a_null_column(spark, scratch):
    schema = "id long, a string, b string"
    paths = [os.path.join(scratch, name) for name in ("source", "copy")]
    spark.createDataFrame([(1, "x", None), (2, "y", "z")], schema).write.parquet(paths[0])
    spark.createDataFrame([(1, None, "x"), (2, "y", "z")], schema).write.parquet(paths[1])
    found = snapshots.verify_copy(*[spark.read.parquet(p) for p in paths], "id")
    assert sorted(r.side for r in found["rows"].collect()) == ["copy_only", "source_only"]
    assert found["files"].count() >= 1


def test_reload_replaces_all_partitions_in_both_overwrite_modes(spark, scratch):
    for mode in ("static", "dynamic"):
        name = f"landing_{uuid.uuid4().hex}"
        old = spark.createDataFrame([(1, "a"), (2, "b")], "id int, feed string")
        old.write.format("parquet").option("path", os.path.join(scratch, name)).partitionBy("feed").saveAsTable(name)
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            rows = dml.truncate_reload(spark, name, spark.createDataFrame([(3, "a")], "id int, feed string")).collect()
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            spark.sql(f"DROP TABLE {name}")
        assert [tuple(r) for r in rows] == [(3, "a")]


def test_repeated_null_keys_are_set_apart(spark):
    rows = spark.createDataFrame([(None, "x"), (None, "y"), (1, "z")], "id int, v string")
    clean, violating = dml.quarantine(rows, ["id"], [], {})
    assert (clean.count(), violating.count()) == (1, 2)


def test_cluster_without_a_shared_folder_is_refused():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_keys_stay_out_of_the_event_log(scratch):
    folder = os.path.join(scratch, "events")
    os.makedirs(folder)
    subprocess.run([sys.executable, "-c", ENCRYPT, folder, KEY], check=True, capture_output=True, timeout=300)
    logs = [p for p in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(p) and "/c/" not in p]
    text = "".join(open(p, errors="replace").read() for p in logs)
    assert "aesencrypt" in text.lower().replace("_", "")
    for key in (KEY, KEY[::-1]):
        assert key not in text and key.encode().hex() not in text.lower()


def events(spark, rows):
    """Made-up audit events: action, login, schema, object, statement."""
    data = [(i, a, login, s, o, text) for i, (a, login, s, o, text) in enumerate(rows)]
    df = spark.createDataFrame(data, "sequence_number int, action_id string, server_principal_name string, schema_name string, object_name string, statement string")
    return df.selectExpr(
        "timestamp_ntz '2024-01-01' event_time", "true succeeded", "sequence_number", "action_id", "server_principal_name",
        "cast(null as string) database_principal_name", "'db' database_name", "schema_name", "object_name", "statement")


def test_schema_grants_reach_objects_without_entries_and_lists_are_split(spark):
    log = events(spark, [
        ("G", "admin", "s", None, "GRANT SELECT, INSERT ON SCHEMA::[s] TO [ann]"),
        ("SL", "ann", "s", "t", "SELECT 1"), ("LGIF", "bob", None, None, None), ("LGIS", "ann", None, None, None),
        ("CR", "admin", None, None, "CREATE USER [bob] FOR LOGIN [bob]"), ("CR", "admin", None, None, "CREATE USER [ann] FOR LOGIN [ann]"),
    ])
    held = {(r.login, r.object_name, r.permission) for r in entitlements.effective(log).collect() if r.allowed}
    assert held == {("ann", "t", "SELECT"), ("ann", "t", "INSERT")}
    assert [r.user_name for r in entitlements.orphans(log).collect()] == ["bob"]


def test_ownership_chains_stop_at_other_owners_and_databases(spark):
    names = ["database_name", "object_name", "owner_name", "database_chaining"]
    links = [
        ("db", "v", "dbo", False, "db", "p", "PROCEDURE", "dbo", False), ("db", "p", "dbo", False, "db", "t", "TABLE", "dbo", False),
        ("db", "p", "dbo", False, "db", "v", "VIEW", "dbo", False), ("db", "v", "dbo", False, "db", "other", "TABLE", "eve", False),
        ("db", "v", "dbo", True, "far", "t2", "TABLE", "dbo", False), ("db", "v", "dbo", True, "far", "t3", "TABLE", "dbo", True),
    ]
    columns = [*names, "referenced_database_name", "referenced_object_name", "referenced_type", "referenced_owner_name", "referenced_database_chaining"]
    deps = spark.createDataFrame(links, columns).selectExpr("*", "'s' schema_name", "'s' referenced_schema_name")
    allowed = spark.createDataFrame([("ann", "db", "s", "v", "SELECT", True)], "login string, database_name string, schema_name string, object_name string, permission string, allowed boolean")
    found = dependencies.tables_through_code(deps, allowed).collect()
    assert {(r.table_object_name, r.steps) for r in found} == {("t", 2), ("t3", 1)}


@pytest.fixture()
def no_broadcasts(spark):
    """Joins fail here if they gather a table in the driver to send it to all tasks."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def code_references(spark):
    """A circle of 5 views, the first of which refers to a table, all of one owner."""
    links = [(f"v{k}", f"v{(k + 1) % 5}", "VIEW") for k in range(5)] + [("v0", "t", "TABLE")]
    place = [f"'{value}' {side}{name}" for side in ("", "referenced_") for name, value in (("database_name", "db"), ("schema_name", "s"), ("owner_name", "dbo"))]
    return spark.createDataFrame(links, "object_name string, referenced_object_name string, referenced_type string").selectExpr(
        "*", *place, "false database_chaining", "false referenced_database_chaining")


def test_change_impact_gathers_no_pairs_in_the_driver(spark, no_broadcasts):
    found = {(r.object_name, r.dependent_object_name): r.steps for r in dependencies.change_impact(code_references(spark)).collect()}
    assert found == {(f"v{a}", f"v{b}"): (a - b - 1) % 5 + 1 for a in range(5) for b in range(5)} | {("t", f"v{b}"): -b % 5 + 1 for b in range(5)}


def test_tables_through_code_gather_no_pairs_in_the_driver(spark, no_broadcasts):
    allowed = spark.createDataFrame([("ann", "db", "s", "v3", "SELECT", True)], "login string, database_name string, schema_name string, object_name string, permission string, allowed boolean")
    found = dependencies.tables_through_code(code_references(spark), allowed).collect()
    assert [(r.login, r.object_name, r.table_object_name, r.steps) for r in found] == [("ann", "v3", "t", 3)]


def test_reports_equal_their_reference(spark, sf001):
    for job, sql in (
        (dependencies.object_change_impact, dependencies.OBJECT_CHANGE_IMPACT_SQL),
        (reconciliation.order_total_reconciliation, reconciliation.ORDER_TOTAL_RECONCILIATION_SQL),
        (reconciliation.plan_regressions, reconciliation.PLAN_REGRESSIONS_SQL),
    ):
        assert assert_matches(job(spark, sf001), sf001, sql) > 0
