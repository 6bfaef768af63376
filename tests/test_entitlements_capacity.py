import datetime as dt

from pyspark.sql import functions as F

from opsframe.plans import capacity as cap
from opsframe.plans import entitlements as ent
from opsframe.sources.tables import AUDIT_LOG
from tests.oracle import assert_matches


def _events(spark, rows):
    # Made-up audit events: (action, login, database principal, statement).
    base = dt.datetime(2024, 1, 1)
    full = [
        (base + dt.timedelta(minutes=i), 1, a, True, 1, login, principal, "srv", "db1", None, None, stmt, None,
         "host", "SecurityAudit", "f1")
        for i, (a, login, principal, stmt) in enumerate(rows)
    ]
    return spark.createDataFrame(full, AUDIT_LOG)


STEPS = [
    ("G   ", "dba", "dbo", "GRANT SELECT ON [sales].[orders] TO [auditor]"),
    ("SL  ", "ann", "readers", None),
    ("G   ", "dba", "dbo", "GRANT SELECT ON SCHEMA::[sales] TO [ann]"),
    ("G   ", "dba", "dbo", "GRANT INSERT ON SCHEMA::[sales] TO [ann]"),
    ("G   ", "dba", "dbo", "GRANT SELECT ON [sales].[orders] TO [readers]"),
    ("D   ", "dba", "dbo", "DENY SELECT ON [sales].[orders] TO [ann]"),
    ("R   ", "dba", "dbo", "REVOKE SELECT ON [sales].[orders] FROM [ann]"),
]


def _allowed(spark, upto):
    rows = ent.effective(_events(spark, STEPS[:upto])).filter(
        (F.col("login") == "ann") & (F.col("object_name") == "orders")).collect()
    return {r.permission: r.allowed for r in rows}


def test_grant_deny_revoke_steps(spark):
    assert _allowed(spark, 3) == {"SELECT": True}
    assert _allowed(spark, 4) == {"SELECT": True, "INSERT": True}
    assert _allowed(spark, 6) == {"SELECT": False, "INSERT": True}
    assert _allowed(spark, 7) == {"SELECT": True, "INSERT": True}


def test_orphan_users_and_relink(spark):
    events = _events(spark, [
        ("CR  ", "dba", "dbo", "CREATE USER [CORP\\gone] FOR LOGIN [CORP\\gone]"),
        ("CR  ", "dba", "dbo", "CREATE USER [CORP\\Back] FOR LOGIN [CORP\\old_back]"),
        ("CR  ", "dba", "dbo", "CREATE USER [CORP\\here] FOR LOGIN [CORP\\here]"),
        ("LGIS", "CORP\\here", None, None),
        ("LGIS", "CORP\\back", None, None),
    ])
    got = {r.user_name: r.relinked_login for r in ent.orphans(events).collect()}
    assert got == {"CORP\\gone": None, "CORP\\Back": "CORP\\back"}


def test_workload_sessions_matches_reference_sql(spark, sf001):
    assert_matches(cap.workload_sessions(spark, sf001), sf001, cap.WORKLOAD_SESSIONS_SQL)


def test_file_space_and_advice_formulas(spark):
    files = spark.createDataFrame([("a", 1280, 1000)], "file_name string, size_pages long, used_pages long")
    r = cap.file_space(files).first()
    assert (r.size_mb, r.free_mb, r.free_kb, r.free_pages) == (10.0, 10.0 - 1000 / 128.0, 2240, 280)
    rows = spark.createDataFrame([(1, 30.0), (2, 30.5)], "object_id long, fragmentation_pct double")
    cols = spark.createDataFrame([(1, 20, 100), (2, 21, 100)], "object_id long, deleted_rows long, total_rows long")
    advice = {(x.object_id, x.kind): x.action for x in cap.maintenance_advice(rows, cols).collect()}
    assert advice == {(1, "rowstore"): "REORGANIZE", (2, "rowstore"): "REBUILD",
                      (1, "columnstore"): "NONE", (2, "columnstore"): "REORGANIZE"}


def test_cache_by_database_keeps_null_and_zero_apart(spark):
    buffers = spark.createDataFrame([(None, True), (0, False), (0, True), (3, False)], "reldatabase int, isdirty boolean")
    dbs = spark.createDataFrame([(3, "sales")], "oid int, datname string")
    got = sorted((r.reldatabase if r.reldatabase is not None else -1, r.database_name, r.buffers)
                 for r in cap.cache_by_database(buffers, dbs).collect())
    assert got == [(-1, "", 1), (0, "", 2), (3, "sales", 1)]
