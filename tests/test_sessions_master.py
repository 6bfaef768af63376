"""Login sessions and the customer master, on stored tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from opsframe.functions.dates import ts
from opsframe.plans import sessions
from opsframe.sources.tables import AUDIT_LOG
from tests.oracle import assert_matches

START = dt.datetime(2024, 1, 1)


def test_sessions_match_reference_sql(spark, sf0001, sf001, odd):
    assert assert_matches(sessions.login_sessions(spark, sf001), sf001, sessions.LOGIN_SESSIONS_SQL) > 0
    for folder in (sf0001, odd):
        assert_matches(sessions.login_sessions(spark, folder), folder, sessions.LOGIN_SESSIONS_SQL)


def test_sessions_of_one_busy_connection_equal_a_plain_search(spark):
    pick = random.Random(5)
    rows = []
    for _ in range(600):
        row = dict.fromkeys(AUDIT_LOG.fieldNames())
        action = pick.choice(["LGIS", "LGO ", "SL  ", "SL  ", "LGIF"])
        row |= {
            "event_time": START + dt.timedelta(minutes=pick.randrange(400)), "sequence_number": 1, "action_id": action, "succeeded": pick.random() > 0.1,
            "session_id": pick.choice([7, 7, 7, 8]), "server_principal_name": pick.choice(["ann", "bob"]), "server_instance_name": "srv",
            "database_name": pick.choice(["a", "b", None]), "statement": pick.choice(["x", "y", None]), "audit_name": "n", "file_name": "f",
        }
        rows.append(tuple(row.values()))
    names = AUDIT_LOG.fieldNames()
    log = [dict(zip(names, row)) for row in {row for row in rows if row[names.index("succeeded")]}]
    expected = {}
    for at, session in {(e["event_time"], e["session_id"]) for e in log if e["action_id"] == "LGIS"}:
        own = [e for e in log if e["session_id"] == session and e["event_time"] >= at]
        end = min((e["event_time"] for e in own if e["action_id"] in ("LGIS", "LGO ") and e["event_time"] > at), default=None)
        own = [e for e in own if end is None or e["event_time"] < end]
        login = min(e["server_principal_name"] for e in own if e["action_id"] == "LGIS")
        databases = sorted({e["database_name"] for e in own} - {None})
        expected["srv", session, login, at, end, sum(e["statement"] is not None for e in own)] = databases
    frame = spark.createDataFrame(rows, AUDIT_LOG).repartition(3)
    assert {tuple(row)[:-1]: row.databases for row in sessions.rebuild_sessions(frame).collect()} == expected
    moment = START + dt.timedelta(minutes=200)
    open_then = {tuple(row)[:-1] for row in sessions.rebuild_sessions(frame, ts(str(moment))).collect()}
    assert open_then == {key for key in expected if key[3] <= moment and (key[4] is None or key[4] > moment)} and open_then
