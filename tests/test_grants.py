"""Permission statements and unused grants, on audit events made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

from opsframe.plans import entitlements
from opsframe.sources.tables import AUDIT_ACTIONS, AUDIT_LOG

START = dt.datetime(2024, 1, 1)
ACTIONS = [("SL  ", "SELECT"), ("SL  ", "SELECT"), ("IN  ", "INSERT"), ("G   ", "GRANT"), ("D   ", "DENY"), ("R   ", "REVOKE"), ("VDST", "view  state")]


def event(action, minute, statement=None, principal=None, object="orders", ok=True, schema="sales"):
    row = dict.fromkeys(AUDIT_LOG.fieldNames())
    row |= {
        "event_time": START + dt.timedelta(minutes=minute), "sequence_number": 1, "action_id": action, "succeeded": ok, "session_id": 1,
        "server_principal_name": "dba", "database_principal_name": principal, "server_instance_name": "srv", "database_name": "db1",
        "schema_name": schema, "object_name": object, "statement": statement, "audit_name": "a", "file_name": "f",
    }
    return tuple(row.values())


def test_lists_brackets_and_options_are_read(spark):
    statements = {
        "grant select, Insert ON [sales].[orders] TO [ann], bob , [CORP\\x, y];": {("SELECT", "INSERT"), ("ann", "bob", "CORP\\x, y")},
        "GRANT VIEW  DEFINITION\nON OBJECT::sales.orders\nTO [a]]b] WITH GRANT OPTION ;": {("VIEW DEFINITION",), ("a]b",)},
        "REVOKE SELECT ON [a TO b].[x on y] FROM CORP\\ann": {("SELECT",), ("CORP\\ann",)},
        "DENY SELECT TO ann": None, "GRANT SELECT ON x TO": None, "SELECT 1": None, None: None,
    }
    rows = [event("G   ", k, statement) for k, statement in enumerate(statements)]
    found = entitlements.permission_statements(spark.createDataFrame(rows, AUDIT_LOG)).collect()
    expected = {(statement, *pair) for statement, own in statements.items() if own for pair in product(*sorted(own, key=lambda names: names[0].upper() != names[0]))}
    assert {(row.statement, row.permission, row.principal) for row in found} == expected and len(found) == len(expected)


def test_failed_statements_and_names_without_brackets(spark):
    rows = [
        event("G   ", 1, "GRANT SELECT ON sales.orders TO ann, [bob]"), event("D   ", 2, "DENY SELECT ON sales.orders TO ann", ok=False),
        event("R   ", 3, "REVOKE SELECT ON [sales].[orders] FROM bob"), event("G   ", 4, "GRANT INSERT ON SCHEMA::sales TO bob", object=None),
    ]
    found = {tuple(row) for row in entitlements.permission_entries(spark.createDataFrame(rows, AUDIT_LOG)).collect()}
    assert found == {("db1", "ann", "SELECT", "sales", "orders", "GRANT"), ("db1", "bob", "INSERT", "sales", None, "GRANT")}


def test_unused_grants_equal_a_plain_search(spark):
    pick = random.Random(7)
    rows, log = [], []
    for _ in range(900):
        minute, object, ok, kind = pick.randrange(200), pick.choice(["orders", "lines", None]), pick.random() > 0.2, pick.choice(["G", "G", "R", "D", "SL", "IN", "VDST"])
        if kind in "GRD":
            permissions, people = pick.sample(["select", "INSERT", "VIEW  STATE", "DELETE"], 2), pick.sample(["ann", "Ann", "bob", "eve", "joe", "kim"], 2)
            verb, to = {"G": ("GRANT", "TO"), "R": ("REVOKE", "FROM"), "D": ("DENY", "TO")}[kind]
            rows.append(event(f"{kind:4}", minute, f"{verb} {', '.join(permissions)} ON [sales].[x] {to} [{people[0]}],{people[1]}", "dbo", object, ok))
            log += [(minute, object, ok, " ".join(p.upper().split()), person, kind == "G") for p in permissions for person in people]
        else:
            person = pick.choice(["ann", "bob", None])
            rows.append(event(f"{kind:4}", minute, "any", person, object, ok))
            log.append((minute, object, ok, {"SL": "SELECT", "IN": "INSERT", "VDST": "VIEW STATE"}[kind], person, False))
    log = [entry[:2] + entry[3:] for entry in log if entry[2] and entry[1] and entry[3:][1]]
    expected = set()
    for object, permission, person in {entry[1:4] for entry in log}:
        own = [(minute, granted) for minute, *key, granted in log if key == [object, permission, person]]
        granted = max((minute for minute, grant in own if grant), default=None)
        if granted is not None and not any(minute >= granted and not grant for minute, grant in own):
            expected.add(("db1", "sales", object, permission, person, START + dt.timedelta(minutes=granted)))
    actions = [(action, name, "TABLE", None, None) for action, name in ACTIONS]
    found = entitlements.never_used(spark.createDataFrame(rows, AUDIT_LOG).repartition(3), spark.createDataFrame(actions, AUDIT_ACTIONS)).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 5


def test_stored_tables(spark, sf001, odd):
    assert entitlements.unused_grants(spark, sf001).count() > 0
    entitlements.unused_grants(spark, odd).collect()
