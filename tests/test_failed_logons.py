"""Bursts of failed logons, from a table and from files that arrive in two deliveries."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from opsframe.plans.sessions import FAILED_LOGON_BURSTS_SQL, failed_logon_bursts
from opsframe.sources.tables import AUDIT_LOG, read_table
from opsframe.streaming.audit import watch_failed_logons
from tests.oracle import assert_matches


def test_bursts_match_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_matches(failed_logon_bursts(read_table(spark, folder, "audit_log")), folder, FAILED_LOGON_BURSTS_SQL) > 0


def test_bursts_grow_with_late_files(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "audit_log")
    places = [f"{scratch}/{name}" for name in ("landing", "out", "progress")]
    late = F.pmod(F.xxhash64("event_time"), F.lit(2)) == 0
    for part in (log.filter(~late), log.filter(late)):
        part.write.mode("append").parquet(places[0])
        found = watch_failed_logons(spark, *places, file_format="parquet")
    assert assert_matches(found, sf0001, FAILED_LOGON_BURSTS_SQL) > 0
    assert assert_matches(watch_failed_logons(spark, *places, file_format="parquet"), sf0001, FAILED_LOGON_BURSTS_SQL) > 0


def test_bursts_of_a_busy_login_equal_a_plain_search(spark):
    # Logons are made up for this test; many fall on the same minute or exactly one gap apart.
    pick, start, gap = random.Random(9), dt.datetime(2024, 3, 1), dt.timedelta(minutes=10)
    rows = []
    for number in range(900):
        row = dict.fromkeys(AUDIT_LOG.fieldNames())
        action = pick.choice(["LGIF", "LGIF", "LGIF", "LGIS", "SL  "])
        row |= {
            "event_time": start + dt.timedelta(minutes=pick.randrange(6000)), "sequence_number": number, "action_id": action,
            "succeeded": action != "LGIF" and pick.random() > 0.2, "session_id": 1, "server_principal_name": pick.choice(["Ann", "ann", "ANN", "bob"]),
            "server_instance_name": "srv", "host_name": pick.choice(["h1", "h2", None]), "audit_name": "n", "file_name": "f",
        }
        rows.append(row)
    expected = set()
    for login in ("ann", "bob"):
        own = sorted((r for r in rows if r["server_principal_name"].lower() == login), key=lambda r: r["event_time"])
        entered = [r["event_time"] for r in own if r["action_id"] == "LGIS" and r["succeeded"]]
        bursts = []
        for row in (r for r in own if r["action_id"] == "LGIF"):
            if not bursts or row["event_time"] > bursts[-1][-1]["event_time"] + gap:
                bursts.append([])
            bursts[-1].append(row)
        for burst in bursts:
            first, last = burst[0]["event_time"], burst[-1]["event_time"]
            then = min((at for at in entered if first <= at <= last + gap), default=None)
            expected.add((login, first, last, len(burst), len({r["host_name"] for r in burst} - {None}), then))
    log = spark.createDataFrame([tuple(r.values()) for r in [*rows, *rows[:80]]], AUDIT_LOG).repartition(4)
    found = [tuple(r) for r in failed_logon_bursts(log, 10).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert max(row[3] for row in found) > 5 and any(row[5] for row in found) and not all(row[5] for row in found)
