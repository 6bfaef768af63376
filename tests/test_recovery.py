"""Recovery point exposure against a plain search, on backup histories made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from opsframe.operators.sequence import running_by_key
from opsframe.plans import backups
from opsframe.sources.tables import BACKUP_HISTORY
from pyspark.sql import functions as F
from tests.oracle import assert_matches

START = dt.datetime(2024, 10, 1)


def plain(rows, rpo=30):
    found = {}
    for db in {row["database_name"] for row in rows}:
        own = [row for row in rows if row["database_name"] == db and row["finished_at"]]
        logs = [row for row in own if row["kind"] == "L"]
        bases = {row["first_seq"] for row in own if row["kind"] == "D" and not row["is_copy_only"]}
        images = [row for row in own if row["kind"] == "D" or row["kind"] == "I" and row["base_seq"] in bases]

        def covered(begin, end):
            while begin < end:
                reach = max((log["last_seq"] for log in logs if log["first_seq"] <= begin), default=begin)
                if reach <= begin:
                    return False
                begin = reach
            return True

        usable = images + [log for log in logs if any(i["last_seq"] <= log["last_seq"] and covered(i["last_seq"], log["first_seq"]) for i in images)]
        if not usable:
            continue
        times = sorted(row["finished_at"] for row in usable)
        spans = [((b - a) / dt.timedelta(minutes=1), a, b) for a, b in zip(times, times[1:])]
        worst = min(spans, key=lambda span: (-span[0], span[1]), default=(None, None, None))
        found[db] = (len(usable), *worst, sum(span[0] > rpo for span in spans))
    return found


def test_equals_a_plain_search_on_random_chains(spark):
    pick = random.Random(12)
    rows = []
    for db in range(40):
        at = 0
        for k in range(pick.randrange(1, 14)):
            kind = pick.choice("DILLLL")
            first = max(0, at + pick.choice([-3, 0, 0, 0, 0, 2]))
            last = first + pick.randrange(0, 6) if kind != "L" else first + pick.randrange(1, 6)
            at = last if kind == "L" else at
            fulls = [row["first_seq"] for row in rows if row["database_name"] == f"db{db}" and row["kind"] == "D"]
            finished = START + dt.timedelta(minutes=pick.randrange(0, 400)) if pick.random() > 0.1 else None
            rows.append({
                "backup_id": len(rows), "server_name": "s", "database_name": f"db{db}", "kind": kind, "is_copy_only": pick.random() < 0.3,
                "first_seq": first, "last_seq": last, "base_seq": pick.choice([*fulls, 999]) if kind == "I" else None,
                "started_at": START, "finished_at": finished, "size_bytes": 1, "device_path": "d",
            })
    frame = spark.createDataFrame([tuple(row[f.name] for f in BACKUP_HISTORY) for row in rows], BACKUP_HISTORY).repartition(4)
    found = {row[0]: tuple(row)[1:] for row in backups.exposure(frame, 30).collect()}
    assert found == plain(rows)


def test_matches_reference_sql(spark, sf001, odd):
    assert assert_matches(backups.recovery_point_exposure(spark, sf001), sf001, backups.RECOVERY_POINT_EXPOSURE_SQL) > 0
    assert_matches(backups.recovery_point_exposure(spark, odd), odd, backups.RECOVERY_POINT_EXPOSURE_SQL)


def test_running_values_carry_over_ranges(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["hot", "hot", "rare", None]), pick.randrange(300), k, pick.choice([None, pick.randrange(99)])) for k in range(900)]
    frame = spark.createDataFrame(rows, "key string, at long, id long, value long")
    for own in (True, False):
        done = running_by_key(frame, ["key"], "at", {"top": ("max", F.col("value")), "total": ("sum", F.col("value")), "low": ("min", F.col("value"))}, ["id"], own)
        for row in done.collect():
            before = [v for k, at, id, v in rows if k == row.key and v is not None and ((at, id) < (row["at"], row.id) or own and id == row.id)]
            assert (row.top, row.total, row.low) == ((max(before), sum(before), min(before)) if before else (None, None, None))
