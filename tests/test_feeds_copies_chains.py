"""Delimited feeds, digests of copies, files of several layouts, blocking chains and latest runs.

All rows that are not read from the stored tables are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from opsframe.operators.snapshots import compare_all_buckets
from opsframe.plans import capacity, reports
from opsframe.sources.tables import ROW_CHANGES, ROW_CHANGES_EVOLVED, read_across_schemas
from tests.oracle import assert_matches

AWKWARD = [
    None, "", " ", "  padded ", "007", "a,b", 'say "hi"', '"', '""', "\\", "\\\\", 'end\\"', "two\nlines", "carriage\r\nreturn", "\r", "\n", "tab\t", "é漢字🙂",
    "null", "NULL", "#note", "'", ",", '",\n"', "\\n", "2024-01-01", "1e5", "\x01", "\xa0",
]


def test_digests_see_every_difference_and_no_order(spark):
    schema = "id long, a string, b string, at timestamp_ntz"
    moment = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [(k, f"a{k}", None if k % 3 else "", moment) for k in range(40)]
    changed = {
        1: [(1, None, "a1", moment)], 2: [rows[2], rows[2]], 3: [], 4: [(4, "a4", "", moment)], 5: [(5, "a5", None, moment + dt.timedelta(microseconds=1))],
        6: [(6, "a6-", "", moment)], -1: [(-1, "x", "y", None)],
    }
    copy = [row for row in rows if row[0] not in changed] + [row for own in changed.values() for row in own]
    random.Random(1).shuffle(copy)
    found = compare_all_buckets(spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema).repartition(5), "id", 50).collect()
    assert {row.bucket for row in found if not row.same} == {key % 50 for key in changed}
    assert {(row.bucket, row.source_rows, row.copy_rows) for row in found if row.bucket in (2, 3, 49)} == {(2, 1, 2), (3, 1, 0), (49, 0, 1)}
    assert all((row.source_checksum is None) == (row.source_rows == 0) for row in found)


def test_files_of_one_layout_have_all_columns(spark, scratch):
    row = (1, 2, "I", 3, "Ann", None, None, dt.date(1980, 1, 1), 1, 2, None, dt.datetime(2024, 1, 1))
    old = spark.createDataFrame([row], ROW_CHANGES)
    old.write.parquet(f"{scratch}/old")
    assert [tuple(r) for r in read_across_schemas(spark, [f"{scratch}/old"], ROW_CHANGES_EVOLVED).collect()] == [(*row, None)]
    old.drop("cars_owned").withColumn("age", F.lit(44)).write.parquet(f"{scratch}/new")
    both = read_across_schemas(spark, [f"{scratch}/new", f"{scratch}/old"], ROW_CHANGES_EVOLVED)
    assert {(r.cars_owned, r.age) for r in both.collect()} == {(2, None), (None, 44)} and both.schema == ROW_CHANGES_EVOLVED


def test_heads_of_long_and_circular_chains(spark):
    pick = random.Random(4)
    waits = {k: pick.choice([None, k - 1, k - 1, pick.randrange(k)]) for k in range(1, 400)} | {0: None} | {k: k - 1 for k in range(1000, 1130)}
    waits |= {999: None, 2000: 2001, 2001: 2002, 2002: 2000, 2003: 2000}
    found = {row.request_id: (row.blocked_by, row.head_id, row.steps) for row in capacity.chain_heads(
        spark.createDataFrame(list(waits.items()), "request_id long, blocked_by long").repartition(4)).collect()}
    expected = {}
    for request, blocker in waits.items():
        if blocker is not None:
            head, steps = blocker, 1
            while waits[head] is not None and steps < 2000:
                head, steps = waits[head], steps + 1
            expected[request] = (blocker, head, steps) if steps < 2000 else (blocker, None, None)
    assert found == expected


def test_latest_runs(spark, sf001, odd):
    job = reports.latest_report_runs(spark, sf001)
    assert assert_matches(job, sf001, reports.LATEST_REPORT_RUNS_SQL) > 0
    assert_matches(reports.latest_report_runs(spark, odd), odd, reports.LATEST_REPORT_RUNS_SQL)
    plan = job._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_concurrent_runs(spark, sf001, odd):
    assert assert_matches(reports.report_concurrency(spark, sf001), sf001, reports.REPORT_CONCURRENCY_SQL) > 0
    assert_matches(reports.report_concurrency(spark, odd), odd, reports.REPORT_CONCURRENCY_SQL)
