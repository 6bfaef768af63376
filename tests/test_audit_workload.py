import pytest
from pyspark.sql import functions as F

from opsframe.functions.text import one_line, utf16_slice
from opsframe.plans import audit as a
from opsframe.plans import workload as w
from tests.oracle import assert_matches

CASES = [
    (a.audit_select, a.AUDIT_SELECT_SQL, None),
    (a.audit_report, a.AUDIT_REPORT_SQL, ["event_time"]),
    (a.restricted_logons, a.RESTRICTED_LOGONS_SQL, ["event_time"]),
    (w.workload_avg_cpu, w.WORKLOAD_AVG_CPU_SQL, ["rank", "query_hash"]),
    (w.workload_total_cpu, w.WORKLOAD_TOTAL_CPU_SQL, ["server_name", "plan_handle", "statement_start_offset"]),
    (w.workload_statement_cpu, w.WORKLOAD_STATEMENT_CPU_SQL, None),
]


@pytest.mark.parametrize("job, sql, order", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, sf001, job, sql, order):
    assert assert_matches(job(spark, sf001), sf001, sql, order) > 0


@pytest.mark.parametrize("job, sql, order", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_on_odd_rows(spark, odd, job, sql, order):
    assert_matches(job(spark, odd), odd, sql, order)


def test_utf16_slice_counts_surrogate_pairs(spark):
    # Made-up batch text with a character outside the basic plane.
    df = spark.createDataFrame([("ab\U0001F600cd\r\nef",)], "t string")
    got = df.select(
        utf16_slice(F.col("t"), F.lit(0), F.lit(2)).alias("a"),
        utf16_slice(F.col("t"), F.lit(8), F.lit(-1)).alias("b"),
        one_line(F.col("t"), 5).alias("c"),
    ).first()
    assert got.a == "ab" and got.b == "cd\r\nef" and got.c == "ab\U0001F600cd"


def test_rule_match_ignores_nulls(spark):
    # Made-up audit events.
    ev = spark.createDataFrame(
        [("DL  ", None, None, None), ("SL  ", "sales", "Jorul", "x"), ("SL  ", None, None, "CORP\\OrorHal"), ("SL  ", None, "Jorul", None)],
        "action_id string, schema_name string, object_name string, server_principal_name string",
    )
    assert a.select_events(ev, a.DEFAULT_RULES).count() == 3
