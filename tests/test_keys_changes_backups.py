import pytest
from pyspark.sql import functions as F

from opsframe.operators import dml
from opsframe.plans import backups as b
from opsframe.plans import keys as k
from opsframe.plans import rowchanges as rc
from tests.oracle import assert_matches

CASES = [
    (k.dense_order_keys, k.DENSE_ORDER_KEYS_SQL),
    (k.shared_sequence, k.SHARED_SEQUENCE_SQL),
    (rc.orders_update, rc.ORDERS_UPDATE_SQL),
    (rc.orders_delete, rc.ORDERS_DELETE_SQL),
    (rc.feed_truncate_reload, rc.FEED_TRUNCATE_RELOAD_SQL),
    (rc.feed_constraint_check, rc.FEED_CONSTRAINT_CHECK_SQL),
    (b.log_chain_gaps, b.LOG_CHAIN_GAPS_SQL),
    (b.backup_retention, b.BACKUP_RETENTION_SQL),
    (b.restore_chain, b.RESTORE_CHAIN_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_dense_keys_do_not_depend_on_partitioning(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/rental_orders.parquet").select("order_id", "order_date")
    a = k.dense_keys(orders, ["order_date", "order_id"], seed=100, step=10)
    b_ = k.dense_keys(orders.repartition(7, "order_id"), ["order_date", "order_id"], seed=100, step=10)
    assert sorted(a.collect()) == sorted(b_.collect())
    keys = sorted(r.surrogate_key for r in a.collect())
    assert keys == list(range(100, 100 + 10 * len(keys), 10))


def test_shared_sequence_small_case_and_next_value(spark):
    t1 = spark.createDataFrame([(1, 1), (2, 2), (5, 5), (7, 7)], "source_id long, at long")
    t2 = spark.createDataFrame([(3, 3), (4, 4), (6, 6), (8, 8)], "source_id long, at long")
    rows, nxt = k.shared_numbers({"t1": t1, "t2": t2}, start=1)
    got = {(r.source, r.source_id): r.seq_value for r in rows.collect()}
    assert [got[("t1", i)] for i in (1, 2, 5, 7)] == [1, 2, 5, 7] and nxt == 9


def test_update_reads_old_values_and_delete_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 10, None), (2, 20, 5)], "id int, a int, b int")
    upd = dml.update_rows(df, {"a": F.col("b"), "b": F.col("a")}, F.col("id") == 2).collect()
    assert (upd[1].a, upd[1].b) == (5, 20)
    kept = dml.delete_rows(df, F.col("b") > 1)
    assert [r.id for r in kept.collect()] == [1]


def test_insert_with_defaults(spark):
    target = spark.createDataFrame([(1, "a", 3.0)], "id long, name string, v double")
    rows = spark.createDataFrame([(2,)], "id long")
    out = dml.insert_with_defaults(target, rows, {"name": F.lit("n/a")}).collect()
    assert out[1].name == "n/a" and out[1].v is None


def test_quarantine_splits_rows(spark, sf001):
    feeds = spark.read.parquet(f"{sf001}/feed_customers.parquet")
    clean, bad = dml.quarantine(feeds, rc.FEED_KEY, rc.FEED_NOT_NULL, rc.FEED_MAX_LEN)
    assert clean.count() + bad.count() == feeds.count() and bad.count() > 0
