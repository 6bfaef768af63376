from collections import Counter

import pytest
from pyspark.sql import functions as F

from opsframe.operators import changes as ch
from opsframe.operators import versions as vs
from opsframe.operators.sequence import chunks_of_rows, neighbor_by_key
from opsframe.plans import history as h
from tests.oracle import assert_matches

CASES = [
    (h.temporal_build, h.TEMPORAL_BUILD_SQL),
    (h.temporal_apply, h.TEMPORAL_APPLY_SQL),
    (h.temporal_as_of, h.TEMPORAL_AS_OF_SQL),
    (h.temporal_between, h.TEMPORAL_BETWEEN_SQL),
    (h.temporal_purge, h.TEMPORAL_PURGE_SQL),
    (h.temporal_ledger, h.TEMPORAL_LEDGER_SQL),
    (h.temporal_evolve, h.TEMPORAL_EVOLVE_SQL),
    (h.income_change_audit, h.INCOME_CHANGE_AUDIT_SQL),
    (h.committed_changes, h.COMMITTED_CHANGES_SQL),
    (h.change_guard, h.CHANGE_GUARD_SQL),
    (h.current_state_merge, h.CURRENT_STATE_MERGE_SQL),
    (h.snapshot_replay, h.SNAPSHOT_REPLAY_SQL),
    (h.snapshot_diff, h.SNAPSHOT_DIFF_SQL),
    (h.customer_ages, h.CUSTOMER_AGES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_jobs_match_reference_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_jobs_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_neighbor_matches_plain_window_with_tiny_chunks(spark):
    rows = [(k % 3, s, f"v{s}") for k, s in enumerate(range(1, 200, 3))] + [(7, 5, "x")]
    df = spark.createDataFrame(rows, "k int, s long, v string")
    got = neighbor_by_key(df, ["k"], "s", ["v"], "next", prefix="n_", width=4)
    want = df.withColumn("n_s", F.lead("s").over(__import__("pyspark.sql.window").sql.window.Window.partitionBy("k").orderBy("s")))
    assert sorted(got.select("k", "s", "n_s").collect()) == sorted(want.select("k", "s", "n_s").collect())
    prev = neighbor_by_key(df, ["k"], "s", ["v"], "prev", prefix="p_", width=4)
    lag = {(r.k, r.s): r.p_v for r in prev.collect()}
    assert lag[(1, 4)] is None and lag[(1, 13)] == "v4"


def _feed(spark):
    # Made-up change feed: txn 1 and 2 commit, 3 rolls back, 4 stays open.
    rows = [
        (1, 1, "I", 10, "a", "2024-01-01 00:00:00"),
        (2, 1, "I", 11, "b", "2024-01-01 00:00:00"),
        (3, None, "C", None, None, "2024-01-01 00:00:00"),
        (4, 2, "U", 10, "a2", "2024-02-01 00:00:00"),
        (4, 2, "U", 10, "a2", "2024-02-01 00:00:00"),
        (5, 2, "D", 11, None, "2024-02-01 00:00:00"),
        (6, 3, "U", 10, "bad", "2024-03-01 00:00:00"),
        (7, 3, "R", None, None, "2024-03-01 00:00:00"),
        (8, 4, "U", 10, "open", "2024-04-01 00:00:00"),
        (9, 2, "C", None, None, "2024-02-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "change_seq long, txn_id long, op string, customer_key long, first_name string, changed_at string")
    df = df.withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))
    # end records of txn 1 carry txn_id 1
    return df.withColumn("txn_id", F.when(F.col("change_seq") == 3, 1).otherwise(F.col("txn_id")))


def test_committed_changes_and_versions_small_feed(spark):
    committed = ch.committed_changes(_feed(spark))
    assert sorted(r.change_seq for r in committed.collect()) == [1, 2, 4, 5]
    versions = {r.change_seq: r for r in vs.build_versions(committed, "customer_key", ["first_name"]).collect()}
    assert set(versions) == {1, 2, 4}
    assert versions[1].valid_to == versions[4].valid_from and not versions[1].is_current
    assert versions[4].is_current and versions[4].valid_to.year == 9999
    assert not versions[2].is_current  # closed by the delete
    state = ch.state_at(committed, "customer_key", ["first_name"]).collect()
    assert [(r.customer_key, r.first_name) for r in state] == [(10, "a2")]


def same_rows(a, b) -> bool:
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_apply_equals_full_build_and_merge_is_idempotent(spark, sf001):
    full = h.temporal_build(spark, sf001)
    applied = h.temporal_apply(spark, sf001)
    assert same_rows(full, applied)
    untracked = h.temporal_apply(spark, sf001, track=False)
    assert untracked.filter(~F.col("is_current")).count() == 0
    changes = h.committed(spark, sf001)
    batch = changes.filter(F.col("change_seq") > h.DEFAULT_CUT)
    once = h.current_state_merge(spark, sf001)
    twice = ch.merge_batch(once, batch, "customer_key", h.CUSTOMER_PAYLOAD)
    assert same_rows(once, twice)


def test_versions_never_overlap(spark, sf001):
    v = h.temporal_build(spark, sf001).alias("a").join(
        h.temporal_build(spark, sf001).alias("b"),
        (F.col("a.customer_key") == F.col("b.customer_key")) & (F.col("a.change_seq") < F.col("b.change_seq")),
    )
    assert v.filter(F.col("a.valid_to") > F.col("b.valid_from")).count() == 0


def test_diff_replays_to_current(spark, sf001):
    changes = h.committed(spark, sf001)
    base = ch.state_at(changes, "customer_key", h.CUSTOMER_PAYLOAD, F.lit("2024-04-01").cast("timestamp_ntz")).drop("change_seq")
    cur = ch.state_at(changes, "customer_key", h.CUSTOMER_PAYLOAD, F.lit("2024-10-01").cast("timestamp_ntz")).drop("change_seq")
    diff = ch.diff_states(base, cur, "customer_key", h.CUSTOMER_PAYLOAD)
    replayed = ch.apply_diff(base, diff, "customer_key", h.CUSTOMER_PAYLOAD)
    assert same_rows(replayed, cur)


def test_purge_refused_while_tracking(spark, sf001):
    with pytest.raises(ValueError):
        vs.purge_history(h.temporal_build(spark, sf001), F.lit("2024-07-01").cast("timestamp_ntz"), tracking=True)


def test_evolve_refuses_mismatched_parts(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, 3)], "k int, v int")
    with pytest.raises(ValueError):
        vs.evolve_versions(a, b)


def test_apply_refuses_older_changes(spark, sf001):
    changes = h.committed(spark, sf001)
    existing = vs.build_versions(changes, "customer_key", h.CUSTOMER_PAYLOAD)
    old_batch = changes.filter(F.col("change_seq") <= h.DEFAULT_CUT)
    with pytest.raises(ValueError):
        vs.apply_versions(existing, old_batch, "customer_key", h.CUSTOMER_PAYLOAD)


def test_neighbor_with_a_hot_key_matches_plain_window(spark):
    from pyspark.sql.window import Window

    # One key holds a third of the rows; a small chunk width spreads it over many chunks.
    rows = [(0 if i % 3 == 0 else i % 17 + 1, 1000 + i * 7, f"v{i}") for i in range(900)]
    rows += [(None, 50_000 + i * 11, f"n{i}") for i in range(60)]  # NULL keys form one group
    df = spark.createDataFrame(rows, "k int, s long, v string")
    w = Window.partitionBy("k").orderBy("s")
    for direction, fn in (("next", F.lead), ("prev", F.lag)):
        got = neighbor_by_key(df, ["k"], "s", ["v"], direction, prefix="n_", width=16)
        auto = neighbor_by_key(df, ["k"], "s", ["v"], direction, prefix="n_", width=None)
        assert got.select("k", "s", "n_s", "n_v").exceptAll(auto.select("k", "s", "n_s", "n_v")).count() == 0
        want = df.select("k", "s", fn("s").over(w).alias("n_s"), fn("v").over(w).alias("n_v"))
        key = lambda r: (r.k if r.k is not None else -1, r.s)
        assert sorted(got.select("k", "s", "n_s", "n_v").collect(), key=key) == sorted(want.collect(), key=key)


def test_chunks_follow_row_counts_where_orders_are_sparse(spark):
    rows = spark.range(8000).selectExpr("1 AS k", "id * id * 100003 AS s")
    counts = [r["count"] for r in chunks_of_rows(rows, "s", "chunk").groupBy("chunk").count().collect()]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(counts) <= partitions and max(counts) <= 2 * 8000 / partitions
    linked = neighbor_by_key(rows, ["k"], "s", [], "prev", width=None)
    assert linked.where("nb_s IS NULL").count() == 1
    assert linked.where("sqrt(s / 100003) - sqrt(nb_s / 100003) > 1.5").count() == 0
