import os

import pytest
from pyspark.sql import functions as F

from opsframe.operators import ranges as rg
from opsframe.plans import storage as st
from tests.oracle import assert_matches

CASES = [
    (st.partition_assign, st.PARTITION_ASSIGN_SQL, None),
    (st.partition_stats, st.PARTITION_STATS_SQL, ["partition_number"]),
    (st.partition_storage_map, st.PARTITION_STORAGE_MAP_SQL, None),
    (st.partition_read_range, st.PARTITION_READ_RANGE_SQL, None),
    (st.partition_split, st.PARTITION_SPLIT_SQL, None),
    (st.partition_merge, st.PARTITION_MERGE_SQL, None),
    (st.partition_switch_out, st.PARTITION_SWITCH_OUT_SQL, None),
    (st.tier_split, st.TIER_SPLIT_SQL, None),
    (st.tier_query, st.TIER_QUERY_SQL, None),
    (st.layout_cluster, st.LAYOUT_CLUSTER_SQL, None),
    (st.layout_compact, st.LAYOUT_COMPACT_SQL, None),
    (st.profile_column, st.PROFILE_COLUMN_SQL, None),
    (st.fact_date_range, st.FACT_DATE_RANGE_SQL, None),
    (st.fact_global_totals, st.FACT_GLOBAL_TOTALS_SQL, None),
]


@pytest.mark.parametrize("job, sql, order", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, sf001, job, sql, order):
    assert assert_matches(job(spark, sf001), sf001, sql, order) > 0


@pytest.mark.parametrize("job, sql, order", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_on_odd_rows(spark, odd, job, sql, order):
    assert_matches(job(spark, odd), odd, sql, order)


def _orders(spark):
    rows = [(10000 + i, f"{y}-{m:02d}-01 00:00:00") for i, (y, m) in enumerate(
        [(y, m) for y in (2014, 2015, 2016, 2017) for m in (1, 2, 3)])]
    return spark.createDataFrame(rows, "order_id long, d string").withColumn("order_date", F.col("d").cast("timestamp_ntz"))


def test_range_right_split_merge_small_case(spark):
    df = _orders(spark)
    bounds = ["2015-01-01", "2016-01-01"]
    n = rg.partition_number(F.col("order_date"), bounds)
    counts = lambda c: sorted((r[0], r[1]) for r in df.groupBy(c.alias("p")).count().collect())
    assert counts(n) == [(1, 3), (2, 3), (3, 6)]
    split = rg.split_numbers(n, F.col("order_date"), bounds, "2017-01-01")
    assert counts(split) == [(1, 3), (2, 3), (3, 3), (4, 3)]
    bounds3 = ["2015-01-01", "2016-01-01", "2017-01-01"]
    merged = rg.merge_numbers(rg.partition_number(F.col("order_date"), bounds3), bounds3, "2015-01-01")
    assert counts(merged) == [(1, 6), (2, 3), (3, 3)]
    with pytest.raises(ValueError):
        rg.check_partition(bounds, 4)


def test_switch_out_then_in_restores_all_rows(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/rental_orders.parquet")
    bounds = st.DEFAULT_BOUNDS
    stored = st.store_partitioned(orders, "order_date", bounds, os.path.join(scratch, "src"))
    table, archive = st.switch_out(stored, 2, bounds, os.path.join(scratch, "t"), os.path.join(scratch, "a"))
    assert table.filter(F.col("partition_number") == 2).count() == 0
    assert table.count() + archive.count() == orders.count()
    staging = archive.drop("partition_number")
    back = st.switch_in(os.path.join(scratch, "t"), staging, "order_date", bounds, 2)
    assert back.drop("partition_number").exceptAll(orders).count() == 0 and back.count() == orders.count()
    with pytest.raises(ValueError):
        st.switch_in(os.path.join(scratch, "t"), staging, "order_date", bounds, 2)  # range 2 now full
    with pytest.raises(ValueError):
        st.switch_in(os.path.join(scratch, "t"), staging, "order_date", bounds, 3)  # rows outside range


def test_read_range_prunes_partitions(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/rental_orders.parquet")
    stored = st.store_partitioned(orders, "order_date", st.DEFAULT_BOUNDS, scratch)
    plan = st.read_date_range(stored, "order_date", st.DEFAULT_BOUNDS, "2024-05-01", "2024-06-15")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_number" in plan
    assert "= 2)]" in plan and "PushedFilters: [IsNotNull(order_date)" in plan


def test_clustered_files_have_disjoint_sorted_ranges(spark, sf001, scratch):
    runs = spark.read.parquet(f"{sf001}/report_runs.parquet")
    copy = st.cluster_copy(runs, ["report_id", "time_start"], scratch, files=4)
    ranges = sorted((r.lo, r.hi) for r in st.file_key_ranges(copy, "report_id").collect() if r.lo is not None)
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_tier_query_skips_tier_outside_range(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/rental_orders.parquet")
    hot, cold = st.split_tiers(orders, F.col("order_date") < F.lit("2024-07-01").cast("timestamp_ntz"),
                               os.path.join(scratch, "h"), os.path.join(scratch, "c"))
    assert hot.count() + cold.count() == orders.count()
    only_cold = st.query_tiers(hot, cold, "all", "order_date", "2024-07-01", "2024-02-01", "2024-03-01")
    assert sorted(r.tier for r in only_cold.collect()) == ["all", "cold"]


def test_fact_layouts_agree(spark, sf001, scratch):
    lineitem = spark.read.parquet(f"{sf001}/lineitem.parquet")
    layouts = st.fact_layouts(lineitem, scratch)
    answers = [sorted(st.date_range_lines(df, "1996-01-01", "1996-03-31").collect()) for df in layouts.values()]
    assert answers[0] == answers[1] == answers[2] and answers[0]
    totals = [st.global_totals(df).first() for df in layouts.values()]
    assert totals[0] == totals[1] == totals[2]


def test_compact_bounds_file_rows(spark, sf001, scratch):
    out = st.compact(spark.read.parquet(f"{sf001}/audit_log.parquet"), os.path.join(scratch, "c"), 700, "zstd")
    per_file = st.file_key_ranges(out, "sequence_number").collect()
    assert len(per_file) >= 2 and max(r.rows for r in per_file) <= 700


def test_profile_all_null_and_constant(spark):
    nulls = spark.createDataFrame([(None,), (None,)], "v int")
    rows = st.profile(nulls, "v", 4).collect()
    assert len(rows) == 1 and rows[0].bucket is None and rows[0].nulls == 2
    const = spark.createDataFrame([(5,), (5,), (None,)], "v int")
    rows = {r.bucket: r.bucket_rows for r in st.profile(const, "v", 3).collect()}
    assert rows == {1: 2, 2: 0, 3: 0}


def test_split_rewrites_one_range_and_merge_moves_nothing(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/rental_orders.parquet")
    path = os.path.join(scratch, "by_start")
    st.store_by_range_start(orders, "order_date", st.DEFAULT_BOUNDS, path)
    before = {e[0]: e[1] for e in st._manifest(spark, path)[1]}
    new_bounds = st.split_stored_range(spark, path, "order_date", st.DEFAULT_BOUNDS, "2024-08-15")
    after = {e[0]: e[1] for e in st._manifest(spark, path)[1]}
    assert {b for b in after if before.get(b) != after[b]} == {"2024-07-01", "2024-08-15"}
    assert st.read_by_range_start(spark, path).count() == orders.count()
    # a rerun of the same split leaves the same rows
    st.split_stored_range(spark, path, "order_date", st.DEFAULT_BOUNDS, "2024-08-15")
    assert st.read_by_range_start(spark, path).count() == orders.count()
    numbered = st.numbered_by_bounds(st.read_by_range_start(spark, path), "order_date", new_bounds)
    want = orders.select("order_id", rg.partition_number(F.col("order_date"), new_bounds).alias("partition_number"))
    assert sorted(numbered.select("order_id", "partition_number").collect()) == sorted(want.collect())
    assert st.merge_stored_ranges(new_bounds, "2024-08-15") == list(st.DEFAULT_BOUNDS)


def test_merge_then_split_at_the_same_bound_and_empty_ranges_keep_all_rows(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/rental_orders.parquet")
    path = os.path.join(scratch, "t")
    st.store_by_range_start(orders, "order_date", st.DEFAULT_BOUNDS, path)
    bounds = st.merge_stored_ranges(st.DEFAULT_BOUNDS, "2024-07-01")
    for at in ("2024-07-01", "2030-01-01", "2031-01-01", "1999-01-01"):
        bounds = st.split_stored_range(spark, path, "order_date", bounds, at)
    assert sorted(st.read_by_range_start(spark, path).select("order_id").collect()) == sorted(orders.select("order_id").collect())


def test_unfinished_split_leaves_the_table_readable(spark, sf001, scratch, monkeypatch):
    orders = spark.read.parquet(f"{sf001}/rental_orders.parquet")
    path = os.path.join(scratch, "t")
    st.store_by_range_start(orders, "order_date", st.DEFAULT_BOUNDS, path)
    with monkeypatch.context() as patch:
        patch.setattr(st, "_write_manifest", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            st.split_stored_range(spark, path, "order_date", st.DEFAULT_BOUNDS, "2024-08-15")
    assert st.read_by_range_start(spark, path).count() == orders.count()
    st.split_stored_range(spark, path, "order_date", st.DEFAULT_BOUNDS, "2024-08-15")
    assert st.read_by_range_start(spark, path).count() == orders.count()


def test_switch_out_refuses_existing_targets(spark, scratch):
    rows = spark.createDataFrame([("2024-01-01",)], "d string").selectExpr("cast(d as timestamp_ntz) d")
    path = os.path.join(scratch, "t")
    stored = st.store_partitioned(rows, "d", st.DEFAULT_BOUNDS, path)
    with pytest.raises(ValueError):
        st.switch_out(stored, 1, st.DEFAULT_BOUNDS, path, os.path.join(scratch, "a"))


def test_profile_counts_close_large_numbers_apart(spark):
    rows = spark.createDataFrame([(2**53,), (2**53 + 1,)], "v long")
    assert st.profile(rows, "v", 2).first().distinct_values == 2


def test_each_bound_of_a_tier_query_counts(spark):
    # Invented orders around the cutoff.
    hot, cold = (spark.sql(f"SELECT timestamp_ntz'{day}' AS order_date FROM range(1) UNION ALL SELECT timestamp_ntz'{later}'") for day, later in (
        ("2024-07-01", "2024-09-01"), ("2024-01-01", "2024-05-01")))
    count = lambda lo, hi: {r.tier: r.row_count for r in st.query_tiers(hot, cold, "all", "order_date", "2024-07-01", lo, hi).collect()}
    assert count("2024-08-01", None) == {"hot": 1, "all": 1}
    assert count("2024-04-01", None) == {"hot": 2, "cold": 1, "all": 3}
    assert count(None, "2024-07-15") == {"hot": 1, "cold": 2, "all": 3}


def test_compaction_makes_fewer_files(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/audit_log.parquet").repartition(12).write.parquet(f"{scratch}/many")
    many = spark.read.parquet(f"{scratch}/many")
    few = st.compact(many, f"{scratch}/few", 10_000_000, "zstd")
    assert len(few.inputFiles()) < len(many.inputFiles()) and few.count() == many.count()


def test_changed_rows_in_a_clustered_copy_are_noticed(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/lineitem.parquet")
    lines.withColumn("l_orderkey", F.col("l_orderkey") + 1).write.parquet(f"{scratch}/stale")
    lines.write.parquet(f"{scratch}/good")
    assert st.fact_date_range(spark, sf0001, clustered_path=f"{scratch}/good").count() > 0
    with pytest.raises(ValueError, match="layouts differ"):
        st.fact_date_range(spark, sf0001, clustered_path=f"{scratch}/stale")
