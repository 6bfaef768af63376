import pytest

from opsframe.plans import reports as r
from opsframe.plans import series as s
from tests.oracle import assert_matches

CASES = [
    (s.daily_positive_rates, s.DAILY_POSITIVE_RATES_SQL, ["report_date"]),
    (s.cumulative_positive_rates, s.CUMULATIVE_POSITIVE_RATES_SQL, ["report_date"]),
    (s.state_test_totals, s.STATE_TEST_TOTALS_SQL, None),
    (r.report_runs_by_day, r.REPORT_RUNS_BY_DAY_SQL, ["run_date"]),
    (r.report_runs_by_hour, r.REPORT_RUNS_BY_HOUR_SQL, ["hour"]),
    (r.report_runs_by_user_report, r.REPORT_RUNS_BY_USER_REPORT_SQL, None),
    (r.report_runs_by_report, r.REPORT_RUNS_BY_REPORT_SQL, ["run_count"]),
    (r.report_last_run, r.REPORT_LAST_RUN_SQL, ["name"]),
    (r.report_run_detail, r.REPORT_RUN_DETAIL_SQL, ["time_start"]),
    (r.report_source_counts, r.REPORT_SOURCE_COUNTS_SQL, ["source"]),
    (r.top_report_users, r.TOP_REPORT_USERS_SQL, ["rank", "user_name"]),
    (r.report_performance, r.REPORT_PERFORMANCE_SQL, None),
    (r.report_hour_grid, r.REPORT_HOUR_GRID_SQL, None),
    (r.report_catalog_urls, r.REPORT_CATALOG_URLS_SQL, None),
]


@pytest.mark.parametrize("job, sql, order", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, sf001, job, sql, order):
    assert assert_matches(job(spark, sf001), sf001, sql, order) > 0


@pytest.mark.parametrize("job, sql, order", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_on_odd_rows(spark, odd, job, sql, order):
    assert_matches(job(spark, odd), odd, sql, order)


def test_folder_paths(spark):
    cat = spark.createDataFrame(
        [(1, "/Sales/Q1", "Q1", 2), (2, "/Top", "Top", 2), (3, "/Data Sources", "x", 2), (4, " ", "y", 2)],
        "item_id long, path string, name string, type int",
    ).selectExpr("*", "timestamp_ntz'2024-01-01' AS creation_date", "creation_date AS modified_date",
                 "creation_date AS execution_time")
    got = {x.item_id: (x.folder_path, x.report_url) for x in r.catalog_urls(cat, "http://h/?p=").collect()}
    assert got == {1: ("Sales", "http://h/?p=%2fSales/Q1"), 2: ("Top", "http://h/?p=%2fTop")}


def test_zero_total_gives_null_rate(spark):
    tests = spark.createDataFrame(
        [("20200413", "X", 8936, 42815, 51751, 10, 5, 0), ("20200413", "X", 8936, 42815, 51751, 10, 5, 0)],
        "report_date string, state string, positive long, negative long, total_test_results long, "
        "positive_increase long, negative_increase long, total_test_results_increase long",
    )
    daily = s.daily_rates(tests, "X", "20200101").collect()
    assert len(daily) == 1 and daily[0].percent_positive is None
    cum = s.cumulative_rates(tests, "X", "20200101").collect()
    assert round(cum[0].percent_positive, 2) == 17.27
