"""Each query with reference SQL must return exactly the rows DuckDB returns."""

import pytest

from marketlake.plans import analysis, dims
from tests.helpers import duck_sorted, duckdb_rows, rows_of

CASES = [
    ("user_days", analysis.user_days, analysis.USER_DAYS_SQL, ["login_events"]),
    ("login_streaks", analysis.login_streaks, analysis.LOGIN_STREAKS_SQL, ["login_events"]),
    ("max_login_streak", analysis.max_login_streak, analysis.MAX_LOGIN_STREAK_SQL, ["login_events"]),
    ("long_streaks", analysis.long_streaks, analysis.LONG_STREAKS_SQL, ["login_events"]),
    ("long_streak_users", analysis.long_streak_users, analysis.LONG_STREAK_USERS_SQL, ["login_events"]),
    ("streak_start_users", analysis.streak_start_users, analysis.STREAK_START_USERS_SQL, ["login_events"]),
    ("activity_pairs", analysis.activity_pairs, analysis.ACTIVITY_PAIRS_SQL, ["login_events"]),
    ("retention_counts", analysis.retention_counts, analysis.RETENTION_COUNTS_SQL, ["login_events"]),
    ("active_users", analysis.active_users, analysis.ACTIVE_USERS_SQL, ["login_events"]),
    ("localize_timestamps", analysis.localize_timestamps, analysis.LOCALIZE_TIMESTAMPS_SQL, ["login_events"]),
    ("order_tick_stats", analysis.order_tick_stats, analysis.ORDER_TICK_STATS_SQL, ["order_ticks"]),
    ("pair_average", analysis.pair_average, analysis.PAIR_AVERAGE_SQL, ["kv_lines"]),
    ("dim_date", dims.dim_date, dims.DIM_DATE_SQL, ["holiday_days"]),
    ("dim_province", dims.dim_province, dims.DIM_PROVINCE_SQL, ["catalog_changes"]),
    ("monthly_order_stats", analysis.monthly_order_stats, analysis.MONTHLY_ORDER_STATS_SQL, ["db_changes"]),
    ("new_customers", analysis.new_customers, analysis.NEW_CUSTOMERS_SQL, ["db_changes"]),
    ("first_order_date", analysis.first_order_date, analysis.FIRST_ORDER_DATE_SQL, ["db_changes"]),
]


@pytest.mark.parametrize("name,fn,sql,tables", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, fn, sql, tables, folder):
    data_dir = f"{data_root}/{folder}"
    got = fn(spark, data_dir)
    names, expected = duckdb_rows(sql, data_dir, tables)
    assert sorted(names) == sorted(got.columns)
    assert rows_of(got) == duck_sorted(names, expected, got.columns)
