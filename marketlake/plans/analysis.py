"""User analytics and order analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import logins, orders, sales, ticks
from marketlake.plans import inputs
from marketlake.session import prepare
from marketlake.sources.tables import read_table


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return logins.user_days(read_table(spark, data_dir, "login_events"))


def user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user and local day pairs of activity."""
    return _days(spark, data_dir)


def login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive login days per user."""
    return logins.login_streaks(_days(spark, data_dir))


def max_login_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest run of consecutive login days."""
    return logins.max_login_streak(_days(spark, data_dir))


def long_streaks(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Every run of at least n consecutive login days."""
    return logins.long_streaks(_days(spark, data_dir), n)


def long_streak_users(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Users whose longest run reaches n days."""
    return logins.long_streak_users(_days(spark, data_dir), n)


def streak_start_users(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Users with n consecutive active days."""
    return logins.streak_start_users(_days(spark, data_dir), n)


def activity_pairs(spark: SparkSession, data_dir: str, max_gap: int = 30) -> DataFrame:
    """Pairs of a user's active days at most max_gap days apart."""
    return logins.activity_pairs(_days(spark, data_dir), max_gap)


def retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active per day and how many return exactly N days later."""
    return logins.retention_counts(_days(spark, data_dir))


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention percentages per base day as text."""
    return logins.retention_rates(logins.retention_counts(_days(spark, data_dir)))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on two consecutive days, with their age."""
    prepare(spark)
    return logins.active_users(read_table(spark, data_dir, "login_events"))


def localize_timestamps(spark: SparkSession, data_dir: str, fmt: str = "yyyy-MM-dd HH:mm:ss",
                        zone: str = "+08:00") -> DataFrame:
    """Login instants rendered as wall-clock text in a target zone."""
    prepare(spark)
    return logins.localize_timestamps(read_table(spark, data_dir, "login_events"), "login_time", fmt, zone).select(
        "login_id", "local_time")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.typed_orders(inputs.db_changes(spark, data_dir))


def monthly_order_stats(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Orders, buyers and amount per month of a year."""
    return sales.monthly_order_stats(_orders(spark, data_dir), year)


def new_customers(spark: SparkSession, data_dir: str, month: str = "2024-03") -> DataFrame:
    """Users whose first order falls in the month."""
    return sales.new_customers(_orders(spark, data_dir), month)


def first_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its buyer's first order date."""
    return sales.first_order_date(_orders(spark, data_dir))


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shop funnel: visitors, product-detail visitors, cart adds, orders, buyers, paid orders."""
    db = inputs.db_changes(spark, data_dir)
    return sales.daily_funnel(inputs.parsed_logs(spark, data_dir), orders.typed_orders(db),
                              orders.typed_simple_facts(db, "cart_info"), orders.typed_payments(db))


def order_tick_stats(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Five-second order count and amount range per user."""
    prepare(spark)
    return ticks.order_tick_stats(read_table(spark, data_dir, "order_ticks"), size_ms)


def cumulative_maker_amounts(spark: SparkSession, data_dir: str, step_ms: int = 300_000) -> DataFrame:
    """Running daily totals per manufacturer, event and state, every five minutes."""
    prepare(spark)
    return ticks.cumulative_amounts(read_table(spark, data_dir, "maker_events"), step_ms)


def pair_average(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Truncated mean of every n consecutive values per key."""
    prepare(spark)
    return ticks.pair_average(ticks.parse_kv_lines(read_table(spark, data_dir, "kv_lines")), n)


# Reference SQL (DuckDB) for the login analytics, over ``login_events`` as a
# view. Users are trimmed, lower-cased names; days are UTC+8 calendar dates.
_USER_DAYS_CTE = """
WITH d AS (
  SELECT DISTINCT lower(trim(usr)) AS uid,
         CAST(make_timestamp(epoch_us(login_time) + 28800000000) AS DATE) AS day
  FROM login_events
), runs AS (
  SELECT uid, min(day) AS start_date, max(day) AS end_date, count(*) AS continuous_days
  FROM (SELECT uid, day, day - CAST(row_number() OVER (PARTITION BY uid ORDER BY day) AS INTEGER) AS grp FROM d)
  GROUP BY uid, grp
)
"""

USER_DAYS_SQL = _USER_DAYS_CTE + "SELECT uid, day FROM d"

LOGIN_STREAKS_SQL = _USER_DAYS_CTE + "SELECT uid, start_date, end_date, continuous_days FROM runs"

MAX_LOGIN_STREAK_SQL = _USER_DAYS_CTE + "SELECT uid, max(continuous_days) AS continuous_days FROM runs GROUP BY uid"

LONG_STREAKS_SQL = _USER_DAYS_CTE + (
    "SELECT uid, start_date, end_date, continuous_days AS days FROM runs WHERE continuous_days >= 7")

LONG_STREAK_USERS_SQL = _USER_DAYS_CTE + (
    "SELECT uid, max(continuous_days) AS max_days FROM runs GROUP BY uid HAVING max(continuous_days) >= 7")

STREAK_START_USERS_SQL = _USER_DAYS_CTE + """
SELECT DISTINCT a.uid FROM d a
WHERE (SELECT count(*) FROM d b WHERE b.uid = a.uid AND b.day BETWEEN a.day AND a.day + 6) = 7
"""

ACTIVITY_PAIRS_SQL = _USER_DAYS_CTE + """
SELECT a.uid, a.day AS base_day, b.day AS later_day, CAST(b.day - a.day AS INTEGER) AS gap
FROM d a JOIN d b ON a.uid = b.uid AND b.day >= a.day AND b.day <= a.day + 30
"""

RETENTION_COUNTS_SQL = _USER_DAYS_CTE + """
SELECT a.day AS base_day, count(DISTINCT a.uid) AS user_count,
  count(DISTINCT CASE WHEN b.day = a.day + 1 THEN a.uid END) AS remain1,
  count(DISTINCT CASE WHEN b.day = a.day + 2 THEN a.uid END) AS remain2,
  count(DISTINCT CASE WHEN b.day = a.day + 3 THEN a.uid END) AS remain3,
  count(DISTINCT CASE WHEN b.day = a.day + 4 THEN a.uid END) AS remain4,
  count(DISTINCT CASE WHEN b.day = a.day + 5 THEN a.uid END) AS remain5,
  count(DISTINCT CASE WHEN b.day = a.day + 6 THEN a.uid END) AS remain6,
  count(DISTINCT CASE WHEN b.day = a.day + 7 THEN a.uid END) AS remain7,
  count(DISTINCT CASE WHEN b.day = a.day + 15 THEN a.uid END) AS remain15,
  count(DISTINCT CASE WHEN b.day = a.day + 30 THEN a.uid END) AS remain30
FROM d a LEFT JOIN d b ON a.uid = b.uid AND b.day > a.day
GROUP BY a.day
"""

ACTIVE_USERS_SQL = _USER_DAYS_CTE + """
SELECT u.uid, CAST(ag.age AS INTEGER) AS age
FROM (SELECT DISTINCT a.uid FROM d a JOIN d b ON a.uid = b.uid AND b.day = a.day + 1) u
LEFT JOIN (
  SELECT uid, age FROM (
    SELECT lower(trim(usr)) AS uid, age,
           row_number() OVER (PARTITION BY lower(trim(usr)) ORDER BY login_time DESC, login_id DESC) AS rn
    FROM login_events WHERE age IS NOT NULL) WHERE rn = 1
) ag ON u.uid = ag.uid
"""

LOCALIZE_TIMESTAMPS_SQL = """
SELECT login_id, strftime(make_timestamp(epoch_us(login_time) + 28800000000), '%Y-%m-%d %H:%M:%S') AS local_time
FROM login_events
"""

ORDER_TICK_STATS_SQL = """
SELECT to_timestamp((createTime // 5000) * 5) AS window_start, to_timestamp((createTime // 5000) * 5 + 5) AS window_end,
       userId, count(*) AS totalCount, max(money) AS maxMoney, min(money) AS minMoney
FROM order_ticks GROUP BY createTime // 5000, userId
"""

PAIR_AVERAGE_SQL = """
WITH p AS (
  SELECT line_no, CAST(trim(split_part(line, ',', 1)) AS BIGINT) AS key,
         CAST(trim(split_part(line, ',', 2)) AS BIGINT) AS value
  FROM kv_lines
  WHERE len(string_split(line, ',')) = 2
    AND regexp_full_match(split_part(line, ',', 1), '\\s*[+-]?[0-9]+\\s*')
    AND regexp_full_match(split_part(line, ',', 2), '\\s*[+-]?[0-9]+\\s*')
), r AS (
  SELECT key, value, (row_number() OVER (PARTITION BY key ORDER BY line_no) - 1) // 2 + 1 AS group_no FROM p
)
SELECT key, CAST(group_no AS INTEGER) AS group_no, CAST(trunc(sum(value) / 2) AS BIGINT) AS avg
FROM r GROUP BY key, group_no HAVING count(*) = 2
"""


# Reference SQL (DuckDB) for the order analytics over ``db_changes`` as a view:
# order facts are insert changes of order_info that are strict JSON objects,
# each id once (lowest offset); create_time is local wall-clock text.
_ORDER_FACTS_CTE = """
WITH c AS (
  SELECT change_offset, value FROM db_changes
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), f AS (
  SELECT json_extract(value, '$.data') AS data,
         row_number() OVER (PARTITION BY json_extract_string(value, '$.data.id') ORDER BY change_offset) AS rn
  FROM c
  WHERE json_extract_string(value, '$.table') = 'order_info' AND json_extract_string(value, '$.type') = 'insert'
    AND json_type(value, '$.data') = 'OBJECT' AND json_extract_string(value, '$.data.id') IS NOT NULL
), o AS (
  SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract_string(data, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(data, '$.total_amount') AS DECIMAL(16,2)) AS total_amount,
         CAST(TRY_STRPTIME(trim(json_extract_string(data, '$.create_time')), '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
  FROM f WHERE rn = 1
), firsts AS (
  SELECT user_id, min(order_date) AS first_date FROM o WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

MONTHLY_ORDER_STATS_SQL = _ORDER_FACTS_CTE + """
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT id) AS order_count,
       count(DISTINCT user_id) AS user_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total_amount
FROM o WHERE year(order_date) = 2024 GROUP BY 1
"""

NEW_CUSTOMERS_SQL = _ORDER_FACTS_CTE + """
SELECT count(*) AS new_customers FROM firsts WHERE strftime(first_date, '%Y-%m') = '2024-03'
"""

FIRST_ORDER_DATE_SQL = _ORDER_FACTS_CTE + """
SELECT o.id AS order_id, o.user_id, o.order_date, firsts.first_date FROM o LEFT JOIN firsts USING (user_id)
"""
