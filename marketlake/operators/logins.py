"""User-activity analytics over logins: active days, streaks, retention.

A user is ``usr`` trimmed and lower-cased; an active day is the local date of
a login. Per-user work is bounded by the number of calendar days, so windows
partitioned by user stay small however many logins a user makes; pair
lookups are equi-joins on generated target days, never all pairs of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import LOCAL_ZONE
from marketlake.functions.timefmt import local_date, local_text

RETENTION_OFFSETS = [1, 2, 3, 4, 5, 6, 7, 15, 30]


def user_days(logins: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct ``(uid, day)`` pairs of activity."""
    return logins.select(
        F.lower(F.trim("usr")).alias("uid"), local_date(F.col("login_time"), zone).alias("day")
    ).distinct()


def login_streaks(days: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days per user.

    Within a run, day minus its row number is constant, so it labels the run.
    """
    order = Window.partitionBy("uid").orderBy("day")
    labelled = days.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(order).cast("int")))
    return labelled.groupBy("uid", "_grp").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("continuous_days")
    ).drop("_grp")


def max_login_streak(days: DataFrame) -> DataFrame:
    return login_streaks(days).groupBy("uid").agg(F.max("continuous_days").alias("continuous_days"))


def long_streaks(days: DataFrame, n: int = 7) -> DataFrame:
    """Every run of at least ``n`` days: first day, last day and length."""
    return login_streaks(days).filter(F.col("continuous_days") >= n).select(
        "uid", "start_date", "end_date", F.col("continuous_days").alias("days")
    )


def long_streak_users(days: DataFrame, n: int = 7) -> DataFrame:
    """Users whose longest run reaches ``n`` days, with that length."""
    return max_login_streak(days).filter(F.col("continuous_days") >= n).select(
        "uid", F.col("continuous_days").alias("max_days")
    )


def streak_start_users(days: DataFrame, n: int = 7) -> DataFrame:
    """Users with an active day ``d`` such that ``d .. d + n - 1`` are all active.

    With distinct days ordered per user, the day ``n - 1`` rows ahead equals
    ``d + n - 1`` exactly when every day between is active.
    """
    order = Window.partitionBy("uid").orderBy("day")
    ahead = days.withColumn("_ahead", F.lead("day", n - 1).over(order))
    return ahead.filter(F.col("_ahead") == F.date_add(F.col("day"), n - 1)).select("uid").distinct()


def activity_pairs(days: DataFrame, max_gap: int = 30) -> DataFrame:
    """Pairs of a user's active days at most ``max_gap`` days apart (a day pairs with itself)."""
    targets = days.select(
        "uid", F.col("day").alias("base_day"), F.explode(F.sequence(F.lit(0), F.lit(max_gap))).alias("gap")
    ).withColumn("later_day", F.date_add(F.col("base_day"), F.col("gap")))
    later = days.select("uid", F.col("day").alias("later_day"))
    return targets.join(later, ["uid", "later_day"]).select("uid", "base_day", "later_day", F.col("gap").cast("int"))


def retention_counts(days: DataFrame, offsets: list[int] = RETENTION_OFFSETS) -> DataFrame:
    """Per base day: users active that day and those active again exactly N days later."""
    targets = days.select(
        "uid", F.col("day").alias("base_day"), F.explode(F.array(*[F.lit(o) for o in offsets])).alias("n")
    ).withColumn("day", F.date_add(F.col("base_day"), F.col("n")))
    returned = targets.join(days, ["uid", "day"], "left_semi").groupBy("base_day").pivot("n", offsets).count()
    cohort = days.groupBy(F.col("day").alias("base_day")).agg(F.count(F.lit(1)).alias("user_count"))
    out = cohort.join(returned, "base_day", "left")
    return out.select(
        "base_day", "user_count",
        *[F.coalesce(F.col(str(o)), F.lit(0)).cast("long").alias(f"remain{o}") for o in offsets],
    )


def retention_rates(counts: DataFrame, offsets: list[int] = RETENTION_OFFSETS) -> DataFrame:
    """``dayN`` as a percentage with two decimals (half up), such as ``'50.00%'``."""
    def pct(o: int):
        ratio = F.col(f"remain{o}").cast("decimal(20,0)") * F.lit(100) / F.col("user_count").cast("decimal(20,0)")
        return F.concat(F.round(ratio, 2).cast("decimal(20,2)").cast("string"), F.lit("%")).alias(f"day{o}")
    return counts.select("base_day", "user_count", *[pct(o) for o in offsets])


def active_users(logins: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Users active on two consecutive days, with the age of their latest row that has one."""
    days = user_days(logins, zone)
    nxt = days.select("uid", F.date_sub("day", 1).alias("day"))
    users = days.join(nxt, ["uid", "day"], "left_semi").select("uid").distinct()
    ages = logins.filter(F.col("age").isNotNull()).groupBy(F.lower(F.trim("usr")).alias("uid")).agg(
        F.max_by("age", F.struct("login_time", "login_id")).alias("age")
    )
    return users.join(ages, "uid", "left").select("uid", F.col("age").cast("int"))


def localize_timestamps(df: DataFrame, col: str, fmt: str = "yyyy-MM-dd HH:mm:ss",
                        zone: str = LOCAL_ZONE, out: str = "local_time") -> DataFrame:
    """Add ``out``: the instant in ``col`` rendered as wall-clock text in ``zone``."""
    return df.withColumn(out, local_text(F.col(col), fmt, zone))
