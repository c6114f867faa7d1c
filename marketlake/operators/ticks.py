"""Simple event aggregations: order ticks, cumulative daily amounts, key/value averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import LOCAL_ZONE
from marketlake.functions.timefmt import MS_PER_DAY, local_day_start_ms, window_start_ms
from marketlake.operators.ordering import rank_within_key


def order_tick_stats(ticks: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per epoch-aligned window and user: order count, largest and smallest amount."""
    start = window_start_ms(F.col("createTime"), size_ms)
    w = ticks.filter(F.col("createTime").isNotNull()).withColumn("_ws", start)
    out = w.groupBy("_ws", "userId").agg(
        F.count(F.lit(1)).alias("totalCount"), F.max("money").alias("maxMoney"), F.min("money").alias("minMoney")
    )
    return out.select(
        F.timestamp_millis("_ws").alias("window_start"),
        F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        "userId", "totalCount", "maxMoney", "minMoney",
    )


MAKER_KEYS = ["manufacturer_name", "event_id", "state"]


def cumulative_amounts(events: DataFrame, step_ms: int = 300_000, zone: str = LOCAL_ZONE) -> DataFrame:
    """Running total from local midnight, reported at every step end through the day's end.

    Rows are first summed per (day, key, step), so a maker with a large share
    of rows becomes at most one row per step; the steps from the key's first
    step to midnight are generated and a running sum over that bounded list
    gives each report. Null amounts are skipped; a total stays null until a
    non-null amount arrives. The sum is written as text with two decimals.
    """
    steps_per_day = MS_PER_DAY // step_ms
    ev = events.select(
        "manufacturer_name", "event_id", F.coalesce(F.col("state"), F.lit(-1)).alias("state"), "agg",
        F.unix_millis("ts1").alias("_ms"),
    ).withColumn("_day", local_day_start_ms(F.col("_ms"), zone))
    ev = ev.withColumn("_step", F.floor((F.col("_ms") - F.col("_day")) / F.lit(step_ms)).cast("int") + 1)
    per_step = ev.groupBy("_day", *MAKER_KEYS, "_step").agg(F.sum("agg").alias("_amt"))
    first = per_step.groupBy("_day", *MAKER_KEYS).agg(F.min("_step").alias("_first"))
    grid = first.select(
        "_day", *MAKER_KEYS, F.explode(F.sequence(F.col("_first"), F.lit(steps_per_day))).alias("_step")
    )
    filled = grid.join(per_step, ["_day", *MAKER_KEYS, "_step"], "left")
    running = F.sum("_amt").over(
        Window.partitionBy("_day", *MAKER_KEYS).orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    )
    out = filled.withColumn("_total", running)
    return out.select(
        F.timestamp_millis("_day").alias("window_start"),
        F.timestamp_millis(F.col("_day") + F.col("_step").cast("long") * F.lit(step_ms)).alias("window_end"),
        *MAKER_KEYS,
        F.col("_total").cast("decimal(38,2)").cast("string").alias("agg"),
    )


INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_kv_lines(lines: DataFrame) -> DataFrame:
    """``key,value`` lines with exactly two integer fields (spaces trimmed); others dropped."""
    parts = F.split(F.col("line"), ",", -1)
    ok = (F.size(parts) == 2) & parts[0].rlike(INT_TEXT) & parts[1].rlike(INT_TEXT)
    return lines.filter(ok).select(
        "line_no",
        F.expr("try_cast(trim(split(line, ',', -1)[0]) as bigint)").alias("key"),
        F.expr("try_cast(trim(split(line, ',', -1)[1]) as bigint)").alias("value"),
    ).filter(F.col("key").isNotNull() & F.col("value").isNotNull())


def pair_average(pairs: DataFrame, n: int = 2) -> DataFrame:
    """Per key, the truncated mean of each consecutive full group of ``n`` values."""
    ranked = rank_within_key(pairs, ["key"], "line_no", out="_pos")
    grouped = ranked.withColumn("group_no", (F.floor((F.col("_pos") - 1) / F.lit(n)) + 1).cast("int"))
    sums = grouped.groupBy("key", "group_no").agg(F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_c"))
    return sums.filter(F.col("_c") == n).select("key", "group_no", F.expr(f"_s div {n}").cast("long").alias("avg"))
