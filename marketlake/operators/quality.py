"""Data-quality and monitoring jobs over the raw topics and the wide tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import LOCAL_ZONE
from marketlake.functions.timefmt import local_date, local_date_of_ms, local_text, ms_local_text
from marketlake.operators.ordering import running_max_before


def dirty_counts(sources: dict[str, DataFrame], zone: str = LOCAL_ZONE) -> DataFrame:
    """Received and unusable messages per source and local hour of arrival.

    Each input has ``recv_ts`` and a boolean ``dirty`` column.
    """
    parts = [
        df.select(F.lit(name).alias("source"), local_text(F.col("recv_ts"), "yyyy-MM-dd HH", zone).alias("hour"),
                  F.col("dirty").cast("int").alias("_d"))
        for name, df in sources.items()
    ]
    allrows = reduce(DataFrame.unionByName, parts)
    return allrows.groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("total"), F.sum("_d").cast("long").alias("dirty"))


def late_arrivals(inputs: dict[str, DataFrame], delay_ms: int = 3000, zone: str = LOCAL_ZONE) -> DataFrame:
    """Rows behind the watermark (largest earlier event time minus ``delay_ms``).

    Each input has a unique ``offset`` and an event time ``event_ms``. The
    prefix maximum is computed in offset blocks (see ``running_max_before``).
    """
    parts = []
    for name, df in inputs.items():
        ev = running_max_before(df.filter(F.col("event_ms").isNotNull()).select("offset", "event_ms"),
                                "offset", "event_ms", out="_max_before")
        short = F.col("_max_before") - F.lit(delay_ms) - F.col("event_ms")
        parts.append(ev.select(
            F.lit(name).alias("input"), ms_local_text(F.col("event_ms"), "yyyy-MM-dd HH", zone).alias("hour"),
            F.when(short > 0, short).alias("_short")))
    allrows = reduce(DataFrame.unionByName, parts)
    return allrows.groupBy("input", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_short").alias("late"), F.max("_short").cast("long").alias("max_lag_ms"))


def lookup_misses(wide: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Keys of wide rows with no current dimension row, with how many rows carry them.

    Wide rows are first reduced to counts per key, so only distinct keys meet
    the dimension in an anti join.
    """
    parts = []
    for name, col in [("user", "user_id"), ("province", "province_id"), ("sku", "sku_id")]:
        counts = wide.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
        ids = dims[name].select(F.col("id").alias("_k"))
        missing = counts.join(ids, "_k", "left_anti")
        parts.append(missing.select(F.lit(name).alias("dimension"), F.col("_k").cast("string").alias("key"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def gmv_reconciliation(orders: DataFrame, details: DataFrame, wide: DataFrame, product_stats: DataFrame,
                       zone: str = LOCAL_ZONE) -> DataFrame:
    """Per local order day: detail, wide-row and product-statistics revenue side by side."""
    days = orders.select(F.col("id").alias("order_id"), local_date(F.col("create_time"), zone).alias("day"))
    per_day = days.filter(F.col("day").isNotNull()).select("day").distinct()
    detail = details.join(days, "order_id").groupBy("day").agg(F.sum("split_total_amount").alias("detail_amount"))
    wide_amt = wide.groupBy(local_date(F.col("create_time"), zone).alias("day")).agg(
        F.sum("split_total_amount").alias("wide_amount"))
    stats_amt = product_stats.groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day")).agg(
        F.sum("order_amount").alias("stats_amount"))
    out = per_day.join(detail, "day", "left").join(wide_amt, "day", "left").join(stats_amt, "day", "left")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c)
                               for c in ["detail_amount", "wide_amount", "stats_amount"]])


def payment_delay_quantiles(orders: DataFrame, payments: DataFrame, zone: str = LOCAL_ZONE,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of callback delay per local order day.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy day
    never collects its delays in one place; rank error is 1/``accuracy``.
    """
    p = payments.filter(F.col("callback_time").isNotNull()).select(
        F.col("order_id").alias("_oid"), "callback_time")
    o = orders.select(F.col("id").alias("_oid"), "create_time")
    pairs = p.join(o, "_oid").select(
        local_date(F.col("create_time"), zone).alias("day"),
        ((F.unix_micros("callback_time") - F.unix_micros("create_time")) / F.lit(1e6)).alias("delay_s"))
    q = pairs.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("delay_s", [0.5, 0.95], accuracy).alias("_q"))
    return q.select("day", "payments", F.col("_q")[0].cast("double").alias("p50_s"),
                    F.col("_q")[1].cast("double").alias("p95_s"))


def daily_uv_approx(log_rows: DataFrame, rsd: float = 0.01, zone: str = LOCAL_ZONE) -> DataFrame:
    """Approximate distinct devices per local day and channel (HyperLogLog++)."""
    rows = log_rows.filter(F.col("valid") & F.col("mid").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy(local_date_of_ms(F.col("ts"), zone).alias("day"), "ch").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("uv_approx"))
