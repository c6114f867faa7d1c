"""Order analytics: monthly totals, first orders and new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import LOCAL_ZONE
from marketlake.functions.timefmt import local_date, local_date_of_ms


def with_order_date(orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return orders.withColumn("order_date", local_date(F.col("create_time"), zone))


def monthly_order_stats(orders: DataFrame, year: int = 2024, zone: str = LOCAL_ZONE) -> DataFrame:
    """Orders, distinct buyers and total amount per ``yyyy-MM`` month of a year."""
    o = with_order_date(orders, zone).filter(F.year("order_date") == year)
    return o.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("id").alias("order_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
    )


def first_order_dates(orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each user's earliest order date (partial aggregation, so a heavy buyer is cheap)."""
    return with_order_date(orders, zone).filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("order_date").alias("first_date")
    )


def first_order_date(orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Every order with its buyer's earliest order date attached."""
    o = with_order_date(orders, zone).select(F.col("id").alias("order_id"), "user_id", "order_date")
    return o.join(first_order_dates(orders, zone), "user_id", "left").select(
        "order_id", "user_id", "order_date", "first_date"
    )


def new_customers(orders: DataFrame, month: str = "2024-03", zone: str = LOCAL_ZONE) -> DataFrame:
    """Number of users whose first order falls in ``month`` (``yyyy-MM``)."""
    firsts = first_order_dates(orders, zone)
    return firsts.agg(
        F.count_if(F.date_format("first_date", "yyyy-MM") == month).cast("long").alias("new_customers")
    )


def daily_funnel(log_rows: DataFrame, orders: DataFrame, carts: DataFrame, payments: DataFrame,
                 zone: str = LOCAL_ZONE) -> DataFrame:
    """Conversion funnel per local day: visitors, detail-page visitors, cart adds, orders, buyers, paid orders.

    Each stage is its own day-level aggregation (distinct devices, facts or
    order ids), so the joins at the end see one row per day and stage.
    """
    pages = log_rows.filter(F.col("valid") & ~F.col("has_start") & F.col("has_page")
                            & F.col("mid").isNotNull() & F.col("ts").isNotNull())
    pages = pages.withColumn("day", local_date_of_ms(F.col("ts"), zone))
    visits = pages.groupBy("day").agg(
        F.count_distinct("mid").alias("visitors"),
        F.count_distinct(F.when(F.col("page_id") == "good_detail", F.col("mid"))).alias("detail_visitors"))
    cart = carts.groupBy(local_date(F.col("create_time"), zone).alias("day")).agg(F.count(F.lit(1)).alias("cart_adds"))
    ordered = with_order_date(orders, zone).groupBy(F.col("order_date").alias("day")).agg(
        F.count_distinct("id").alias("orders"), F.count_distinct("user_id").alias("buyers"))
    paid = payments.filter(F.col("callback_time").isNotNull()).groupBy(
        local_date(F.col("callback_time"), zone).alias("day")).agg(F.count_distinct("order_id").alias("paid_orders"))
    out = visits.join(cart, "day", "full").join(ordered, "day", "full").join(paid, "day", "full")
    measures = ["visitors", "detail_visitors", "cart_adds", "orders", "buyers", "paid_orders"]
    return out.filter(F.col("day").isNotNull()).select(
        "day", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures])
