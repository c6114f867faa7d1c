"""What is bought: products in one basket, prices against the catalogue, keywords of product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.keywords import keyword_rows
from marketlake.operators.orders import MONEY
from marketlake.sources.changes import ROW_TYPES


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with ``lift``: how much more often than by chance.

    ``baskets`` has one row per ``order_id`` and ``sku_id``, neither null.
    Pairs are formed within an order only, and counted before they are shuffled.
    """
    singles = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    left, right = (baskets.select("order_id", F.col("sku_id").alias(name)) for name in ("sku_a", "sku_b"))
    pairs = left.join(right, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("both_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(singles.select(F.col("sku_id").alias(f"sku_{side}"), F.col("orders").alias(f"{side}_orders")), f"sku_{side}")
    everything = baskets.select(F.count_distinct("order_id")).scalar()
    both, a, b = (F.col(c).cast("double") for c in ("both_orders", "a_orders", "b_orders"))
    return pairs.select("sku_a", "sku_b", "both_orders", "a_orders", "b_orders", (both * everything / (a * b)).alias("lift"))


def price_periods(catalog: DataFrame) -> DataFrame:
    """Every product's price with the seconds [since, until) in which it is in force; a delete ends the last one."""
    rows = catalog.filter((F.col("table") == "sku_info") & F.col("valid") & F.col("type").isin(*ROW_TYPES, "delete") & F.col("ts").isNotNull())
    rows = rows.select(F.expr("try_cast(data['id'] as bigint)").alias("sku_id"), "type", "ts", "change_offset",
                       F.expr(f"try_cast(data['price'] as {MONEY})").alias("list_price"))
    until = F.lead("ts").over(Window.partitionBy("sku_id").orderBy("ts", "change_offset"))
    return rows.filter("sku_id is not null").withColumn("until", until).filter("type != 'delete'").select(
        "sku_id", "list_price", F.col("ts").alias("since"), "until")


def price_gaps(details: DataFrame, periods: DataFrame) -> DataFrame:
    """Each order line with the catalogue price in force when it was ordered, and what the difference cost.

    Of changes in the same second the last one counts. Lines without a price in force keep
    their row with nulls. The planner broadcasts ``periods`` while it is small.
    """
    at = F.unix_seconds("create_time")
    in_force = (details["sku_id"] == periods["sku_id"]) & (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    gap = (F.col("order_price") - F.col("list_price")) * F.col("sku_num")
    return details.join(periods, in_force, "left").select(
        F.col("id").alias("detail_id"), "order_id", details["sku_id"], "create_time", "order_price", "list_price",
        F.timestamp_seconds("since").alias("price_since"), gap.cast("decimal(18,2)").alias("gap_amount"))


KEYWORD_SOURCES = {"CLICK": "click_ct", "CART": "cart_ct", "ORDER": "order_ct"}


def product_keyword_stats(stats: DataFrame, seg_dict: DataFrame, version_ts: int = 0) -> DataFrame:
    """Clicks, cart adds and orders per keyword of the product names, from windowed product statistics.

    Each product's name is cut once. A keyword that stands twice in a name counts twice.
    """
    names = stats.filter("sku_name is not null").select("sku_id", F.col("sku_name").alias("text")).distinct()
    tokens = keyword_rows(names, seg_dict, id_col="sku_id").groupBy("sku_id", "keyword").agg(F.count(F.lit(1)).alias("times"))
    sources = F.array(*[F.struct(F.lit(s).alias("source"), F.col(c).alias("n")) for s, c in KEYWORD_SOURCES.items()])
    counted = stats.select("stt", "edt", "sku_id", F.inline(sources)).filter("n > 0").join(tokens, "sku_id")
    return counted.groupBy("stt", "edt", "keyword", "source").agg(F.sum(F.col("n") * F.col("times")).alias("ct")).withColumn(
        "ts", F.lit(version_ts).cast("long"))
