"""Product jobs: baskets, prices against the catalogue, keywords of product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import orders, products
from marketlake.plans import inputs, summaries
from marketlake.sources import sinks
from marketlake.sources.tables import read_table


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, with how much more often than by chance."""
    details = orders.typed_details(inputs.db_changes(spark, data_dir))
    baskets = details.select("order_id", "sku_id").dropna().distinct()
    return products.bought_together(sinks.publish_table(baskets, sinks.job_folder(spark, "baskets")))


def price_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's price beside the catalogue price in force when it was ordered."""
    periods = products.price_periods(inputs.catalog_changes(spark, data_dir))
    return products.price_gaps(orders.typed_details(inputs.db_changes(spark, data_dir)), periods)


def product_keyword_stats(spark: SparkSession, data_dir: str, version_ts: int = 0, out_dir: str | None = None) -> DataFrame:
    """Ten-second keyword counts from the names of clicked, carted and ordered products, in the stats table."""
    stats = summaries.product_stats_job(spark, data_dir)
    rows = products.product_keyword_stats(stats, read_table(spark, data_dir, "seg_dict"), version_ts)
    return sinks.publish_stats(rows, out_dir or sinks.job_folder(spark, "product_keywords"), ["stt", "keyword", "source"])
