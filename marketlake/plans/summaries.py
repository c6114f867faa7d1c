"""Summary-layer jobs: windowed visitor, product, province and keyword statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.timefmt import local_date_of_ms
from marketlake.operators import keywords, orders, stats
from marketlake.plans import inputs
from marketlake.sources import sinks
from marketlake.sources.tables import read_table

DAY = None


def _stats_table(df: DataFrame, spark: SparkSession, name: str, keys: list[str], out_dir: str | None) -> DataFrame:
    """Append to the day-partitioned stats table and read back the latest version per key."""
    path = out_dir or sinks.job_folder(spark, name)
    return sinks.publish_stats(df, path, keys)


def _repaired_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed, repaired log written once: page views, unique visits and bounces all read it."""
    return sinks.publish_table(inputs.log_rows(spark, data_dir).drop("recv_ts"), sinks.job_folder(spark, "repaired_log"))


def visitor_stats_job(spark: SparkSession, data_dir: str, version_ts: int = 0, out_dir: str | None = None) -> DataFrame:
    """Ten-second visitor statistics by version, channel, area and new flag, in the stats table."""
    rows = stats.visitor_stats(_repaired_log(spark, data_dir), stats.TEN_SECONDS, version_ts)
    return _stats_table(rows, spark, "visitor_stats", ["stt", *stats.VISITOR_KEYS], out_dir)


def visitor_stats_daily(spark: SparkSession, data_dir: str, version_ts: int = 0) -> DataFrame:
    """Daily visitor statistics; ``uv_ct`` counts distinct devices with an entry page."""
    return stats.visitor_stats(_repaired_log(spark, data_dir), DAY, version_ts)


def _product_measures(spark: SparkSession, data_dir: str, as_of: str) -> tuple[DataFrame, dict]:
    db, catalog = inputs.change_tables(spark, data_dir)
    # Wide rows feed both the order measures and the payment join: write them once.
    wide = sinks.publish_table(orders.order_wide(db, catalog, as_of), sinks.job_folder(spark, "wide_for_products"))
    pay = orders.payment_wide(orders.typed_payments(db), wide)
    facts = {t: orders.typed_simple_facts(db, t) for t in ["favor_info", "cart_info", "order_refund_info", "comment_info"]}
    m = stats.union_measures(
        stats.product_page_measures(inputs.parsed_logs(spark, data_dir)),
        stats.product_fact_measures(facts["favor_info"], facts["cart_info"], facts["order_refund_info"],
                                    facts["comment_info"], wide, pay),
    )
    return m, orders.catalog_dimensions(catalog, db)


def product_stats_job(spark: SparkSession, data_dir: str, version_ts: int = 0, as_of: str = "2024-03-04",
                      out_dir: str | None = None) -> DataFrame:
    """Ten-second product statistics per sku with names, in the stats table."""
    m, dims = _product_measures(spark, data_dir, as_of)
    rows = stats.enrich_product_stats(stats.product_stats(m, stats.TEN_SECONDS), dims, version_ts)
    return _stats_table(rows, spark, "product_stats", ["stt", "sku_id"], out_dir)


def product_stats_daily(spark: SparkSession, data_dir: str, version_ts: int = 0, as_of: str = "2024-03-04") -> DataFrame:
    """Daily product statistics per sku with names; distinct counts over the whole day."""
    m, dims = _product_measures(spark, data_dir, as_of)
    out = stats.enrich_product_stats(stats.product_stats(m, DAY), dims, version_ts)
    return out.drop("sku_price", "spu_id", "spu_name", "tm_id", "category3_id")


def province_stats_job(spark: SparkSession, data_dir: str, version_ts: int = 0, as_of: str = "2024-03-04",
                       out_dir: str | None = None) -> DataFrame:
    """Ten-second order count and amount per province, in the stats table."""
    wide = orders.order_wide(*inputs.change_tables(spark, data_dir), as_of)
    rows = stats.province_stats(wide, stats.TEN_SECONDS, version_ts)
    return _stats_table(rows, spark, "province_stats", ["stt", "province_id"], out_dir)


def province_stats_daily(spark: SparkSession, data_dir: str, version_ts: int = 0, as_of: str = "2024-03-04") -> DataFrame:
    """Daily order count and amount per province."""
    wide = orders.order_wide(*inputs.change_tables(spark, data_dir), as_of)
    return stats.province_stats(wide, DAY, version_ts)


def keyword_occurrences(spark: SparkSession, data_dir: str, log_filter=None) -> DataFrame:
    rows = inputs.parsed_logs(spark, data_dir)
    if log_filter is not None:
        rows = rows.filter(log_filter)
    return keywords.keyword_rows(keywords.search_texts(rows), read_table(spark, data_dir, "seg_dict"))


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyword token of each product search text."""
    return keyword_occurrences(spark, data_dir).select("log_offset", "token_pos", "keyword")


def keyword_stats_job(spark: SparkSession, data_dir: str, version_ts: int = 0, out_dir: str | None = None) -> DataFrame:
    """Ten-second search keyword counts, in the stats table."""
    rows = stats.keyword_stats(keyword_occurrences(spark, data_dir), stats.TEN_SECONDS, version_ts)
    return _stats_table(rows, spark, "keyword_stats", ["stt", "keyword", "source"], out_dir)


def _on_day(ms: Column, date: int) -> Column:
    """Whether an instant in epoch ms lies on local day ``date`` (yyyyMMdd)."""
    return F.date_format(local_date_of_ms(ms), "yyyyMMdd") == str(date)


def top_keywords(spark: SparkSession, data_dir: str, date: int = 20240301, k: int = 5) -> DataFrame:
    """The day's top keywords by source-weighted count; only that day's searches are segmented."""
    rows = stats.keyword_stats(keyword_occurrences(spark, data_dir, _on_day(F.col("ts"), date)), stats.TEN_SECONDS)
    return stats.top_keywords(rows, date, k)


def daily_gmv(spark: SparkSession, data_dir: str, date: int = 20240301, as_of: str = "2024-03-04") -> DataFrame:
    """Gross merchandise value of one local day, read from product statistics.

    Only the order measures feed ``order_amount``, so the statistics are built
    from the wide order rows alone, and only from that day's.
    """
    wide = orders.order_wide(*inputs.change_tables(spark, data_dir), as_of)
    m = stats.product_fact_measures(wide=wide.filter(_on_day(F.unix_millis("create_time"), date)))
    rows = stats.product_stats(m, stats.TEN_SECONDS).select(
        *stats.window_text(), "sku_id", "order_amount", F.lit(0).cast("long").alias("ts"))
    return stats.gmv(rows, date)
