"""Windowed summary statistics (visitor, product, province, keyword) and their serving reads.

Windows are tumbling in event time: epoch-aligned ``size_ms`` windows, or local
calendar days when ``size_ms`` is ``None``. Every summary row carries ``stt``
and ``edt`` (window bounds as local text) and a version ``ts``; repeated
writes of a window are resolved by keeping the highest ``ts`` per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import LOCAL_ZONE
from marketlake.functions.timefmt import MS_PER_DAY, local_day_start_ms, ms_local_text, window_start_ms
from marketlake.operators.logs import bounces, page_rows, unique_visits
from marketlake.sources.logs import during_time_ms, is_entry_page

TEN_SECONDS = 10_000


def window_bounds(ms: Column, size_ms: int | None, zone: str = LOCAL_ZONE) -> tuple[Column, Column]:
    """(start, end) in epoch ms of the window holding ``ms``."""
    if size_ms is None:
        start = local_day_start_ms(ms, zone)
        return start, start + F.lit(MS_PER_DAY)
    start = window_start_ms(ms, size_ms)
    return start, start + F.lit(size_ms)


def with_window(df: DataFrame, ms_col: str, size_ms: int | None, zone: str = LOCAL_ZONE) -> DataFrame:
    start, end = window_bounds(F.col(ms_col), size_ms, zone)
    return df.withColumn("_wstart", start).withColumn("_wend", end)


def window_text(zone: str = LOCAL_ZONE) -> list[Column]:
    return [ms_local_text(F.col("_wstart"), zone=zone).alias("stt"), ms_local_text(F.col("_wend"), zone=zone).alias("edt")]


def union_measures(*parts: DataFrame) -> DataFrame:
    """Union that keeps duplicates; measures absent from an input become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def visitor_stats(repaired: DataFrame, size_ms: int | None = TEN_SECONDS, version_ts: int = 0,
                  zone: str = LOCAL_ZONE, bounce_within_ms: int = 10_000) -> DataFrame:
    """Page views, entry pages, durations, unique visits and bounces per window and key.

    For day windows ``uv_ct`` counts distinct devices with an entry page that
    day under the key; for shorter windows it counts daily unique visits.
    """
    pages = page_rows(repaired).filter(F.col("has_page") & F.col("ts").isNotNull())
    page_m = pages.select(
        *VISITOR_KEYS, "ts", "mid",
        F.lit(1).alias("pv_ct"),
        during_time_ms().alias("dur_sum"),
        F.when(is_entry_page(), 1).otherwise(0).alias("sv_ct"),
    )
    uj_m = bounces(repaired, bounce_within_ms).select(*VISITOR_KEYS, "ts", F.lit(1).alias("uj_ct"))
    if size_ms is None:
        uv_m = repaired.filter(
            F.col("valid") & is_entry_page() & F.col("mid").isNotNull() & F.col("ts").isNotNull()
        ).select(*VISITOR_KEYS, "ts", F.col("mid").alias("_uv_mid"))
    else:
        uv_m = unique_visits(repaired, zone).select(*VISITOR_KEYS, "ts", F.lit(1).alias("uv_ct"))
    allm = with_window(union_measures(page_m.drop("mid"), uv_m, uj_m), "ts", size_ms, zone)
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in ["pv_ct", "sv_ct", "uj_ct", "dur_sum"]]
    if size_ms is None:
        aggs.append(F.count_distinct("_uv_mid").cast("long").alias("uv_ct"))
    else:
        aggs.append(F.coalesce(F.sum("uv_ct"), F.lit(0)).cast("long").alias("uv_ct"))
    out = allm.groupBy("_wstart", "_wend", *VISITOR_KEYS).agg(*aggs)
    out = out.filter(reduce(lambda a, b: a | b, [F.col(m) > 0 for m in VISITOR_MEASURES]))
    return out.select(*window_text(zone), *VISITOR_KEYS, *VISITOR_MEASURES, F.lit(version_ts).cast("long").alias("ts"))


PRODUCT_COUNTS = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "comment_ct", "good_comment_ct"]
PRODUCT_AMOUNTS = ["order_amount", "payment_amount", "refund_amount"]
PRODUCT_DISTINCT = {"order_ct": "_order_o", "paid_order_ct": "_order_p", "refund_order_ct": "_order_r"}


def product_page_measures(repaired: DataFrame) -> DataFrame:
    """Clicks (``good_detail`` pages) and impressions (displays of ``sku_id`` items)."""
    pages = page_rows(repaired).filter(F.col("ts").isNotNull())

    def measure(item: Column, clicks: int | None, displays: int | None) -> Column:
        return F.struct(item.try_cast("bigint").alias("sku_id"),
                        F.lit(clicks).cast("int").alias("click_ct"), F.lit(displays).cast("int").alias("display_ct"))

    clicked = F.when(F.col("page_id") == "good_detail", F.array(measure(F.col("item"), 1, None)))
    shown = F.transform(F.filter("displays", lambda d: d["item_type"] == "sku_id"), lambda d: measure(d["item"], None, 1))
    none = F.array().cast("array<struct<sku_id: bigint, click_ct: int, display_ct: int>>")
    # One pass over the pages: a union of clicks and impressions would parse the log twice.
    return pages.select(F.col("ts").alias("ms"), *_carry(pages), F.inline(F.concat(F.coalesce(clicked, none), F.coalesce(shown, none))))


def _ms(c: str) -> Column:
    return F.unix_millis(F.col(c)).alias("ms")


def _carry(df: DataFrame) -> list[Column]:
    """A watermarked ``event_time`` column travels with streaming measures."""
    return [F.col("event_time")] if "event_time" in df.columns else []


def product_fact_measures(favors: DataFrame | None = None, carts: DataFrame | None = None,
                          refunds: DataFrame | None = None, comments: DataFrame | None = None,
                          wide: DataFrame | None = None, payments_wide: DataFrame | None = None) -> DataFrame:
    """Per-sku measures of favor, cart, refund, comment, order and payment facts.

    Inputs left as ``None`` contribute nothing.
    """
    parts = []
    if favors is not None:
        parts.append(favors.select("sku_id", _ms("create_time"), F.lit(1).alias("favor_ct"), *_carry(favors)))
    if carts is not None:
        parts.append(carts.select("sku_id", _ms("create_time"), F.lit(1).alias("cart_ct"), *_carry(carts)))
    if refunds is not None:
        parts.append(refunds.select("sku_id", _ms("create_time"), F.col("refund_amount"),
                                    F.col("order_id").alias("_order_r"), *_carry(refunds)))
    if comments is not None:
        parts.append(comments.select("sku_id", _ms("create_time"), F.lit(1).alias("comment_ct"),
                                     F.when(F.col("appraise") == "1201", 1).otherwise(0).alias("good_comment_ct"),
                                     *_carry(comments)))
    if wide is not None:
        parts.append(wide.select("sku_id", _ms("create_time"), F.col("sku_num").alias("order_sku_num"),
                                 F.col("split_total_amount").alias("order_amount"), F.col("order_id").alias("_order_o"),
                                 *_carry(wide)))
    if payments_wide is not None:
        parts.append(payments_wide.select("sku_id", _ms("callback_time"),
                                          F.col("split_total_amount").alias("payment_amount"),
                                          F.col("order_id").alias("_order_p"), *_carry(payments_wide)))
    return union_measures(*parts)


def product_stats(measures: DataFrame, size_ms: int | None = TEN_SECONDS, zone: str = LOCAL_ZONE) -> DataFrame:
    """Sum the unioned product measures per window and sku; distinct order counts.

    A measure row names at most one order (as ordered, paid or refunded). Sums
    per order come first, so counting these counts distinct orders, and rows
    are not multiplied for each of the three counts.
    """
    for c in PRODUCT_COUNTS + PRODUCT_AMOUNTS + list(PRODUCT_DISTINCT.values()):
        if c not in measures.columns:
            measures = measures.withColumn(c, F.lit(None).cast("decimal(16,2)" if c in PRODUCT_AMOUNTS else "long"))
    m = with_window(measures.filter(F.col("sku_id").isNotNull() & F.col("ms").isNotNull()), "ms", size_ms, zone)
    keys, sums = ["_wstart", "_wend", "sku_id"], PRODUCT_COUNTS + PRODUCT_AMOUNTS
    per_order = m.groupBy(*keys, *PRODUCT_DISTINCT.values()).agg(*[F.sum(c).alias(c) for c in sums])
    return per_order.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)" if c in PRODUCT_AMOUNTS else "long").alias(c) for c in sums],
        *[F.count(src).alias(name) for name, src in PRODUCT_DISTINCT.items()])


def enrich_product_stats(stats: DataFrame, dims: dict[str, DataFrame], version_ts: int = 0,
                         zone: str = LOCAL_ZONE) -> DataFrame:
    """Add sku name, price and ids, then spu, category and trademark names."""
    sku = dims["sku"].select(F.col("id").alias("sku_id"), "sku_name", F.col("price").alias("sku_price"),
                             "spu_id", "tm_id", "category3_id")
    out = stats.join(sku, "sku_id", "left")
    out = out.join(dims["spu"].select(F.col("id").alias("spu_id"), "spu_name"), "spu_id", "left")
    out = out.join(dims["trademark"].select(F.col("id").alias("tm_id"), "tm_name"), "tm_id", "left")
    out = out.join(dims["category3"].select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name")),
                   "category3_id", "left")
    return out.select(
        *window_text(zone), "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
        "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num",
        "order_amount", "order_ct", "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount",
        "comment_ct", "good_comment_ct", F.lit(version_ts).cast("long").alias("ts"),
    )


def province_stats(wide: DataFrame, size_ms: int | None = TEN_SECONDS, version_ts: int = 0,
                   zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct orders and exact order amount per window and province."""
    w = with_window(wide.withColumn("_ms", F.unix_millis("create_time")).filter(F.col("_ms").isNotNull()),
                    "_ms", size_ms, zone)
    out = w.groupBy("_wstart", "_wend", "province_id").agg(
        F.any_value("province_name").alias("province_name"),
        F.any_value("province_area_code").alias("area_code"),
        F.any_value("province_iso_code").alias("iso_code"),
        F.any_value("province_3166_2_code").alias("iso_3166_2"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast("decimal(18,2)").alias("order_amount"),
        F.count_distinct("order_id").cast("long").alias("order_count"),
    )
    return out.select(*window_text(zone), "province_id", "province_name", "area_code", "iso_code", "iso_3166_2",
                      "order_amount", "order_count", F.lit(version_ts).cast("long").alias("ts"))


def keyword_stats(keywords: DataFrame, size_ms: int = TEN_SECONDS, version_ts: int = 0, source: str = "SEARCH",
                  zone: str = LOCAL_ZONE) -> DataFrame:
    """Keyword occurrences per window; event time is ``ts`` in whole seconds."""
    k = with_window(keywords.withColumn("_ms", F.floor(F.col("ts") / 1000).cast("long") * 1000), "_ms", size_ms, zone)
    out = k.groupBy("_wstart", "_wend", "keyword").agg(F.count(F.lit(1)).alias("ct"))
    return out.select(*window_text(zone), "keyword", F.lit(source).alias("source"), "ct",
                      F.lit(version_ts).cast("long").alias("ts"))


# Source weights of the keyword word cloud.
SOURCE_WEIGHTS = {"SEARCH": 10, "ORDER": 5, "CART": 2, "CLICK": 1}


def top_keywords(kw_stats: DataFrame, date: int, k: int = 5) -> DataFrame:
    """The day's top ``k`` keywords by source-weighted count, ties by keyword."""
    day = f"{str(date)[:4]}-{str(date)[4:6]}-{str(date)[6:8]}"
    weight = reduce(lambda acc, kv: acc.when(F.col("source") == kv[0], F.lit(kv[1])),
                    list(SOURCE_WEIGHTS.items())[1:],
                    F.when(F.col("source") == "SEARCH", F.lit(SOURCE_WEIGHTS["SEARCH"]))).otherwise(F.lit(0))
    scored = kw_stats.filter(F.substring("stt", 1, 10) == day).groupBy("keyword").agg(
        F.sum(F.col("ct") * weight).cast("long").alias("ct")
    )
    order = [F.col("ct").desc(), F.col("keyword").asc()]
    # The ranking window sees only the k rows kept by the top-k limit.
    top = scored.orderBy(*order).limit(k)
    return top.select("keyword", "ct", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def latest_versions(stats: DataFrame, keys: list[str], version: str = "ts") -> DataFrame:
    """Highest-version row per summary key (idempotent reads of repeated writes)."""
    return stats.groupBy(*keys).agg(F.max_by(F.struct(*stats.columns), F.col(version)).alias("_l")).select("_l.*")


def gmv(product_stats_rows: DataFrame, date: int, keys: tuple[str, ...] = ("stt", "sku_id")) -> DataFrame:
    """Order amount of one local day (``yyyyMMdd``) from the product statistics table."""
    day = f"{str(date)[:4]}-{str(date)[4:6]}-{str(date)[6:8]}"
    latest = latest_versions(product_stats_rows.filter(F.substring("stt", 1, 10) == day), list(keys))
    return latest.agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(18,2)").alias("order_amount"))
