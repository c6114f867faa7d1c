"""Typed order facts, the order/detail interval join, dimension lookups and payments.

Facts come from insert changes (one per id). Numbers are read from the JSON
text exactly (money as ``decimal(16,2)``), times as local wall-clock text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import LOCAL_ZONE
from marketlake.functions.timefmt import local_text, parse_local_text
from marketlake.sources.changes import ROW_TYPES, change_order, current_rows, facts

MONEY = "decimal(16,2)"
PAID, CANCELLED = "1002", "1003"  # order status codes


def _num(name: str, cast: str):
    return F.expr(f"try_cast(data['{name}'] as {cast})").alias(name)


def _text(name: str):
    return F.col("data")[name].alias(name)


def _time(name: str, zone: str):
    return parse_local_text(F.col("data")[name], zone).alias(name)


def order_columns(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Typed order columns from order_info change rows (``data`` payloads)."""
    typed = rows.select(
        _num("id", "bigint"),
        _num("province_id", "bigint"),
        _text("order_status"),
        _num("user_id", "bigint"),
        *[_num(c, MONEY) for c in ["total_amount", "activity_reduce_amount", "coupon_reduce_amount",
                                   "original_total_amount", "feight_fee"]],
        _time("expire_time", zone),
        _time("create_time", zone),
        _time("operate_time", zone),
    )
    return typed.withColumns({
        "create_date": local_text(F.col("create_time"), "yyyy-MM-dd", zone),
        "create_hour": local_text(F.col("create_time"), "HH", zone),
        "create_ts": F.unix_millis("create_time"),
    })


def detail_columns(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Typed order-line columns from order_detail change rows."""
    return rows.select(
        _num("id", "bigint"),
        _num("order_id", "bigint"),
        _num("sku_id", "bigint"),
        _text("sku_name"),
        _num("order_price", MONEY),
        _num("sku_num", "bigint"),
        _time("create_time", zone),
        _text("source_type"),
        _num("split_total_amount", MONEY),
        _num("split_activity_amount", MONEY),
        _num("split_coupon_amount", MONEY),
    )


def payment_columns(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Typed payment columns from payment_info change rows."""
    return rows.select(
        _num("id", "bigint"),
        _num("order_id", "bigint"),
        _num("user_id", "bigint"),
        _text("payment_type"),
        _num("total_amount", MONEY),
        _time("create_time", zone),
        _time("callback_time", zone),
    )


def simple_fact_columns(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Favor, cart, refund and comment columns the statistics use."""
    return rows.select(
        _num("id", "bigint"),
        _num("sku_id", "bigint"),
        _num("order_id", "bigint"),
        _num("refund_amount", MONEY),
        _text("appraise"),
        _time("create_time", zone),
    )


def typed_orders(changes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Order facts with parsed times, local create date and hour, and epoch ms."""
    return order_columns(facts(changes, "order_info"), zone)


def typed_details(changes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return detail_columns(facts(changes, "order_detail"), zone)


def typed_payments(changes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return payment_columns(facts(changes, "payment_info"), zone)


def typed_simple_facts(changes: DataFrame, table: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Favor, cart, refund and comment facts with the fields the statistics use."""
    return simple_fact_columns(facts(changes, table), zone)


def dimension(changes: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """Current rows of a catalog or user table with selected, cast columns.

    ``columns`` maps payload key to a Spark type (``string`` keeps the text).
    The key is ``id`` as ``bigint``.
    """
    cur = current_rows(changes, table)
    return cur.select(
        F.expr("try_cast(id as bigint)").alias("id"),
        *[
            (F.col("data")[k] if t == "string" else F.expr(f"try_cast(data['{k}'] as {t})")).alias(k)
            for k, t in columns.items()
        ],
    )


def join_order_detail(orders: DataFrame, details: DataFrame, lower_ms: int = -5000,
                      upper_ms: int = 5000) -> DataFrame:
    """Inner interval join: detail time within [order + lower, order + upper].

    Equi-join on the order id with the time bound as a residual condition, so
    the shuffle is by order id and each order meets only its own lines.
    """
    o = orders.alias("o")
    d = details.alias("d")
    cond = (
        (F.col("d.order_id") == F.col("o.id"))
        & (F.col("d.create_time") >= F.col("o.create_time") + F.expr(f"make_interval(0,0,0,0,0,0,{lower_ms / 1000})"))
        & (F.col("d.create_time") <= F.col("o.create_time") + F.expr(f"make_interval(0,0,0,0,0,0,{upper_ms / 1000})"))
    )
    return o.join(d, cond).select(
        F.col("d.id").alias("detail_id"),
        F.col("o.id").alias("order_id"),
        F.col("o.user_id").alias("user_id"),
        F.col("o.province_id").alias("province_id"),
        F.col("o.order_status").alias("order_status"),
        F.col("o.create_time").alias("create_time"),
        F.col("d.sku_id").alias("sku_id"),
        F.col("d.sku_name").alias("detail_sku_name"),
        F.col("d.sku_num").alias("sku_num"),
        F.col("d.order_price").alias("order_price"),
        F.col("d.split_total_amount").alias("split_total_amount"),
        F.col("d.split_activity_amount").alias("split_activity_amount"),
        F.col("d.split_coupon_amount").alias("split_coupon_amount"),
        F.col("o.total_amount").alias("total_amount"),
        F.col("o.feight_fee").alias("feight_fee"),
    )


def catalog_dimensions(catalog: DataFrame, db: DataFrame) -> dict[str, DataFrame]:
    """Current user, province, sku, spu, category and trademark rows for lookups."""
    return {
        "user": dimension(db, "user_info", {"gender": "string", "birthday": "string"}),
        "province": dimension(catalog, "base_province", {
            "name": "string", "area_code": "string", "iso_code": "string", "iso_3166_2": "string"}),
        "sku": dimension(catalog, "sku_info", {
            "sku_name": "string", "spu_id": "bigint", "category3_id": "bigint", "tm_id": "bigint",
            "price": "decimal(18,2)"}),
        "spu": dimension(catalog, "spu_info", {"spu_name": "string"}),
        "category3": dimension(catalog, "base_category3", {"name": "string"}),
        "trademark": dimension(catalog, "base_trademark", {"tm_name": "string"}),
    }


def lookup(facts_df: DataFrame, dim: DataFrame, key: str, renames: dict[str, str]) -> DataFrame:
    """Left lookup of a key-unique dimension; a miss leaves nulls.

    The planner chooses broadcast for catalog tables from their measured
    size; large dimensions such as users join by shuffle.
    """
    d = dim.select(F.col("id").alias(f"_{key}"), *[F.col(k).alias(v) for k, v in renames.items()])
    return facts_df.join(d, facts_df[key] == d[f"_{key}"], "left").drop(f"_{key}")


def enrich_order_wide(joined: DataFrame, dims: dict[str, DataFrame], as_of: str) -> DataFrame:
    """User, province, sku, spu, category and trademark lookups in dependency order."""
    w = lookup(joined, dims["user"], "user_id", {"gender": "user_gender", "birthday": "_birthday"})
    w = w.withColumn(
        "user_age",
        F.expr(f"cast(datediff(date'{as_of}', try_to_date(_birthday, 'yyyy-MM-dd')) div 365 as int)"),
    ).drop("_birthday")
    w = lookup(w, dims["province"], "province_id", {
        "name": "province_name", "area_code": "province_area_code",
        "iso_code": "province_iso_code", "iso_3166_2": "province_3166_2_code"})
    w = lookup(w, dims["sku"], "sku_id", {
        "sku_name": "_sku_name", "spu_id": "spu_id", "category3_id": "category3_id", "tm_id": "tm_id"})
    w = w.withColumn("sku_name", F.coalesce("_sku_name", "detail_sku_name")).drop("_sku_name", "detail_sku_name")
    w = lookup(w, dims["spu"], "spu_id", {"spu_name": "spu_name"})
    w = lookup(w, dims["category3"], "category3_id", {"name": "category3_name"})
    w = lookup(w, dims["trademark"], "tm_id", {"tm_name": "tm_name"})
    return w


ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "user_id", "province_id", "order_status", "create_time", "sku_id",
    "sku_num", "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount",
    "total_amount", "feight_fee", "user_gender", "user_age", "province_name", "province_area_code",
    "province_iso_code", "province_3166_2_code", "sku_name", "spu_id", "spu_name", "category3_id",
    "category3_name", "tm_id", "tm_name",
]


def order_wide(db: DataFrame, catalog: DataFrame, as_of: str = "2024-03-04",
               zone: str = LOCAL_ZONE) -> DataFrame:
    """Wide order lines: the 5-second order/detail join enriched with six lookups."""
    joined = join_order_detail(typed_orders(db, zone), typed_details(db, zone))
    return enrich_order_wide(joined, catalog_dimensions(catalog, db), as_of).select(*ORDER_WIDE_COLUMNS)


PAYMENT_WIDE_COLUMNS = [
    "payment_id", "detail_id", "order_id", "user_id", "total_amount", "payment_type",
    "payment_create_time", "callback_time", "order_create_time", "sku_id", "sku_num",
    "split_total_amount", "province_id", "spu_id", "tm_id", "category3_id",
]


def payment_wide(payments: DataFrame, wide: DataFrame, lower_s: int = -1800, upper_s: int = 0) -> DataFrame:
    """Payments matched to wide lines created in [callback + lower, callback + upper].

    The payment's order id, user and total amount replace the order's.
    """
    p = payments.filter(F.col("callback_time").isNotNull()).alias("p")
    w = wide.alias("w")
    cond = (
        (F.col("w.order_id") == F.col("p.order_id"))
        & (F.col("w.create_time") >= F.col("p.callback_time") + F.expr(f"make_interval(0,0,0,0,0,0,{lower_s})"))
        & (F.col("w.create_time") <= F.col("p.callback_time") + F.expr(f"make_interval(0,0,0,0,0,0,{upper_s})"))
    )
    return p.join(w, cond).select(
        F.col("p.id").alias("payment_id"),
        F.col("w.detail_id").alias("detail_id"),
        F.col("p.order_id").alias("order_id"),
        F.col("p.user_id").alias("user_id"),
        F.col("p.total_amount").alias("total_amount"),
        F.col("p.payment_type").alias("payment_type"),
        F.col("p.create_time").alias("payment_create_time"),
        F.col("p.callback_time").alias("callback_time"),
        F.col("w.create_time").alias("order_create_time"),
        *[F.col(f"w.{c}").alias(c) for c in ["sku_id", "sku_num", "split_total_amount", "province_id",
                                             "spu_id", "tm_id", "category3_id"]],
    )


def fill_order_wide(target: DataFrame, source: DataFrame) -> DataFrame:
    """Fill null columns of each wide row from another row of the same detail line.

    ``target`` rows keep their non-null values; nulls take the value of the
    ``source`` row with the same ``detail_id``. Rows without a partner pass
    through unchanged.
    """
    cols = [c for c in target.columns if c != "detail_id"]
    s = source.select("detail_id", *[F.col(c).alias(f"_src_{c}") for c in cols])
    joined = target.join(s, "detail_id", "left")
    return joined.select("detail_id", *[F.coalesce(F.col(c), F.col(f"_src_{c}")).alias(c) for c in cols])


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """One row per order: its last status, when it was paid or cancelled, and its refunds and comments."""
    states = changes.filter((F.col("table") == "order_info") & F.col("valid") & F.col("type").isin(*ROW_TYPES))
    status = F.col("data")["order_status"]
    states = states.groupBy(F.expr("try_cast(data['id'] as bigint)").alias("order_id")).agg(
        F.max_by(status, change_order()).alias("order_status"),
        F.min(F.when(status == PAID, F.col("ts"))).alias("_paid"),
        F.min(F.when(status == CANCELLED, F.col("ts"))).alias("_cancelled"))
    refunds = typed_simple_facts(changes, "order_refund_info").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("refund_count"), F.sum("refund_amount").alias("refund_amount"),
        F.min("create_time").alias("first_refund_time"))
    comments = typed_simple_facts(changes, "comment_info").groupBy("order_id").agg(F.count(F.lit(1)).alias("comment_count"))
    orders = typed_orders(changes).select(F.col("id").alias("order_id"), "user_id", "total_amount", "create_time")
    return (
        orders.join(states, "order_id", "left").join(refunds, "order_id", "left").join(comments, "order_id", "left")
        .select("order_id", "user_id", "total_amount", "create_time", "order_status",
                F.timestamp_seconds("_paid").alias("paid_time"), F.timestamp_seconds("_cancelled").alias("cancel_time"),
                (F.col("_paid") - F.unix_seconds("create_time")).alias("pay_seconds"),
                F.coalesce("refund_count", F.lit(0)).alias("refund_count"),
                F.coalesce("refund_amount", F.lit(0)).cast("decimal(18,2)").alias("refund_amount"), "first_refund_time",
                F.coalesce("comment_count", F.lit(0)).alias("comment_count"))
    )
