"""Who visits and buys: visits, the channel before an order, persons across devices, user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import LOCAL_ZONE
from marketlake.functions.timefmt import local_date, local_date_of_ms
from marketlake.operators import orders
from marketlake.operators.components import connected
from marketlake.operators.ordering import join_latest, running_max_before
from marketlake.sources.changes import facts
from marketlake.sources.logs import during_time_ms, is_entry_page

HOUR_MS = 3_600_000


def visits(pages: DataFrame) -> DataFrame:
    """Page rows grouped into visits: a visit starts at an entry page and lasts until the device's next one.

    Pages before a device's first entry page are a visit too. Rows are taken
    per device in order of ``ts``, then ``log_offset``; those without a device
    or ``ts`` belong to no visit. The start of a row's visit is the latest entry
    page up to it, found in hours of event time, so neither a busy device nor
    a visit of any length has to fit into one task.
    """
    entry = F.when(is_entry_page(), F.struct("ts", "log_offset"))
    rows = pages.filter(F.col("mid").isNotNull() & F.col("ts").isNotNull()).withColumn("_entry", entry)
    placed = running_max_before(rows, "ts", "_entry", ["mid"], HOUR_MS, out="_before", ties=("log_offset",))
    found = placed.withColumn("_start", F.coalesce("_entry", "_before")).groupBy("mid", "_start").agg(
        F.min(F.struct("ts", "log_offset", "page_id", "ch", "vc")).alias("first"),
        F.max(F.struct("ts", "log_offset", "page_id")).alias("last"),
        F.count(F.lit(1)).alias("page_count"), F.sum(during_time_ms()).alias("dur_sum"))
    return found.select(
        "mid", F.col("first.log_offset").alias("start_offset"), F.col("first.ts").alias("start_ts"),
        F.col("last.ts").alias("end_ts"), "page_count", "dur_sum", F.col("first.page_id").alias("landing_page"),
        F.col("last.page_id").alias("exit_page"), "first.ch", "first.vc")


def last_touches(ordered: DataFrame, log: DataFrame) -> DataFrame:
    """Each order with its buyer's last log row at or before the order's time: offset, time, device and channel.

    ``ordered`` has ``order_id``, ``user_id``, ``create_time`` and
    ``total_amount``; ``log`` has ``uid``, ``ts``, ``log_offset``, ``mid`` and
    ``ch``. Orders without such a row keep theirs with nulls.
    """
    touches = log.select(F.expr("try_cast(uid as bigint)").alias("user_id"), F.col("ts").alias("_at"),
                         F.struct("ts", "log_offset", "mid", "ch").alias("touch"))
    found = join_latest(ordered.withColumn("_at", F.unix_millis("create_time")), touches, "user_id", "_at", "touch", 24 * HOUR_MS)
    return found.select("order_id", "user_id", "create_time", "total_amount", F.col("touch.log_offset").alias("touch_offset"),
                        F.col("touch.ts").alias("touch_ts"), "touch.mid", "touch.ch")


def persons(log: DataFrame) -> DataFrame:
    """Devices and users linked to persons: whatever log rows join, directly or through others, is one person.

    ``log`` has the columns ``mid`` and ``uid``; null and empty ids are left
    out, and a member that no row links is a person of its own. The person is
    named by its least member as ``kind:id``.
    """
    named = log.select(*[F.when(F.length(c) > 0, F.concat(F.lit(f"{kind}:"), F.col(c))).alias(kind)
                         for kind, c in (("device", "mid"), ("user", "uid"))]).distinct()
    found = connected(named.filter("device is not null and user is not null").select(F.col("device").alias("a"), F.col("user").alias("b")))
    found = found.unionByName(found.select(F.col("component").alias("node"), "component")).distinct()
    members = named.select(F.explode(F.array("device", "user")).alias("node")).filter("node is not null").distinct()
    placed = members.join(found, "node", "left").select(
        F.substring_index("node", ":", 1).alias("kind"), F.expr("substring(node, instr(node, ':') + 1)").alias("id"),
        F.coalesce("component", "node").alias("person_id"))
    sizes = placed.groupBy("person_id").agg(F.count_if(F.col("kind") == "device").alias("devices"),
                                            F.count_if(F.col("kind") == "user").alias("users"))
    return placed.join(sizes, "person_id").select("kind", "id", "person_id", "devices", "users")


def user_profiles(db: DataFrame, catalog: DataFrame, log: DataFrame, as_of: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per current user: level, orders, spending, recency on ``as_of``, favourite category and visits.

    ``log`` has the columns ``uid`` and ``ts``. The favourite category is the
    one of which the user ordered most pieces, the smaller id among equals.
    Counts and sums are 0 for users without rows, other columns null.
    """
    ordered = orders.typed_orders(db, zone)
    bought = orders.join_order_detail(ordered, orders.typed_details(db, zone))
    category = orders.lookup(bought, orders.dimension(catalog, "sku_info", {"category3_id": "bigint"}), "sku_id", {"category3_id": "category"})
    pieces = category.filter("category is not null").groupBy("user_id", "category").agg(F.coalesce(F.sum("sku_num"), F.lit(0)).alias("n"))

    def count_of(table: str, name: str) -> DataFrame:
        users = facts(db, table).select(F.expr("try_cast(data['user_id'] as bigint)").alias("user_id"))
        return users.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    parts = [
        ordered.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("order_amount"),
                                       F.max(local_date(F.col("create_time"), zone)).alias("last_order_date")),
        orders.typed_payments(db, zone).groupBy("user_id").agg(F.sum("total_amount").alias("paid_amount")),
        count_of("cart_info", "cart_ct"),
        count_of("favor_info", "favor_ct"),
        pieces.groupBy("user_id").agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias("top_category3_id")),
        log.filter("ts is not null").groupBy(F.expr("try_cast(uid as bigint)").alias("user_id")).agg(
            F.count_distinct(local_date_of_ms(F.col("ts"), zone)).alias("visit_days"), F.max("ts").alias("last_visit_ts")),
    ]
    users = orders.dimension(db, "user_info", {"user_level": "string"}).withColumnRenamed("id", "user_id")
    for part in parts:
        users = users.join(part, "user_id", "left")
    amount = {c: F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("order_amount", "paid_amount")}
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("order_count", "cart_ct", "favor_ct", "visit_days")}
    return users.select(
        "user_id", "user_level", count["order_count"], amount["order_amount"], "last_order_date",
        F.date_diff(F.lit(as_of).cast("date"), "last_order_date").alias("recency_days"), amount["paid_amount"],
        count["cart_ct"], count["favor_ct"], "top_category3_id", count["visit_days"], "last_visit_ts")
