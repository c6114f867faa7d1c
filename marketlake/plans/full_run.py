"""The whole warehouse in one run: every layer reads what the layer before it published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import keywords, logs, orders, routing, stats
from marketlake.plans import inputs
from marketlake.sources import sinks, topics
from marketlake.sources.logs import parse_log_lines
from marketlake.sources.tables import read_table

LOG_RECORD = "log_offset long, is_new string, value string"
SMALL_FACTS = ["favor_info", "cart_info", "order_refund_info", "comment_info"]


def _log_layer(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Publish start, page and display records as topics; return the page rows read back from theirs."""
    repaired = sinks.publish_table(inputs.log_rows(spark, data_dir).drop("recv_ts"), f"{path}/repaired_log")
    tagged = logs.with_kind(repaired)
    for kind in ("start", "page"):
        topics.write_topic(tagged.filter(F.col("kind") == kind).select("log_offset", "is_new", "value"),
                           f"dwd_{kind}_log", folder=path, offset="log_offset")
    shown = logs.split_log(repaired).filter("kind = 'display'")
    topics.write_topic(shown, "dwd_display_log", folder=path, offset="log_offset")
    records = topics.read_records(spark, "dwd_page_log", LOG_RECORD, folder=path).withColumnRenamed("is_new", "repaired_flag")
    pages = parse_log_lines(records, ("repaired_flag",)).withColumn("is_new", F.col("repaired_flag")).drop("repaired_flag")
    return sinks.publish_table(pages, f"{path}/parsed_pages")


def _count(name: str, table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("dataset"), "records")


def warehouse_run(spark: SparkSession, data_dir: str, as_of: str = "2024-03-04", version_ts: int = 0,
                  out_dir: str | None = None) -> DataFrame:
    """Build every layer from the raw topics and report how many records each topic and table holds.

    Log records are published as topics, routed changes in a folder for each
    sink table. Visits, bounces and wide rows are built from these alone, and
    the statistics from all of them, so a change that no rule routes reaches no
    later layer. After a stop, run again with the same ``out_dir``: topics take
    the messages that they lack, tables are replaced, and of repeated
    statistics the latest version counts.
    """
    path = out_dir or sinks.job_folder(spark, "warehouse")
    pages = _log_layer(spark, data_dir, path)

    db, catalog = inputs.change_tables(spark, data_dir)
    routed = sinks.publish_table(routing.route_changes(db.unionByName(catalog), inputs.rule_changes(spark, data_dir)),
                                 f"{path}/routed", ["sink_type", "source_table", "sink_table"])
    dims = sinks.publish_table(routing.upsert_dimensions(routed), f"{path}/dims", "sink_table")
    facts = routed.filter("sink_type = 'kafka'").select(
        F.col("source_table").alias("table"), "type", F.lit(True).alias("valid"), "change_offset", "ts",
        F.lit(None).cast("timestamp").alias("recv_ts"), "data")

    lookups = orders.catalog_dimensions(catalog, db)
    joined = orders.join_order_detail(orders.typed_orders(facts), orders.typed_details(facts))
    wide = sinks.publish_table(orders.enrich_order_wide(joined, lookups, as_of).select(*orders.ORDER_WIDE_COLUMNS), f"{path}/dwm_order_wide")
    paid = sinks.publish_table(orders.payment_wide(orders.typed_payments(facts), wide), f"{path}/dwm_payment_wide")
    visits = sinks.publish_table(logs.unique_visits(pages), f"{path}/dwm_unique_visitor")
    jumps = sinks.publish_table(logs.bounces(pages), f"{path}/dwm_user_jump_detail")

    measures = stats.union_measures(
        stats.product_page_measures(pages),
        stats.product_fact_measures(*[orders.typed_simple_facts(facts, table) for table in SMALL_FACTS], wide, paid))
    words = keywords.keyword_rows(keywords.search_texts(pages), read_table(spark, data_dir, "seg_dict"))
    summaries = {
        "visitor_stats": (stats.visitor_stats(pages, version_ts=version_ts), stats.VISITOR_KEYS),
        "product_stats": (stats.enrich_product_stats(stats.product_stats(measures), lookups, version_ts), ["sku_id"]),
        "province_stats": (stats.province_stats(wide, version_ts=version_ts), ["province_id"]),
        "keyword_stats": (stats.keyword_stats(words, version_ts=version_ts), ["keyword", "source"]),
    }
    held = {f"dwd_{kind}_log": topics.read_topic(spark, f"dwd_{kind}_log", folder=path) for kind in ("start", "page", "display")}
    held |= {"dwm_order_wide": wide, "dwm_payment_wide": paid, "dwm_unique_visitor": visits, "dwm_user_jump_detail": jumps}
    held |= {name: sinks.publish_stats(rows, f"{path}/{name}", ["stt", *keys]) for name, (rows, keys) in summaries.items()}

    # A dimension table whose rows were all deleted is still reported, with 0.
    sink = F.col("sink_table").alias("dataset")
    in_sinks = routed.select(sink, (F.col("sink_type") == "kafka").cast("long").alias("n")).unionByName(
        dims.select(sink, F.lit(1).cast("long").alias("n")))
    return reduce(DataFrame.unionByName, [_count(name, table) for name, table in held.items()],
                  in_sinks.groupBy("dataset").agg(F.sum("n").alias("records")))
