"""Customer jobs: visits, channels before orders, persons across devices, user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import customers, orders
from marketlake.operators.logs import page_rows
from marketlake.plans import inputs
from marketlake.sources import sinks


def _log_table(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Some columns of the parsed log, written once for steps that read them several times."""
    return sinks.publish_table(rows.select(*columns), sinks.job_folder(rows.sparkSession, "log_columns"))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views grouped into visits with landing and exit page, length and duration."""
    columns = ["mid", "ts", "log_offset", "has_page", "page_id", "last_page_id", "during_time_text", "ch", "vc"]
    return customers.visits(_log_table(page_rows(inputs.parsed_logs(spark, data_dir)), columns))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the channel through which its buyer last used the app before ordering."""
    used = inputs.parsed_logs(spark, data_dir).filter("valid and uid is not null and ts is not null")
    ordered = orders.typed_orders(inputs.db_changes(spark, data_dir)).select(
        F.col("id").alias("order_id"), "user_id", "create_time", "total_amount")
    return customers.last_touches(sinks.publish_table(ordered, sinks.job_folder(spark, "orders")),
                                  _log_table(used, ["uid", "ts", "log_offset", "mid", "ch"]))


def person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and the users who logged in on them, linked to persons."""
    return customers.persons(_log_table(inputs.parsed_logs(spark, data_dir).filter("valid"), ["mid", "uid"]))


def user_profile(spark: SparkSession, data_dir: str, as_of: str = "2024-03-04") -> DataFrame:
    """Level, orders, spending, recency, favourite category and app activity of every current user."""
    db, catalog = inputs.change_tables(spark, data_dir)
    return customers.user_profiles(db, catalog, inputs.parsed_logs(spark, data_dir).filter("valid"), as_of)
