"""Capture jobs: raw topics as tables that a later run extends behind the last offset."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.timefmt import zone_offset_ms
from marketlake.plans import inputs
from marketlake.session import prepare
from marketlake.sources import changes, logs, sinks
from marketlake.sources.tables import read_table


def behaviour_log_table(spark: SparkSession, data_dir: str, start_offset: int = 0, out_dir: str | None = None) -> DataFrame:
    """The behaviour log as a typed table with event time, partitioned by local day, for ad-hoc SQL."""
    prepare(spark)
    lines = read_table(spark, data_dir, "log_lines").filter(F.col("log_offset") >= F.lit(start_offset))
    path = out_dir or sinks.job_folder(spark, "behaviour_log")
    return sinks.extend_table(logs.log_objects(lines), path, "log_offset", "dt")


def snapshot_then_changes(spark: SparkSession, data_dir: str, tables: list[str] | None = None,
                          at: str = "2024-03-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Business tables as they stood at local time ``at``, then every later change.

    A later run into the same folder parses only messages behind the last
    captured one. A late message can alter what its row looked like at later
    changes, so the entries of every row with new messages are worked out anew
    from the captured ones, as a version that replaces the row's earlier entries.
    """
    path = out_dir or sinks.job_folder(spark, "captured")
    parsed = inputs.db_changes(spark, data_dir).filter("valid")
    if tables is not None:
        parsed = parsed.filter(F.col("table").isin(*tables))
    columns = ["table", "type", "ts", "change_offset", "data", "valid"]
    captured = sinks.extend_table(parsed.select(*columns), f"{path}/messages", "change_offset")
    rows = "source_table string, id string, version long"
    versions = sinks.read_if_present(spark, f"{path}/versions", rows)
    before = versions.agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]
    touched = captured.filter(F.col("change_offset") > before).select(
        F.col("table").alias("source_table"), F.col("data")["id"].alias("id"), "change_offset").filter("id is not null")
    now = touched.agg(F.max("change_offset")).first()[0]
    moment = int(datetime.datetime.fromisoformat(f"{at}+00:00").timestamp()) - zone_offset_ms() // 1000
    if now is not None:
        touched = touched.select("source_table", "id").distinct()
        history = captured.join(touched, (F.col("table") == F.col("source_table")) & (F.col("data")["id"] == F.col("id")), "left_semi")
        changes.captured_changes(history, moment).withColumn("version", F.lit(now)).write.mode("overwrite").parquet(f"{path}/feed/run={now}")
        touched.withColumn("version", F.lit(now)).write.mode("append").parquet(f"{path}/versions")
    latest = sinks.read_if_present(spark, f"{path}/versions", rows).groupBy("source_table", "id").agg(F.max("version").alias("version"))
    entry = "source_table string, id string, op string, change_offset long, before map<string,string>, after map<string,string>, version long"
    return sinks.read_if_present(spark, f"{path}/feed", entry).join(latest, ["source_table", "id", "version"]).select(
        "source_table", "id", "op", "change_offset", "before", "after")
