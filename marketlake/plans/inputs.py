"""Shared readers of the raw topics, parsed once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.logs import repair_new_visitor
from marketlake.session import prepare
from marketlake.sources import sinks
from marketlake.sources.changes import naming, parse_changes
from marketlake.sources.logs import parse_log_lines
from marketlake.sources.tables import read_table, spread


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed behaviour log as received (for jobs that do not use the new-visitor flag)."""
    prepare(spark)
    return parse_log_lines(spread(read_table(spark, data_dir, "log_lines")))


def log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed behaviour log with the repaired new-visitor flag."""
    return repair_new_visitor(parsed_logs(spark, data_dir))


def db_changes(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Parsed business changes; with ``tables``, few others than theirs are parsed."""
    prepare(spark)
    raw = spread(read_table(spark, data_dir, "db_changes"))
    return parse_changes(naming(raw, *tables) if tables else raw, "db")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return parse_changes(read_table(spark, data_dir, "catalog_changes"), "catalog")


def rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "rule_changes")


def parse_all_changes(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    """Business and catalog change feeds parsed into one table (``feed`` tells them apart)."""
    prepare(spark)
    db = parse_changes(spread(read_table(spark, data_dir, "db_changes")), "db", keep_value=keep_value)
    cat = parse_changes(read_table(spark, data_dir, "catalog_changes"), "catalog", keep_value=keep_value)
    return db.unionByName(cat)


def change_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid business and catalog changes, parsed once into one table partitioned by source table.

    For jobs that join several source tables: each of their scans then reads
    the partition of its own table instead of parsing both topics again.
    """
    parsed = parse_all_changes(spark, data_dir).filter("valid")
    table = sinks.publish_table(parsed, sinks.job_folder(spark, "changes"), "table")
    return table.filter("feed = 'db'"), table.filter("feed = 'catalog'")
