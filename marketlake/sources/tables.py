"""Access to the raw topic tables stored as Parquet, one file or folder per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read topic or table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a topic read as fewer splits than task slots before heavy per-row parsing.

    A large topic already arrives as many splits and is left alone; a few
    big unsplittable files would otherwise be parsed by a few tasks.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
