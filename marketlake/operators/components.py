"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.sinks import job_folder, publish_table


def _written(df: DataFrame) -> DataFrame:
    return publish_table(df, job_folder(df.sparkSession, "links"))


def connected(links: DataFrame) -> DataFrame:
    """Components of ``links`` (a, b): one row (node, component) per linked node, component the least node in it.

    Two steps alternate until the links no longer change: every node hands its
    larger neighbours to its least one, then its smaller neighbours and itself.
    What is left are stars around the least nodes. Links never leave Spark, and
    each step starts from a written table. Links of a node to itself count for nothing.
    """
    edges = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = _written(
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _written(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct())
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
