"""Helpers shared by the corpus operators: staged tables and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import run_folder


def staged(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from storage: a lost executor repeats only its own
    tasks, values such as generated row numbers stay fixed, and the planner
    knows the table's size when it picks a join.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that no helper column can clash with them."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns])


def running_totals(df: DataFrame, within: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same ``within`` group.

    The rows are range-sorted into blocks by (``within``, ``order``), so a group
    holding most of the table is spread over many blocks. Each block sums its
    own rows, and only one total per block and group meets the others.
    """
    ranged = df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in [*within, *order]])
    blocks = staged(ranged.withColumn("block", F.spark_partition_id()), "ranges")
    keys = [F.col(c).eqNullSafe(F.col(f"t_{c}")) for c in ["block", *within]]
    earlier_blocks = Window.partitionBy(*within).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        blocks.groupBy("block", *within).agg(F.sum(value).alias("total"))
        .withColumn("earlier", F.coalesce(F.sum("total").over(earlier_blocks), F.lit(0)))
        .select("earlier", *[F.col(c).alias(f"t_{c}") for c in ["block", *within]])
    )
    in_block = Window.partitionBy("block", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    condition = keys[0]
    for key in keys[1:]:
        condition = condition & key
    return (
        blocks.withColumn("inner", F.coalesce(F.sum(value).over(in_block), F.lit(0)))
        .join(totals, condition)
        .withColumn("before", F.col("inner") + F.col("earlier"))
        .drop("inner", "earlier", *[f"t_{c}" for c in ["block", *within]])
    )
