"""Writers: partitioned columnar tables and stats tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from marketlake.operators.stats import latest_versions
from marketlake.session import run_folder
from marketlake.sources.changes import current_rows


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the shared checkpoint root."""
    return run_folder(spark, name)


def write_partitioned_orc(df: DataFrame, path: str, partition: str) -> None:
    """Write Snappy ORC partitioned by ``partition``; rewriting a value replaces only that partition."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("compression", "snappy").partitionBy(partition).orc(path))


def write_raw_and_decoded(catalog: DataFrame, table: str, decoded: DataFrame, path: str, dt: str) -> None:
    """Write a dimension's raw current rows and its decoded form under partition ``dt``."""
    raw = current_rows(catalog, table).select("id", F.to_json("data").alias("data"))
    write_partitioned_orc(raw.withColumn("dt", F.lit(dt).cast("date")), f"{path}/raw", "dt")
    write_partitioned_orc(decoded.withColumn("dt", F.lit(dt).cast("date")), f"{path}/decoded", "dt")


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_stats(df: DataFrame, path: str, zone_day_col: str = "stt") -> None:
    """Append summary rows to a stats table partitioned by ``dt``, the day of ``stt``."""
    finish_rewrites(df.sparkSession, path)
    (df.withColumn("dt", F.to_date(F.substring(F.col(zone_day_col), 1, 10)))
       .write.mode("append").partitionBy("dt").parquet(path))


def compact_stats(spark: SparkSession, path: str, keys: list[str], dt: str | None = None) -> None:
    """Rewrite ``dt`` partitions to their latest version per key.

    The new partitions are first written in full beside the table and noted.
    Only then do they replace the old ones, which takes a moment in which a
    stop would leave a partition empty: the next job that compacts the table
    or appends to it finds the note and puts the rows in place.
    """
    finish_rewrites(spark, path)
    table = spark.read.parquet(path)
    if dt is not None:
        table = table.filter(F.col("dt") == F.lit(dt).cast("date"))
    name = uuid.uuid4().hex[:12]
    latest_versions(table, keys + ["dt"]).write.partitionBy("dt").parquet(f"{_beside(path)}/{name}")
    _note(spark, path, name, False)
    finish_rewrites(spark, path)


def _beside(path: str) -> str:
    return f"{path.rstrip('/')}_rewrites"


def _note(spark: SparkSession, path: str, name: str, done: bool) -> None:
    spark.createDataFrame([(name, done)], "name string, done boolean").coalesce(1).write.mode("append").parquet(f"{_beside(path)}/notes")


def finish_rewrites(spark: SparkSession, path: str) -> None:
    """Put rewritten partitions in place that are noted as complete but not as done."""
    notes = read_if_present(spark, f"{_beside(path)}/notes", "name string, done boolean")
    for row in notes.groupBy("name").agg(F.max("done").alias("done")).filter("not done").collect():
        rewritten = spark.read.parquet(f"{_beside(path)}/{row.name}")
        rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)
        _note(spark, path, row.name, True)


def extend_table(df: DataFrame, path: str, offset: str, partition: str | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``offset`` lies behind the last one in the table; return the table.

    Rows without an offset are written by the first run only.
    """
    spark = df.sparkSession
    new = df
    last = read_if_present(spark, path, df.schema).agg(F.max(offset), F.count(F.lit(1))).first()
    if last[1]:
        new = df.filter(F.col(offset) > F.lit(-1 if last[0] is None else last[0]))
    writer = new.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_table(df: DataFrame, path: str, partition: str | list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing it) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    # Read with the written schema so partition values keep their type.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_stats(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append summary rows to a day-partitioned stats table and read back the latest version per key."""
    append_stats(df, path)
    written = StructType(list(df.schema.fields) + [StructField("dt", DateType())])
    table = df.sparkSession.read.schema(written).parquet(path)
    return latest_versions(table, keys).drop("dt").select(*df.columns)
