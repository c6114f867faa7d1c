"""Stream sources, sinks and bounded-replay helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.session import prepare, run_folder


# Session setting: how many bytes of stored topic files a micro-batch takes (one file at least).
BATCH_BYTES = "spark.marketlake.stream.batchBytes"


def topic_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw topic stored as Parquet files, read as a stream in file order.

    Micro-batches are cut by size (``BATCH_BYTES``), not by file: each one has
    a fixed cost, which many small files would multiply. The schema is taken
    from the stored files. A Kafka topic would be read with
    ``format("kafka")`` and the same ``value`` column.
    """
    prepare(spark)
    folder = data_dir.rstrip("/")
    path = f"{folder}/{name}.parquet"
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema).option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES, str(128 << 20)))
    files = stored.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A single file: stream its folder, selecting the file by name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def batch_folder(path: str, batch_id: int) -> str:
    """Where a table keeps the rows of one micro-batch; a batch that runs again replaces them."""
    return f"{path}/batch_id={batch_id}"


def folder_stream(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended to a Parquet sink folder, read as a stream."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(path)


class StreamRun:
    """Folders and trigger of one streaming run: sink outputs and checkpoints under the checkpoint root.

    By default a run is a bounded replay (``availableNow``) and each query is
    awaited. With ``processing_time`` (for example ``"10 seconds"``) queries
    run continuously: they are started, kept in ``queries`` and not awaited,
    and a restart with the same ``root`` resumes from the checkpoints.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None,
                 processing_time: str | None = None):
        self.spark = spark
        self.root = root or run_folder(spark, name)
        self.processing_time = processing_time
        self.queries: list[StreamingQuery] = []

    def _trigger(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)

    def _run(self, writer) -> StreamingQuery:
        # Every micro-batch opens the state of every shuffle partition, however few rows it has. A query keeps
        # the settings that it starts with, so it gets a few partitions per core and the session stays as it is.
        conf, name = self.spark.conf, "spark.sql.shuffle.partitions"
        usual = conf.get(name)
        conf.set(name, str(min(int(usual), max(24, 3 * self.spark.sparkContext.defaultParallelism))))
        try:
            query = writer.start()
        finally:
            conf.set(name, usual)
        self.queries.append(query)
        if not self.processing_time:
            query.awaitTermination()
        return query

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> StreamingQuery:
        """Run ``df`` to a Parquet sink (until the available input is consumed, for a replay)."""
        writer = (df.writeStream.format("parquet").option("path", self.out(name))
                  .option("checkpointLocation", self.checkpoint(name)).outputMode("append"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return self._run(self._trigger(writer))

    def each_batch(self, df: DataFrame, name: str, fn: Callable[[DataFrame, int], None]) -> StreamingQuery:
        """Run ``df`` through ``fn(batch, batch_id)``; ``fn`` must be idempotent per batch id."""
        writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", self.checkpoint(name))
        return self._run(self._trigger(writer))

    def settle(self) -> None:
        """Let continuous queries process what is available."""
        for query in self.queries:
            if query.isActive:
                query.processAllAvailable()

    def read(self, name: str) -> DataFrame:
        """Sink output so far; continuous queries first process what is available."""
        self.settle()
        return self.spark.read.parquet(self.out(name))

    def progress(self, name: str) -> tuple[int, int]:
        """Last micro-batch of the query ``name`` and the event-time watermark it has reached, in epoch milliseconds (0 if none).

        Both come from the checkpoint, so they also hold after a restart that
        found nothing new to process.
        """
        batches = self.spark.read.text(f"{self.checkpoint(name)}/offsets").select(
            F.regexp_extract(F.input_file_name(), r"(\d+)$", 1).cast("long").alias("batch"),
            F.get_json_object("value", "$.batchWatermarkMs").cast("long").alias("mark"))
        last, mark = batches.agg(F.max("batch"), F.max("mark")).first()
        return last or 0, mark or 0

    def watermark_ms(self, name: str) -> int:
        """Event-time watermark that the query ``name`` has reached (see ``progress``)."""
        return self.progress(name)[1]

    def stop(self) -> None:
        for query in self.queries:
            if query.isActive:
                query.stop()
