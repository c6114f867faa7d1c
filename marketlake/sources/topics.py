"""Topics: Kafka when a cluster is configured, folders of files otherwise.

Every reader returns a ``value`` text column (plus the topic's offset and
arrival time when known), so the parsing operators do not care where the
messages came from.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, topic: str, bootstrap: str | None = None, folder: str | None = None,
               start: str = "earliest", bounded: bool = True, stream: bool = False) -> DataFrame:
    """Read a topic's messages as ``value`` text.

    With ``bootstrap`` servers the Kafka source is used, reading up to the
    latest offset when ``bounded`` (batch) or continuously (``stream``).
    With ``folder`` the topic is a folder of text files, one message per line.
    """
    if bootstrap:
        reader = spark.readStream if stream else spark.read
        df = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("subscribe", topic)
              .option("startingOffsets", start))
        if not stream and bounded:
            df = df.option("endingOffsets", "latest")
        return df.load().select(F.col("value").cast("string").alias("value"),
                                F.col("offset").alias("topic_offset"), F.col("timestamp").alias("recv_ts"))
    if folder is None:
        raise ValueError("either bootstrap servers or a folder is needed")
    reader = spark.readStream if stream else spark.read
    return reader.text(f"{folder.rstrip('/')}/{topic}").select("value")


def read_records(spark: SparkSession, topic: str, schema: str, bootstrap: str | None = None, folder: str | None = None) -> DataFrame:
    """Rows that ``write_topic`` wrote to a topic, with the columns of ``schema``."""
    messages = read_topic(spark, topic, bootstrap, folder)
    return messages.select(F.inline(F.array(F.from_json("value", schema))))


def write_topic(df: DataFrame, topic: str, bootstrap: str | None = None, folder: str | None = None, offset: str | None = None) -> None:
    """Write every row as one JSON message to a topic (Kafka) or a topic folder (files); see ``write_messages``."""
    kept = [offset] if offset else []
    write_messages(df.select(*kept, F.to_json(F.struct(*df.columns)).alias("value")), topic, bootstrap, folder, offset)


def write_messages(messages: DataFrame, topic: str, bootstrap: str | None = None, folder: str | None = None,
                   offset: str | None = None) -> None:
    """Write messages (``value``, a JSON text each) to a topic.

    A job that runs again after a stop neither loses nor repeats any message
    of a topic folder. With ``offset``, the source's offset of each message,
    the folder notes how far it has come: only later messages are written, and
    none that it holds is read. Without one, it gets the messages that it
    lacks, counting repeated ones. Line breaks between JSON tokens become
    spaces: a line is a message.
    """
    if bootstrap:
        messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
        return
    if folder is None:
        raise ValueError("either bootstrap servers or a folder is needed")
    path = f"{folder.rstrip('/')}/{topic}"
    lines = messages.withColumn("value", F.regexp_replace("value", r"[\r\n]+", " "))
    if offset is not None:
        _write_range(lines, path, offset)
        return
    try:
        lines = lines.exceptAll(read_topic(messages.sparkSession, topic, folder=folder))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    lines.write.mode("append").text(path)


def _write_range(lines: DataFrame, path: str, offset: str) -> None:
    """Add the messages behind the last noted offset as one range, then note the new last offset.

    A range that a stop left without its note is written anew from its start.
    """
    spark = lines.sparkSession
    notes = f"{path}/_written"  # readers of the topic skip names that begin with an underscore
    try:
        written = spark.read.schema("last long").json(notes).agg(F.max("last")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        written = None
    new = lines if written is None else lines.filter(F.col(offset) > written)
    last = new.agg(F.max(offset)).first()[0]
    if last is None and written is not None:
        return
    begin = 0 if written is None else written + 1
    new.filter(F.col(offset) <= F.lit(last)).select("value").write.mode("overwrite").text(f"{path}/from={begin}")
    if last is not None:
        spark.range(1).select(F.lit(last).alias("last")).coalesce(1).write.mode("append").json(notes)
