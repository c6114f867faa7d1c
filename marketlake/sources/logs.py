"""Parsing of the behaviour-log topic.

A log value is a JSON object with ``common`` device fields, either a ``start``
or a ``page`` object, optional ``displays`` and an epoch-millisecond ``ts``.
Text that is not exactly one JSON object is dirty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import as_written, is_json_object, json_map_text_of, marked_numbers
from marketlake.functions.timefmt import MOST_MS, local_date

# Declared schemas of the parts of a log value. Scalars are read as text and
# cast, so a number sent as text still parses.
COMMON_SCHEMA = (
    "struct<ar: string, ba: string, ch: string, is_new: string, md: string,"
    " mid: string, os: string, uid: string, vc: string>"
)
PAGE_SCHEMA = (
    "struct<page_id: string, last_page_id: string, item: string, item_type: string,"
    " during_time: string, source_type: string>"
)
DISPLAYS_SCHEMA = (
    "array<struct<display_type: string, item: string, item_type: string, order: string, pos_id: string>>"
)

COMMON_FIELDS = ["ar", "ba", "ch", "md", "mid", "os", "uid", "vc"]


def parse_log_lines(lines: DataFrame, passthrough: tuple[str, ...] = ("recv_ts",)) -> DataFrame:
    """Flatten raw log lines into typed columns plus a ``valid`` flag.

    Keeps ``log_offset``, ``value`` and the ``passthrough`` columns. For
    dirty lines every parsed column is null. Each line is parsed once, by the
    strict Variant parser over ``[value]`` (so trailing text is an error), and
    every field is read from that Variant. The parse sits inside a
    one-element ``inline`` (a generator), so the optimizer cannot repeat it
    for each referenced field. ``start`` counts when present and not JSON
    null, so an empty object ``{}`` is a start.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    parsed = lines.select("log_offset", *passthrough, "value", F.inline(F.array(F.struct(wrapped.alias("_w")))))
    one_object = (
        F.col("value").rlike(r"^\s*\{")
        & F.col("_w").isNotNull()
        & F.try_variant_get("_w", "$[1]", "variant").isNull()
    )
    # Decided once per line as well: from here on only valid lines have a Variant.
    parsed = parsed.select("log_offset", *passthrough, "value",
                           F.inline(F.array(F.struct(F.when(one_object, F.col("_w")).alias("_w")))))
    fields = F.struct(
        F.col("_w").isNotNull().alias("valid"),
        F.try_variant_get("_w", "$[0].common", COMMON_SCHEMA).alias("common"),
        (~F.is_variant_null(F.coalesce(F.variant_get("_w", "$[0].start", "variant"), F.parse_json(F.lit("null"))))).alias("has_start"),
        F.try_variant_get("_w", "$[0].page", PAGE_SCHEMA).alias("page"),
        F.try_variant_get("_w", "$[0].displays", DISPLAYS_SCHEMA).alias("displays"),
        F.try_variant_get("_w", "$[0].ts", "bigint").alias("ts"),
    )
    parsed = parsed.select("log_offset", *passthrough, "value", F.inline(F.array(fields)))
    return parsed.select(
        "log_offset",
        *passthrough,
        "value",
        "valid",
        *[F.col(f"common.{c}").alias(c) for c in COMMON_FIELDS],
        F.col("common.is_new").alias("is_new"),
        "has_start",
        F.col("page").isNotNull().alias("has_page"),
        F.col("page.page_id").alias("page_id"),
        F.col("page.last_page_id").alias("last_page_id"),
        F.col("page.item").alias("item"),
        F.col("page.item_type").alias("item_type"),
        F.col("page.during_time").alias("during_time_text"),
        F.col("page.source_type").alias("source_type"),
        "displays",
        "ts",
    )


def log_objects(lines: DataFrame) -> DataFrame:
    """The objects ``common``, ``page`` and ``start`` of each log row as maps of text, with its event time.

    ``rowtime`` is ``ts`` in whole seconds and ``dt`` its local date; a row
    without a usable ``ts`` stays, with nulls. Dirty lines give no row.
    """
    names = ["common", "page", "start"]
    texts = lines.filter(is_json_object(F.col("value"))).select(
        "log_offset", F.json_tuple(marked_numbers(F.col("value")), *names, "ts").alias(*[f"_{n}" for n in names], "_ts"))
    typed = texts.select("log_offset", *[json_map_text_of(f"_{n}").alias(n) for n in names],
                         as_written(F.col("_ts")).try_cast("bigint").alias("ts"))
    rowtime = F.when(F.col("ts").between(-MOST_MS, MOST_MS), F.timestamp_seconds(F.floor(F.col("ts") / 1000)))
    return typed.withColumn("rowtime", rowtime).withColumn("dt", local_date(F.col("rowtime")).cast("date"))


def during_time_ms(col: str = "during_time_text"):
    """Page duration read as a number (text allowed); null counts as 0."""
    return F.coalesce(F.expr(f"try_cast(try_cast({col} as decimal(38,6)) as bigint)"), F.lit(0)).cast("long")


def is_entry_page():
    """A page whose ``last_page_id`` is missing, null or empty."""
    return F.col("has_page") & F.coalesce(F.col("last_page_id") == "", F.lit(True))
