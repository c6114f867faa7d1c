"""Parsing of database change topics (Maxwell-style JSON envelopes).

An envelope is ``{database, table, type, ts (epoch s), xid, commit, data, old}``.
A change is valid when ``table`` is a non-empty string and ``data`` is an
object with at least one key. Change order is ``(ts, offset)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.jsontext import as_written, is_json_object, json_map_text_of, marked_numbers

ENVELOPE_SCHEMA = "struct<database: string, table: string, type: string, ts: string>"
ROW_TYPES = ["insert", "bootstrap-insert", "update"]


def parse_changes(raw: DataFrame, feed: str, offset_col: str = "change_offset", keep_value: bool = False) -> DataFrame:
    """Typed envelope columns plus ``valid`` for every received change message.

    ``json_tuple`` reads the envelope fields in one pass per message (a
    generator, so the optimizer cannot copy the parse into every later
    reference); the payload object is then parsed from its own, smaller text.
    Jobs select a table first, so the strict object check and the payload
    map are evaluated only for rows that pass such filters. Envelope fields
    of invalid messages are not meaningful: use ``valid``.
    """
    env = raw.select(
        F.lit(feed).alias("feed"),
        F.col(offset_col).alias("change_offset"),
        "recv_ts",
        "value",
        F.json_tuple(marked_numbers(F.col("value")), "database", "table", "type", "ts", "data").alias(
            "database", "table", "type", "_ts", "_data"),
    )
    data = F.when(is_json_object(F.col("value")), json_map_text_of("_data"))
    # A one-element inline is a generator too: the payload map is built once
    # per row even though several later expressions use it.
    out = env.select(
        "feed", "change_offset", "recv_ts", *(["value"] if keep_value else []),
        *[as_written(F.col(c)).alias(c) for c in ("database", "table", "type")], as_written(F.col("_ts")).try_cast("bigint").alias("ts"),
        F.inline(F.array(F.struct(data.alias("data")))),
    )
    valid = (
        F.col("table").isNotNull()
        & (F.length("table") > 0)
        & F.col("data").isNotNull()
        & (F.size("data") > 0)
    )
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def naming(raw: DataFrame, *tables: str) -> DataFrame:
    """Messages whose text names one of ``tables``: all their changes and few others, found without parsing.

    A name may be written with escapes, so messages with escaped letters stay as well.
    """
    return raw.filter(reduce(Column.__or__, [F.col("value").contains(text) for text in (*tables, r"\u00")]))


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter("valid")


def facts(changes: DataFrame, table: str) -> DataFrame:
    """Insert changes of ``table``, each ``data.id`` once (lowest offset wins)."""
    rows = changes.filter(
        (F.col("table") == table) & (F.col("type") == "insert") & F.col("valid")
    ).withColumn("_id", F.col("data")["id"])
    first = rows.filter(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.min_by(F.struct("change_offset", "ts", "recv_ts", "data"), F.col("change_offset")).alias("_f")
    )
    return first.select(
        F.col("_f.change_offset").alias("change_offset"),
        F.col("_f.ts").alias("ts"),
        F.col("_f.recv_ts").alias("recv_ts"),
        F.col("_f.data").alias("data"),
    )


def change_order() -> Column:
    return F.struct(F.col("ts"), F.col("change_offset"))


def current_rows(changes: DataFrame, table: str | None = None, before_ts: int | None = None,
                 key: str = "id") -> DataFrame:
    """Latest row per ``(table, data[key])`` in change order; deletes remove the row.

    Inserts, bootstrap inserts and updates set the row to their ``data``.
    ``before_ts`` (epoch seconds, exclusive) restricts to earlier changes.
    Output: ``source_table``, ``id`` (text), ``data``.
    """
    rows = changes if table is None else changes.filter(F.col("table") == table)
    rows = rows.filter(F.col("type").isin(*ROW_TYPES, "delete") & F.col("valid"))
    if before_ts is not None:
        rows = rows.filter(F.col("ts") < F.lit(before_ts))
    rows = rows.withColumn("_id", F.col("data")[key]).filter(F.col("_id").isNotNull())
    latest = rows.groupBy(F.col("table").alias("source_table"), F.col("_id").alias("id")).agg(
        F.max_by(F.struct("type", "data"), change_order()).alias("_l")
    )
    return latest.filter(F.col("_l.type") != "delete").select(
        "source_table", "id", F.col("_l.data").alias("data")
    )


def field(name: str, cast: str | None = None, source: str = "data") -> Column:
    """A value of the change payload, optionally cast with ``try_cast``."""
    col = F.col(source)[name]
    if cast is None:
        return col.alias(name)
    return F.expr(f"try_cast({source}['{name}'] as {cast})").alias(name)


def captured_changes(changes: DataFrame, at: int, tables: list[str] | None = None) -> DataFrame:
    """The tables' rows at epoch second ``at``, then every later change with the row before and after it.

    Snapshot rows have ``op`` 'r' and no ``change_offset``. Later changes are
    taken per row in change order: 'c' creates it, 'u' alters it, 'd' deletes
    it, and one that leaves it as it was gives nothing. A change without a time
    counts as earlier than ``at``.
    """
    if tables is not None:
        changes = changes.filter(F.col("table").isin(*tables))
    later = F.coalesce(F.col("ts") >= F.lit(at), F.lit(False))
    snapshot = current_rows(changes.filter(~later)).select(
        "source_table", "id", F.lit(None).cast("long").alias("ts"), F.lit(None).cast("long").alias("change_offset"),
        F.col("data").alias("after"))
    rows = changes.filter(later & F.col("valid") & F.col("type").isin(*ROW_TYPES, "delete")).select(
        F.col("table").alias("source_table"), F.col("data")["id"].alias("id"), "ts", "change_offset",
        F.when(F.col("type") != "delete", F.col("data")).alias("after")).filter(F.col("id").isNotNull())
    history = Window.partitionBy("source_table", "id").orderBy(F.col("ts").asc_nulls_first(), "change_offset")
    images = snapshot.unionByName(rows).withColumn("before", F.lag("after").over(history))
    entries = [F.array_sort(F.map_entries(c)) for c in ("before", "after")]
    op = (F.when(F.col("change_offset").isNull(), "r").when(F.col("before").isNull(), "c")
          .when(F.col("after").isNull(), "d").otherwise("u"))
    return images.filter(~entries[0].eqNullSafe(entries[1])).select(
        "source_table", "id", op.alias("op"), "change_offset", "before", "after")
