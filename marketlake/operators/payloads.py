"""Inventory of the fields that JSON messages carry, to notice added, missing or retyped ones."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.jsontext import is_json_object

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _valid_text(text: str) -> str:
    """Text that UTF-8 can hold: half of a surrogate pair, which JSON can escape, becomes a question mark."""
    return text.encode("utf-8", "replace").decode("utf-8")


def message_fields(text: str) -> dict:
    """The ``table`` of a JSON object, if that is a string, and each distinct field path with its type."""
    message = json.loads(text)
    fields, ahead = set(), [("", message)]
    while ahead:
        prefix, parent = ahead.pop()
        for key, value in parent.items():
            path = prefix + key
            fields.add((_valid_text(path), _TYPES[type(value)]))
            if isinstance(value, dict):
                ahead.append((f"{path}.", value))
    table = message.get("table")
    return {"source_table": _valid_text(table) if isinstance(table, str) else None,
            "fields": [{"field": f, "json_type": t} for f, t in fields]}


def _layout(message: dict) -> tuple:
    """Names and types of the fields of a message and of all objects in it: equal only where ``message_fields`` are."""
    layout, ahead = [], [message]
    while ahead:
        parent = ahead.pop()
        layout += tuple(parent), tuple(map(type, parent.values()))
        ahead += [value for value in parent.values() if isinstance(value, dict)]
    return tuple(layout)


_KEYS, _FIGURES = ["feed", "source_table", "field", "json_type"], ["messages", "first_offset", "last_offset"]
_COUNTED = pa.schema([*[(name, pa.string()) for name in _KEYS], *[(name, pa.int64()) for name in _FIGURES]])


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of messages, how many hold each field with each type, and the first and last offset of those.

    Most messages of a topic share a few layouts, so the fields are listed
    once per layout and not for every message. A row without a field counts
    the messages themselves.
    """
    for batch in batches:
        alike = defaultdict(list)
        for feed, offset, has_table, text in zip(*[column.to_pylist() for column in batch.columns]):
            message = json.loads(text)
            table = message.get("table") if has_table else None
            alike[feed, table if isinstance(table, str) else None, _layout(message)].append((offset, text))
        rows = []
        for (feed, table, _), messages in alike.items():
            read = message_fields(messages[0][1])
            offsets = [offset for offset, _ in messages if offset is not None]
            counted = {"feed": feed, "source_table": read["source_table"] if table is not None else None, "messages": len(messages),
                       "first_offset": min(offsets, default=None), "last_offset": max(offsets, default=None)}
            rows += [counted | field for field in [{"field": None, "json_type": None}, *read["fields"]]]
        yield pa.RecordBatch.from_pylist(rows, schema=_COUNTED)


def payload_fields(messages: DataFrame) -> DataFrame:
    """How many messages hold each field with each type, and the first and last offset of those.

    ``messages`` has the columns ``feed``, ``offset``, ``value`` and
    ``has_table`` (whether the object's ``table`` names its source). Text that
    is not one JSON object is left out. Objects are entered, arrays are not.
    ``all_messages`` counts the messages of the same feed and source table.
    """
    read = messages.filter(is_json_object(F.col("value"))).select("feed", "offset", "has_table", "value")
    columns = ", ".join([*[f"{name} string" for name in _KEYS], *[f"{name} long" for name in _FIGURES]])
    counts = read.mapInArrow(count_fields, columns).groupBy(*_KEYS).agg(
        F.sum("messages").alias("messages"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("feed", "source_table"))
    return counts.withColumn("all_messages", total).filter("field is not null").select(
        *_KEYS, "messages", "all_messages", "first_offset", "last_offset")
