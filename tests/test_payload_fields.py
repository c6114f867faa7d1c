"""Field inventory of the topics compared with a plain walk through every message."""

import pyarrow as pa
import pytest

from marketlake.operators.payloads import count_fields, payload_fields

NAMES = {"dict": "object", "list": "array", "str": "string", "bool": "boolean", "int": "number", "float": "number", "NoneType": "null"}


def _walk(doc, prefix=""):
    for key, value in doc.items():
        yield prefix + key, NAMES[type(value).__name__]
        if isinstance(value, dict):
            yield from _walk(value, f"{prefix}{key}.")


def test_odd_messages(spark):
    # Made-up messages: a dotted key that meets a nested one, half a surrogate pair, a table that is no string, broken text.
    values = ['{"a.b":1,"a":{"b":2}}', '{"\\ud800":null}', '{"table":5}', '{"table":"t","x":[{"y":1}]}', "{}", "{", None]
    rows = spark.createDataFrame([("f", n, v, True) for n, v in enumerate(values)], "feed string, offset long, value string, has_table boolean")
    got = {(r.source_table, r.field, r.json_type): (r.messages, r.all_messages) for r in payload_fields(rows).collect()}
    assert got == {(None, "a.b", "number"): (1, 4), (None, "a", "object"): (1, 4), (None, "?", "null"): (1, 4),
                   (None, "table", "number"): (1, 4), ("t", "table", "string"): (1, 1), ("t", "x", "array"): (1, 1)}


def test_fields_are_listed_once_for_messages_of_one_layout():
    # Made-up messages.
    texts = ['{"a":{"b":1},"table":"t"}', '{"a":{"b":2},"table":"t"}', '{"a":{"b":3},"table":"u"}']
    batch = pa.RecordBatch.from_pydict({"feed": ["f"] * 3, "offset": [7, 5, 6], "has_table": [True] * 3, "value": texts})
    rows = [tuple(r.values()) for counted in count_fields([batch]) for r in counted.to_pylist()]
    kinds = [(None, None), ("a", "object"), ("a.b", "number"), ("table", "string")]
    assert sorted(rows, key=repr) == sorted([*[("f", "t", *k, 2, 5, 7) for k in kinds], *[("f", "u", *k, 1, 6, 6) for k in kinds]], key=repr)


def test_like_layouts_null_and_repeated_offsets_and_deep_objects(spark):
    # Made-up messages: the same names and types in other places, offsets that lack or repeat, objects 900 deep.
    values = [(1, '{"a":{},"b":{"x":1}}'), (1, '{"a":{"x":1},"b":{}}'), (None, '{"b":1.5}'), (1 << 60, '{"b":1}'), (None, '{"c":[]}')]
    rows = [("f", n, v, False) for n, v in values] + [("deep", 1, '{"k":' * 900 + "1" + "}" * 900, False)]
    got = {(r.feed, r.field, r.json_type): (r.messages, r.all_messages, r.first_offset, r.last_offset) for r in payload_fields(
        spark.createDataFrame(rows, "feed string, offset long, value string, has_table boolean")).collect()}
    deep = {k: got.pop(k) for k in [*got] if k[0] == "deep"}
    assert len(deep) == 900 and deep["deep", ".".join("k" * 900), "number"] == (1, 1, 1, 1)
    assert got == {("f", "a", "object"): (2, 5, 1, 1), ("f", "b", "object"): (2, 5, 1, 1), ("f", "a.x", "number"): (1, 5, 1, 1),
                   ("f", "b.x", "number"): (1, 5, 1, 1), ("f", "b", "number"): (2, 5, 1 << 60, 1 << 60), ("f", "c", "array"): (1, 5, None, None)}
