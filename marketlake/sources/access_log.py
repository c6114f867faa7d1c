"""Binary access-log messages: decode to a typed table and encode back.

A message carries string fields 1 ``ip``, 2 ``time`` (epoch ms as text),
3 ``type``, 4 ``api`` and 5 ``num`` (a count as text) in protocol-buffer wire
format. Decoding runs in Arrow batches through a pandas UDF; the wire reader
below is a small per-message helper and everything else is Spark expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType

from marketlake.functions.timefmt import MOST_MS

FIELDS = {1: "ip", 2: "time", 3: "type", 4: "api", 5: "num"}
DECODED_TYPE = StructType(
    [StructField("ok", BooleanType())] + [StructField(n, StringType()) for n in FIELDS.values()]
)


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def decode_message(buf: bytes) -> dict | None:
    """Known string fields of one message; None when the bytes do not decode."""
    out: dict = {}
    pos = 0
    try:
        while pos < len(buf):
            tag, pos = _varint(buf, pos)
            number, wire = tag >> 3, tag & 7
            if number == 0:
                return None
            if wire == 0:
                _, pos = _varint(buf, pos)
            elif wire == 1:
                pos += 8
            elif wire == 5:
                pos += 4
            elif wire == 2:
                size, pos = _varint(buf, pos)
                if pos + size > len(buf):
                    return None
                chunk = buf[pos:pos + size]
                pos += size
                if number in FIELDS:
                    out[FIELDS[number]] = chunk.decode("utf-8")
                continue
            else:
                return None
            if pos > len(buf):
                return None
    except (ValueError, UnicodeDecodeError):
        return None
    return out


def _varint_bytes(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_message(values: dict) -> bytes:
    """Wire bytes of the non-null string fields, in field-number order."""
    out = bytearray()
    for number, name in FIELDS.items():
        v = values.get(name)
        if v is None:
            continue
        data = str(v).encode("utf-8")
        out += _varint_bytes((number << 3) | 2) + _varint_bytes(len(data)) + data
    return bytes(out)


@pandas_udf(DECODED_TYPE)
def _decode(payloads: pd.Series) -> pd.DataFrame:
    rows = []
    for p in payloads:
        d = decode_message(bytes(p)) if p is not None else None
        rows.append({"ok": d is not None, **{n: (d or {}).get(n) for n in FIELDS.values()}})
    return pd.DataFrame(rows, columns=["ok", *FIELDS.values()])


@pandas_udf(BinaryType())
def _encode(ip: pd.Series, time: pd.Series, type_: pd.Series, api: pd.Series, num: pd.Series) -> pd.Series:
    return pd.Series([
        encode_message({"ip": a, "time": b, "type": c, "api": d, "num": e})
        for a, b, c, d, e in zip(ip, time, type_, api, num)
    ])


def decoded(frames: DataFrame) -> DataFrame:
    """Frames with their decoded struct ``_msg`` (``_msg.ok`` false when undecodable)."""
    return frames.withColumn("_msg", _decode(F.col("payload")))


def typed_access_log(frames: DataFrame) -> DataFrame:
    """Decodable frames as typed rows: ``num`` as int, ``event_time`` from epoch ms."""
    d = decoded(frames).filter("_msg.ok")
    ms = F.col("_msg.time").try_cast("bigint")
    num_text = F.regexp_replace(F.col("_msg.num"), r"^\s+|\s+$", "")
    return d.select(
        "frame_offset",
        F.col("_msg.ip").alias("ip"),
        F.col("_msg.time").alias("time"),
        F.col("_msg.type").alias("type"),
        F.col("_msg.api").alias("api"),
        num_text.try_cast("int").alias("num"),
        F.when(ms.between(-MOST_MS, MOST_MS), F.timestamp_millis(ms)).alias("event_time"),
    )


def quarantined_frames(frames: DataFrame) -> DataFrame:
    """Frames whose payload does not decode, unchanged."""
    return decoded(frames).filter(~F.col("_msg.ok")).drop("_msg")


def encoded_payload() -> Column:
    """Each typed row (``ip``, ``time``, ``type``, ``api``, ``num``) re-encoded as a message."""
    return _encode(F.col("ip"), F.col("time"), F.col("type"), F.col("api"), F.col("num").cast("string"))
