"""Strict JSON validity and exact text of JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON object, nothing before or after it.

    Spark's JSON functions accept trailing text (an extra closing brace) and
    single-quoted names. The Variant parser is strict about quoting, control
    characters and number forms; wrapping the text in brackets makes trailing
    text an error, and a one-element array with a leading ``{`` is an object.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    second = F.try_variant_get(F.coalesce(wrapped, F.parse_json(F.lit("[0, 0]"))), "$[1]", "variant")
    return F.coalesce(text.rlike(r"^\s*\{") & second.isNull(), F.lit(False))


# From where the last match ended: anything but numbers, strings as a whole, then a number.
_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
_MARK = "\x01"


def marked_numbers(text: Column) -> Column:
    """JSON text whose numbers are strings that begin with a control character.

    Spark's JSON functions read a number and write it anew, so ``100.10`` would
    come out as ``100.1`` and ``1e5`` as ``100000.0``. As strings they keep
    their form; ``as_written`` takes the mark off what was read.
    """
    return F.regexp_replace(text, _NUMBER, r'$1"\\u0001$2"')


def as_written(value: Column) -> Column:
    """A value read from marked JSON text, with its numbers as they were sent, also inside nested values."""
    return (F.when(value.startswith(_MARK), F.substring(value, 2, 1 << 30))
            .when(value.contains(r'"\u0001'), F.regexp_replace(value, r'"\\u0001([^"]*)"', "$1"))
            .otherwise(value))


def json_map_text_of(text: str) -> Column:
    """A marked JSON object held in column ``text`` as ``map<string,string>``; null unless it is an object.

    Strings come unquoted, numbers as written, nested values as JSON text and
    null stays null.
    """
    parsed = F.from_json(F.col(text), "map<string,string>")
    return F.when(F.col(text).rlike(r"^\s*\{"), F.transform_values(parsed, lambda _, value: as_written(value)))
