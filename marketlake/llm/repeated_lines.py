"""Remove passages that repeat, by overlapping windows of lines and of words.

Every three consecutive lines of a document make a window. Long lines are also
searched by runs of RUN words. Of any WITHIN runs in a row the one with the
least hash is a window, so a repeated passage of RUN + WITHIN - 1 = 50 words
has the same window wherever it stands; the text from one such window to the
next is a window too. A window found more than once in the corpus stays where
it comes first; its later occurrences cover words, and covered words go.

Batches of documents send the hashes of their windows, once each, and learn
which of them an earlier document of another batch has.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from marketlake.llm.batches import byte_kinds, byte_words, in_batches, joined, packed, packed_sorted, ranges, unpacked, unpacked_sorted
from marketlake.llm.staging import staged, whole_row
from marketlake.llm.words import MIX, scrambled

LINES = 3
RUN = 20
WITHIN = 31
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so that they have inverses
_KINDS = byte_kinds(b" \t\n\v\f\r\x1c\x1d\x1e\x1f")
_ASKED = "batch long, range long, names binary, checks binary, owners binary"
_ANSWERED = "batch long, range long, n long, earlier binary"
_SPANS = ArrayType(StructType().add("first", IntegerType()).add("last", IntegerType()))


@functools.cache
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, base, dtype=np.uint64)])


def _hashes(words: np.ndarray, first: np.ndarray, end: np.ndarray, factor: int) -> np.ndarray:
    """A number for each run of words from ``first`` up to ``end``, the same wherever the run stands."""
    bits = len(words).bit_length()
    sums = np.r_[np.uint64(0), np.cumsum(words * _powers(factor, bits)[:len(words)])]
    return scrambled((sums[end] - sums[first]) * _powers(pow(factor, -1, 1 << 64), bits)[first] + (end - first).astype(np.uint64) * MIX)


def _least_runs(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Where the runs begin that have the least hash of any WITHIN runs in a row of a document."""
    if len(words) < RUN + WITHIN - 1:
        return np.empty(0, dtype=np.int64)
    at = np.arange(len(words) - RUN + 1)
    place = np.uint64((1 << len(words).bit_length()) - 1)
    least = _hashes(words, at, at + RUN, _FACTORS[0]) & ~place | at.astype(np.uint64)  # the place rides in the low bits
    width = 1
    while width < WITHIN:
        step = min(width, WITHIN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = document[:len(least)] == document[RUN + WITHIN - 2:]
    chosen = np.zeros(len(words), dtype=bool)
    chosen[(least[inside] & place).astype(np.int64)] = True
    return np.flatnonzero(chosen)


class _Windows:
    """All windows of a batch of texts: ``name`` and ``check`` (two hashes), ``first`` and ``end`` (words), ``document``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data, self.text_ends = joined(texts)
        words, self.starts, self.ends = byte_words(self.data, _KINDS)
        self.text_of = np.searchsorted(self.text_ends, self.starts, side="right")
        self.breaks = np.flatnonzero(np.frombuffer(self.data, dtype=np.uint8) == 10)
        self.line_of = np.searchsorted(self.breaks, self.starts)
        begins = np.flatnonzero(np.diff(self.line_of, prepend=-1))
        line_ends = np.r_[begins[1:], len(words)]
        marked = words.copy()
        marked[begins] = scrambled(marked[begins] + MIX)  # lines are equal only if they begin at the same words
        whole = np.flatnonzero(self.text_of[begins[:-LINES + 1]] == self.text_of[begins[LINES - 1:]])
        chosen = _least_runs(words, self.text_of)
        follows = np.flatnonzero(self.text_of[chosen[:-1]] == self.text_of[chosen[1:]])
        found = [(marked, begins[whole], line_ends[whole + LINES - 1]), (words, chosen, chosen + RUN), (words, chosen[follows], chosen[follows + 1] + RUN)]
        self.name, self.check = (np.concatenate([_hashes(w, a, b, factor) for w, a, b in found]) for factor in _FACTORS)
        self.first, self.end = (np.concatenate([f[i] for f in found]) for i in (1, 2))
        self.document = self.text_of[self.first]


def _documents(group: pa.Table, text: str, key: str) -> tuple[list[tuple[int, bytes]], list[int]]:
    """The batch's documents (order number, text) in their order, equal rows once, and each row's place among them."""
    rows = group["row"].combine_chunks()
    texts = rows.field(text).cast(pa.binary()).fill_null(b"").to_pylist()
    keys = [(1 << 64) - 1 if k is None else k + (1 << 63) for k in rows.field(key).to_pylist()]
    distinct = sorted(set(zip(keys, texts)))
    place = {document: i for i, document in enumerate(distinct)}
    return distinct, [place[d] for d in zip(keys, texts)]


def _ask(group: pa.Table, text: str, key: str) -> pa.Table:
    """The batch's distinct windows, each with the first document that has it."""
    documents, _ = _documents(group, text, key)
    windows = _Windows([t for _, t in documents])
    names, first = np.unique(windows.name, return_index=True)
    owners = np.array([k for k, _ in documents], dtype=np.uint64)[windows.document[first]]
    batch, parts = group["batch"][0].as_py(), group["batches"][0].as_py()
    rows = [{"batch": batch, "range": part, "names": packed_sorted(names[a:b]), "checks": packed(windows.check[first[a:b]]), "owners": packed(owners[a:b])}
            for part, a, b in ranges(names, parts)]
    return pa.Table.from_pylist(rows, pa.schema([("batch", pa.int64()), ("range", pa.int64()), ("names", pa.binary()), ("checks", pa.binary()), ("owners", pa.binary())]))


def _answer(group: pa.Table) -> pa.Table:
    """For each batch, which of its windows an earlier document outside the batch has."""
    names = [unpacked_sorted(n) for n in group["names"].to_pylist()]
    lengths = [len(n) for n in names]
    checks, owners = (np.concatenate([unpacked(c) for c in group[column].to_pylist()]) for column in ("checks", "owners"))
    batch, name = np.repeat(group["batch"].to_numpy(), lengths), np.concatenate(names)
    order = np.lexsort((batch, owners, name))
    new = np.diff(name[order], prepend=~name[order[:1]]) != 0
    holder = order[np.flatnonzero(new)][np.cumsum(new) - 1]  # the first document's entry, for each entry in order
    earlier = np.empty(len(order), dtype=bool)
    earlier[order] = (holder != order) & (checks[holder] == checks[order])
    return pa.table({"batch": group["batch"], "range": group["range"], "n": pa.array(lengths, pa.int64()),
                     "earlier": pa.array([np.packbits(e).tobytes() for e in np.split(earlier, np.cumsum(lengths)[:-1])], pa.binary())})


def _covered(windows: _Windows, earlier: np.ndarray) -> np.ndarray:
    """Which words lie in a window that stands somewhere before; ``earlier`` is the answer for the distinct windows."""
    _, first, place = np.unique(windows.name, return_index=True, return_inverse=True)
    own = first[place]  # where this batch has the window first
    again = (own != np.arange(len(own))) & (windows.check == windows.check[own])
    # Words that a window shares with its own first occurrence stay.
    here = again & ~earlier[place] & (windows.document == windows.document[own])
    begin = np.where(here, np.maximum(windows.first, windows.end[own]), windows.first)
    gone = (earlier[place] | again) & (begin < windows.end)
    n = len(windows.starts) + 1
    return np.cumsum(np.bincount(begin[gone], minlength=n) - np.bincount(windows.end[gone], minlength=n))[:-1] > 0


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray, lines: np.ndarray, gone: np.ndarray) -> tuple[bytes, list[dict[str, int]]]:
    """The text without the covered words, and the spans of lines that lost any."""
    cut = np.unique(lines[gone])
    kept: list[bytes | None] = list(text.split(b"\n"))
    for line in cut.tolist():
        a, b = np.searchsorted(lines, [line, line + 1])
        left = np.flatnonzero(~gone[a:b]) + a
        runs = np.split(left, np.flatnonzero(np.diff(left) > 1) + 1) if len(left) else []
        kept[line] = b" ".join(text[starts[r[0]]:ends[r[-1]]] for r in runs) if runs else None
    spans = np.split(cut, np.flatnonzero(np.diff(cut) > 1) + 1)
    return b"\n".join(x for x in kept if x is not None), [{"first": int(s[0]), "last": int(s[-1])} for s in spans]


def _clean(group: pa.Table, answers: pa.Table, text: str, key: str) -> pa.Table:
    """The batch's rows with their texts cut."""
    documents, places = _documents(group, text, key)
    windows = _Windows([t for _, t in documents])
    found = [np.unpackbits(np.frombuffer(e, dtype=np.uint8), count=n).astype(bool)
             for e, n in zip(*(answers.sort_by("range")[c].to_pylist() for c in ("earlier", "n")))]
    gone = _covered(windows, np.concatenate([np.empty(0, dtype=bool), *found]))
    result: list[tuple[bytes, list]] = [(t, []) for _, t in documents]
    for i in np.unique(windows.text_of[gone]).tolist():
        begin = int(windows.text_ends[i]) - len(documents[i][1]) - 1
        a, b = np.searchsorted(windows.text_of, [i, i + 1])
        line = np.searchsorted(windows.breaks, begin)
        result[i] = _without(documents[i][1], windows.starts[a:b] - begin, windows.ends[a:b] - begin, windows.line_of[a:b] - line, gone[a:b])
    absent = group["row"].combine_chunks().field(text).is_null().to_pylist()
    return pa.table({"row": group["row"], "clean_text": pa.array([None if no else result[p][0].decode() for p, no in zip(places, absent)], pa.string()),
                     "removed": pa.array([result[p][1] for p in places], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))})


def remove_repeated_lines(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cut what an earlier document, or an earlier place in the same one, already has in a window.

    Documents come in the order of ``key``, a whole number, null last; then of
    their text. Returns one row per input row: ``row`` (all input columns as a
    struct), ``clean_text`` and ``removed`` (spans of the numbers, from 0, of
    lines that went or lost words; both ends included). Blank lines do not
    count towards windows, and neither does white space between words. Null
    stays null. Repeated rows are one document and are cut alike. An empty
    table gives an empty result.
    """
    rows = in_batches(documents.select(whole_row(documents).alias("row")), None, [F.col(f"row.{key}")], text=f"row.{text}")
    asked = rows.select(F.struct(F.col(f"row.{key}").alias("key"), F.col(f"row.{text}").alias("text")).alias("row"), "batch", "batches")
    answers = staged(asked.groupBy("batch").applyInArrow(lambda group: _ask(group, "text", "key"), _ASKED)
                     .groupBy("range").applyInArrow(_answer, _ANSWERED), "window-answers")
    schema = StructType([rows.schema["row"]]).add("clean_text", StringType()).add("removed", _SPANS)
    return (rows.select("row", "batch").groupBy("batch").cogroup(answers.groupBy("batch"))
            .applyInArrow(lambda group, found: _clean(group, found, text, key), schema))
