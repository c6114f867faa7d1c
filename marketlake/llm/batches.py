"""Batches of documents, and what they ask of tables that no single task could hold.

Documents are dealt by hash into batches of about BATCH_BYTES. A batch reduces
its words or n-grams to distinct keys, cuts them into as many ranges as there
are batches, and sends each range to the task that answers for it. The answers
come back in the order of the keys, so they need not repeat them. However
frequent a word is, it travels once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged
from marketlake.llm.words import MIX, scrambled

BATCH_BYTES = 6 << 20
_STEP = 1 << 17  # words whose letters are added up at once
LETTER, BLANK, BREAK = 0, 1, 2


def byte_kinds(blanks: bytes, breaks: bytes = b"") -> np.ndarray:
    """The kind of each byte: LETTER, or BLANK or BREAK for those given."""
    kinds = np.full(256, LETTER, dtype=np.uint8)
    kinds[list(blanks)], kinds[list(breaks)] = BLANK, BREAK
    return kinds


def byte_words(data: bytes, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of UTF-8 text as they are written: a 64-bit number, the start and the end of each."""
    letters = np.frombuffer(data, dtype=np.uint8)
    filled = kinds[letters] == LETTER
    edges = np.flatnonzero(np.diff(np.r_[False, filled, False]))
    starts, ends = edges[::2], edges[1::2]
    numbers = np.empty(len(starts), dtype=np.uint64)
    weights = scrambled(np.arange(1, int((ends - starts).max(initial=0)) + 2, dtype=np.uint64) * MIX) | np.uint64(1)
    for a in range(0, len(starts), _STEP):
        first, last = starts[a:a + _STEP], ends[a:a + _STEP]
        low, high = first[0], last[-1]
        place = np.arange(low, high) - np.repeat(first, np.diff(first, append=high))
        values = np.where(filled[low:high], letters[low:high].astype(np.uint64) + np.uint64(1), 0)
        numbers[a:a + _STEP] = np.add.reduceat(values * weights[np.minimum(place, len(weights) - 1)], first - low)
    return scrambled(numbers), starts, ends


def joined(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts with a line break after each, and where each one ends."""
    return b"\n".join([*texts, b""]), np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes of equal weight side by side, which compress well when most are small."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def packed_sorted(keys: np.ndarray) -> bytes:
    """Rising numbers, packed by their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def ranges(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Cut rising 64-bit keys into ``parts`` ranges of equal width: (range, first, end) of those not empty."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.r_[0, np.flatnonzero(part[1:] != part[:-1]) + 1, len(keys)]
    for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if end > first:
            yield int(part[first]), first, end


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of each one's counts, and the place of every input key among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.uint64), place


def in_batches(rows: DataFrame, within: str | None, spread: Sequence[Column | str], multiple: int = 1, text: str = "text") -> DataFrame:
    """Add ``batch`` and ``batches`` (a multiple of ``multiple``) to rows, sized by their ``text``.

    Each value of ``within``, which has no nulls, gets batches of its own, as many as its bytes need.
    """
    need = F.ceil(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64) / (BATCH_BYTES * multiple)) * multiple
    if within is None:
        sized = rows.withColumn("batches", F.lit(int(rows.agg(need).first()[0] or multiple)).cast("long"))
    else:
        sizes = staged(rows.groupBy(F.col(within).alias("sized")).agg(need.cast("long").alias("batches")), "batch-sizes")
        sized = rows.join(sizes, F.col(within) == F.col("sized")).drop("sized")
    return sized.withColumn("batch", F.pmod(F.xxhash64(*spread), F.col("batches")))
