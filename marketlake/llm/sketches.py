"""Document fingerprints: threshold-scaled sketches.

A fingerprint holds every shingle hash below a fixed fraction of the hash
range, so its size follows the document's. The fingerprint of two texts
together is the union of theirs, and the share of a short text that a long one
contains can be read from the two fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.llm.words import MIX, scrambled

WIDTH = 12  # characters in a shingle
FRACTION = 1 / 16
_HASH_BITS = 40
_DIGITS = _HASH_BITS // 4


def sketch(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles that lie below FRACTION of the range.

    A text too short for that keeps its least hash, so that only the empty
    text has an empty sketch.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(points):
        return points
    n = max(1, len(points) - WIDTH + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(min(WIDTH, len(points))):
        total = total * MIX + points[i:i + n]
    hashes = scrambled(total) >> np.uint64(64 - _HASH_BITS)
    low = hashes[hashes < np.uint64(int(FRACTION * (1 << _HASH_BITS)))]
    return np.unique(low) if len(low) else hashes.min(keepdims=True)


def printed(numbers: np.ndarray) -> str:
    """A sketch as fixed-width hexadecimal numbers in rising order."""
    return "".join([f"{h:0{_DIGITS}x}" for h in numbers.tolist()])


def alike(left: np.ndarray, right: np.ndarray) -> float:
    """Share of common numbers in either sketch (0 to 1); 1 for two empty ones."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    either = len(left) + len(right) - common
    return common / either if either else 1.0


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A text's sketch, printed; null counts as empty."""
    for texts in batches:
        yield pd.Series([printed(sketch(t or "")) for t in texts], dtype=object)


def hashes(column: Column) -> Column:
    """The numbers of a fingerprint as an array."""
    return F.regexp_extract_all(column, F.lit(f"[0-9a-f]{{{_DIGITS}}}"), F.lit(0))


def merged(left: Column, right: Column) -> Column:
    """The fingerprint of two texts taken together, from theirs."""
    return F.array_join(F.array_sort(F.array_union(hashes(left), hashes(right))), "")


def containment(left: Column, right: Column) -> Column:
    """Share of ``left``'s text that ``right``'s contains, estimated from their fingerprints; 1 for empty text."""
    size = F.length(left) / _DIGITS
    return F.when(size == 0, 1.0).otherwise(F.size(F.array_intersect(hashes(left), hashes(right))) / size)


def likeness(left: Column, right: Column) -> Column:
    """Share of common shingles in either text (0 to 1), estimated from their fingerprints.

    Equal fingerprints give 1, two empty ones too.
    """
    common = F.size(F.array_intersect(hashes(left), hashes(right)))
    either = (F.length(left) + F.length(right)) / _DIGITS - common
    return F.when(left == right, 1.0).otherwise(common / either)
