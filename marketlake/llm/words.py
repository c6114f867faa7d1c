"""Words of a text as numbers, for sketches and hashed counts."""

from __future__ import annotations

import functools

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
_LONGEST = 1 << 12  # letters after which a word's letter weights repeat
SPACE, LETTER, SIGN = 0, 1, 2


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each character up to U+FFFF (rarer ones count as letters), and a weight per place in a word."""
    kinds = [SPACE if c.isspace() else LETTER if c.isalnum() or c == "_" else SIGN for c in map(chr, range(1 << 16))]
    return np.array(kinds + [LETTER], dtype=np.uint8), scrambled(np.arange(1, _LONGEST + 1, dtype=np.uint64) * MIX) | np.uint64(1)


def word_numbers(text: str, signs: bool = False) -> np.ndarray:
    """A 64-bit number for each word of the text in lower case, and with ``signs`` for each run of signs.

    The same word has the same number in every process. All words are worked
    out at once: a word's number is the weighted sum of its letters.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(points):
        return np.empty(0, dtype=np.uint64)
    kinds, weights = _tables()
    kind = kinds[np.minimum(points, 1 << 16)]
    starts = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
    place = np.arange(len(points)) - np.repeat(starts, np.diff(starts, append=len(points)))
    sums = np.add.reduceat(points * weights[place % _LONGEST], starts)
    return scrambled(sums[kind[starts] != SPACE if signs else kind[starts] == LETTER])


def exact_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """White-space-separated words as they are written: number, start and end in the text, and line from 0."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds, weights = _tables()
    filled = kinds[np.minimum(points, 1 << 16)] != SPACE
    edges = np.flatnonzero(np.diff(np.r_[False, filled, False]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts, ends, starts
    place = np.arange(starts[0], len(points)) - np.repeat(starts, np.diff(starts, append=len(points)))
    letters = np.where(filled, points, 0)[starts[0]:]
    sums = np.add.reduceat(letters * weights[place % _LONGEST], starts - starts[0])
    return scrambled(sums), starts, ends, np.cumsum(points == 10)[starts]
