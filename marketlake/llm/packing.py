"""Pack tokenized documents into fixed-length training sequences by bin completion.

Only the lengths decide how full sequences get, and there are at most
``capacity`` different lengths. So Spark tokenizes, cuts and counts; the search
runs over the table of counts, whose size does not grow with the corpus; and
Spark deals the pieces to the places the search has found.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import staged

CAPACITY = 2048
END_ID = 0
_END = np.array([END_ID], dtype="<u4").tobytes()
SEARCH_STEPS = 3_000  # fillings tried after the first complete packing before the best so far is taken
CHOICES = 4  # fillings kept for one largest piece
_CACHED_WORDS = 1_000_000
# Byte-level vocabularies write bytes without a printable Latin-1 character as characters from U+0100 on.
_BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class _Encoder(dict):
    """Token ids (as bytes) of white-space-separated chunks of text.

    The vocabulary drops white space and never joins across it, so a chunk has
    the same ids wherever it stands and each distinct chunk is tokenized once
    while it stays in this dictionary. Chunks of Latin letters, digits and
    signs are put together from their words, which repeat more often still.
    """

    _LATIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    _PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
    _SEPARATORS = re.compile("[\x1c-\x1f]")  # str.split() parts at these, the vocabulary does not
    _SPACE = re.compile("[^\\S\x1c-\x1f]+")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._words: dict[str, bytes] = {}

    def _coded(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        known = self._words.get(word)
        if known is None:
            signs = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
            known = array("I", [t.id for t in self._model.tokenize(signs)]).tobytes()
            if len(self._words) >= _CACHED_WORDS:
                self._words.clear()
            self._words[word] = known
        return known

    def __missing__(self, chunk: str) -> bytes:
        if self._LATIN.fullmatch(chunk) and "<|" not in chunk:  # the names of special tokens stand for themselves
            coded = b"".join(map(self._word, self._PARTS.findall(chunk.lower())))
        else:
            coded = self._coded(chunk)
        self[chunk] = coded
        return coded

    def ids(self, text: str) -> np.ndarray:
        if len(self) > _CACHED_WORDS:
            self.clear()
        chunks = self._SPACE.split(text) if self._SEPARATORS.search(text) else text.split()
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)) + _END, dtype="<u4")


def _pieces(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _Encoder(path)
        block = TaskContext.get().partitionId()
        counts = np.zeros(capacity + 1, dtype=np.int64)  # pieces of each length so far in this task
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.ids(text)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((key, piece, start, len(part), zlib.crc32(part.tobytes()), block, counts[len(part)])
                                + ((part.astype(np.int32),) if with_ids else ()))
                    counts[len(part)] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"] + ["ids"] * with_ids
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": batch["doc_id"].dtype})
    return run


def _fillings(room: int, counts: np.ndarray, most: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from the pieces left, least waste and fewest pieces first.

    A filling is dominated if a piece that is left could still be added or
    could replace a smaller one in it; so the last piece is always the largest
    that fits. The best-fit filling comes out first and bounds the waste of the rest.
    """
    lengths = np.flatnonzero(counts[:room + 1])
    if not len(lengths):
        return [()]
    found: dict[tuple[int, ...], int] = {}

    def largest(chosen: tuple[int, ...], left: int, at: int) -> int:
        """Place of the largest piece that fits and is left, from place ``at`` down; -1 if none."""
        at = min(at, int(np.searchsorted(lengths, left, side="right")) - 1)
        while at >= 0 and counts[lengths[at]] <= chosen.count(int(lengths[at])):
            at -= 1
        return at

    def complete(chosen: tuple[int, ...], left: int, depth: int) -> None:
        at = largest(chosen, left, len(lengths))
        if depth:  # leave room that another piece may fill exactly
            for place in range(at, max(-1, at - 7), -1):
                if found and min(found.values()) == 0 and len(found) >= most:
                    return
                n = int(lengths[place])
                if counts[n] > chosen.count(n):
                    complete((*chosen, n), left - n, depth - 1)
        while at >= 0:
            n = int(lengths[at])
            times = min(int(counts[n]) - chosen.count(n), left // n)
            chosen, left = chosen + (n,) * times, left - n * times
            at = largest(chosen, left, at - 1)
        found.setdefault(tuple(sorted(chosen, reverse=True)), left)

    complete((), room, 2)
    return sorted(found, key=lambda f: (found[f], len(f), [-x for x in f]))[:most]


def _times(lengths: tuple[int, ...], counts: np.ndarray) -> int:
    """How often the pieces left make up a bin of these lengths."""
    return min(int(counts[n]) // lengths.count(n) for n in set(lengths))


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """A packing that always adds the largest piece that fits."""
    counts, bins = counts.copy(), []
    while len(left := np.flatnonzero(counts)):
        chosen, room = [], capacity
        while len(left := left[left <= room]):
            n = int(left[-1])
            times = min(int(counts[n]), room // n)
            chosen, room, left = chosen + [n] * times, room - n * times, left[:-1]
        times = _times(tuple(chosen), counts)
        for n in chosen:
            counts[n] -= times
        bins.append((tuple(chosen), times))
    return bins


def fill_bins(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[n]`` pieces of each length ``n`` into few bins; returns (lengths in a bin, bins) pairs.

    The best-fit packing is the first to beat. The search goes depth first:
    the largest piece left is completed by its best filling, as often as the
    counts allow. The first packing is always completed. From then on, waste that
    rules out beating the best packing so far prunes a branch; then the latest
    other filling is tried. It ends when the packing needs no more bins than the
    total length demands, or ``steps`` fillings after the first packing.
    """
    counts = counts.astype(np.int64).copy()
    total = int((counts * np.arange(len(counts))).sum())
    best = _best_fit(counts, capacity)
    best_bins = sum(times for _, times in best)
    trail: list[tuple[tuple[int, ...], int, list[tuple[int, ...]]]] = []
    bins = waste = 0

    def apply(largest: int, choices: list[tuple[int, ...]]) -> None:
        nonlocal bins, waste
        lengths = (largest, *choices[0])
        times = _times(lengths, counts)
        for n in lengths:
            counts[n] -= times
        bins, waste = bins + times, waste + times * (capacity - sum(lengths))
        trail.append((lengths, times, choices[1:]))

    def retract() -> bool:
        """Take back steps up to one with another filling left, and take that."""
        nonlocal bins, waste
        while trail:
            lengths, times, others = trail.pop()
            for n in lengths:
                counts[n] += times
            bins, waste = bins - times, waste - times * (capacity - sum(lengths))
            if others and waste <= (best_bins - 1) * capacity - total:
                apply(lengths[0], others)
                return True
        return False

    completed, tried = False, 0
    while tried < steps:
        tried += completed
        left = np.flatnonzero(counts)
        if best_bins == -(-total // capacity):
            break
        if completed and waste > (best_bins - 1) * capacity - total:
            if not retract():
                break
        elif not len(left):
            completed = True
            if bins < best_bins:
                best, best_bins = [(lengths, times) for lengths, times, _ in trail], bins
        else:
            largest = int(left[-1])
            counts[largest] -= 1
            choices = _fillings(capacity - largest, counts, CHOICES)
            counts[largest] += 1
            apply(largest, choices)
    return best


def _places(bins: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the n-th piece of a length goes."""
    rows, used, sequence = [], {}, 0
    for lengths, times in bins:
        offset = 0
        for n in lengths:
            rows.append((n, used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, text: str = "text", key: str = "doc_id",
    capacity: int = CAPACITY, with_ids: bool = False,
) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` tokens.

    A document is the ids of its text and one end id (0). Only a document that
    is longer than ``capacity`` is cut, into pieces of that length and a
    shorter last one. Returns per piece ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and with
    ``with_ids`` the token ids. Null and empty texts are one end id. Repeated
    rows are packed once for each row. ``tokenizer`` is the path of a word-end
    vocabulary file that every executor can read; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, block int, nth long"
              + ", ids array<int>" * with_ids)
    pieces = staged(texts.mapInPandas(_pieces(path, capacity, with_ids), schema), "pack-pieces")
    by_block = pieces.groupBy("block", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in by_block.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    places = _places(fill_bins(counts, capacity))
    first_key = places[:, 0] << 44 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(first_key, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + rank.to_numpy() - places[at, 1], "offset": places[at, 3]})

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_block.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return (
        pieces.join(starts, ["block", "length"])
        .withColumn("place", place("length", F.col("first") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset",
                *["ids"] * with_ids)
    )
