"""Phrases whose words stand together more often than apart, counted in quotient filters.

Words get numbers, and a phrase of two or three words is packed into one
number. An invertible permutation spreads these evenly. Its high bits, the
quotient, name a slot that is never stored: a filter holds how many phrases
fall into each slot, and for each phrase the remaining bits in full and a
counter. So filters are compact, lose nothing, lie in one order everywhere and
merge like sorted lists. Every batch of documents makes a filter; each range
of slots is merged by one task; the permutation is undone to get the words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import (
    BREAK, byte_kinds, byte_words, in_batches, joined, packed, packed_sorted, ranges, totals, unpacked, unpacked_sorted)
from marketlake.llm.staging import staged
from marketlake.llm.words import MIX, scrambled

LEAST = 10  # occurrences of a phrase that is reported
MOST = 2000  # phrases reported per language
CONTAINED = 50  # percent of a phrase's occurrences inside a longer one that make it redundant
SALTS = 64
_KINDS = byte_kinds(b" \t", b".,;:!?\n\v\f\r")
_ASKED = "lang string, batch long, batches long, range long, keys binary, counts binary, words binary"
_ENTRY = pa.struct([("id", pa.int64()), ("word", pa.string()), ("f", pa.int64())])
_ANSWERED = "lang string, batch long, range long, ids binary, n long, entries array<struct<id: long, word: string, f: long>>"
_FILTER = "lang string, range long, slots binary, remainders binary, further binary, counts binary"
_PHRASES = "lang string, w1 long, w2 long, w3 long, a long"


def permuted(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread pairs of numbers of ``bits`` (at most 32) and twice ``bits`` evenly over all such pairs, one to one."""
    shift, wide = np.uint64(64 - bits), np.uint64(64 - 2 * bits)
    left = left ^ (scrambled(right + MIX) >> shift)
    right = right ^ (scrambled(left + MIX) >> wide)
    return left ^ (scrambled(right) >> shift), right


def restored(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that ``permuted`` was given."""
    shift, wide = np.uint64(64 - bits), np.uint64(64 - 2 * bits)
    left = left ^ (scrambled(right) >> shift)
    right = right ^ (scrambled(left + MIX) >> wide)
    return left ^ (scrambled(right + MIX) >> shift), right


def _aligned(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The 3 * ``bits`` bits of a pair as 64 high bits and, where they don't suffice, further ones."""
    spare = 64 - 3 * bits
    high = left << np.uint64(64 - bits)
    if spare >= 0:
        return high | right << np.uint64(spare), np.zeros_like(right)
    return high | right >> np.uint64(-spare), right & np.uint64((1 << -spare) - 1)


def _unaligned(high: np.ndarray, further: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    spare = 64 - 3 * bits
    right = high & np.uint64((1 << (64 - bits)) - 1)
    return high >> np.uint64(64 - bits), right >> np.uint64(spare) if spare >= 0 else right << np.uint64(-spare) | further


def merged(high: np.ndarray, further: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases in filter order with the counts of equal ones added up; without ``counts`` each one counts once."""
    if counts is None and not further.any():  # the phrases of a batch: sorted alone, in half the memory
        high = np.sort(high)
        first = np.flatnonzero(np.r_[True, high[1:] != high[:-1]][:len(high)])
        return high[first], np.zeros(len(first), dtype=np.uint64), np.diff(first, append=len(high)).astype(np.uint64)
    counts = np.ones(len(high), dtype=np.uint64) if counts is None else counts
    order = np.lexsort((further, high)) if further.any() else np.argsort(high, kind="stable")
    high, further = high[order], further[order]
    first = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (further[1:] != further[:-1])][:len(high)])
    return high[first], further[first], np.add.reduceat(counts[order], first) if len(first) else counts


def to_filter(high: np.ndarray, further: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Sorted phrases as a filter: phrases per slot, remainders in full, counters."""
    quotient = max(1, len(high).bit_length())
    slots = np.bincount((high >> np.uint64(64 - quotient)).astype(np.int64), minlength=1 << quotient)
    return {"slots": packed(slots), "remainders": packed(high << np.uint64(quotient) >> np.uint64(quotient)),
            "further": packed(further) if further.any() else b"", "counts": packed(counts)}


def from_filter(slots: bytes, remainders: bytes, further: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted phrases of a filter."""
    filled = unpacked(slots)
    quotient = len(filled).bit_length() - 1
    high = np.repeat(np.arange(len(filled), dtype=np.uint64), filled.astype(np.int64)) << np.uint64(64 - quotient) | unpacked(remainders)
    return high, unpacked(further) if further else np.zeros_like(high), unpacked(counts)


def _ask(group: pa.Table) -> pa.Table:
    """The batch's distinct words with their counts."""
    data = joined(group["text"].to_pylist())[0].lower()
    numbers, starts, ends = byte_words(data, _KINDS)
    keys, first, counts = np.unique(numbers, return_index=True, return_counts=True)
    words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    lang, batch, parts = (group[c][0].as_py() for c in ("lang", "batch", "batches"))
    rows = [{"lang": lang, "batch": batch, "batches": parts, "range": part, "keys": packed_sorted(keys[a:b]), "counts": packed(counts[a:b]), "words": b" ".join(words[a:b])}
            for part, a, b in ranges(keys, parts)]
    return pa.Table.from_pylist(rows, pa.schema([("lang", pa.string()), ("batch", pa.int64()), ("batches", pa.int64()), ("range", pa.int64()),
                                                 ("keys", pa.binary()), ("counts", pa.binary()), ("words", pa.binary())]))


def _number_words(parts: int, part: int, frequent: np.ndarray) -> np.ndarray:
    """Numbers from 1 for the frequent words of a range, which no other range uses; 0 for the others."""
    return np.where(frequent, (np.cumsum(frequent) - 1) * parts + part + 1, 0)


def _answer(least: int, group: pa.Table) -> pa.Table:
    """Number the words that occur ``least`` times or more, and tell each batch the numbers of its words."""
    keys = [unpacked_sorted(k) for k in group["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])
    distinct, counts, place = totals(np.concatenate(keys), np.concatenate([unpacked(c) for c in group["counts"].to_pylist()]))
    frequent = counts >= least
    ids = _number_words(group["batches"][0].as_py(), group["range"][0].as_py(), frequent)
    words: dict[int, bytes] = {}
    for at, text in zip(np.split(place, ends[:-1]), group["words"].to_pylist()):
        new = np.flatnonzero(frequent[at])
        if len(new):
            mine = text.split(b" ")
            words.update((int(p), mine[i]) for i, p in zip(new.tolist(), at[new].tolist()))
    entries = [{"id": int(ids[p]), "word": w.decode("utf-8", "replace"), "f": int(counts[p])} for p, w in words.items()]
    n = group.num_rows
    return pa.table({
        "lang": group["lang"], "batch": group["batch"], "range": group["range"],
        "ids": pa.array([packed(ids[p]) for p in np.split(place, ends[:-1])], pa.binary()),
        "n": pa.array([int(counts.sum())] + [0] * (n - 1), pa.int64()),  # the range's own figures are given once
        "entries": pa.array([entries] + [[]] * (n - 1), pa.list_(_ENTRY))})


def _numbered_phrases(bits: int, texts: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the others of every pair and triple of numbered words that stand together in a piece."""
    data = joined(texts["text"].to_pylist())[0].lower()
    numbers, starts, _ = byte_words(data, _KINDS)
    found = answers.sort_by("range")["ids"].to_pylist()
    ids = np.concatenate([unpacked(i) for i in found])[np.unique(numbers, return_inverse=True)[1]] if found else numbers
    piece = np.searchsorted(np.flatnonzero(_KINDS[np.frombuffer(data, dtype=np.uint8)] == BREAK), starts)
    near = (piece[1:] == piece[:-1]) & (ids[1:] > 0) & (ids[:-1] > 0)  # both words of a pair are in one piece and frequent
    del data, numbers, starts, piece
    pairs, triples = np.flatnonzero(near), np.flatnonzero(near[1:] & near[:-1])
    right = np.r_[ids[pairs + 1], ids[triples + 1]]
    right <<= np.uint64(bits)
    right[len(pairs):] |= ids[triples + 2]
    return ids[np.r_[pairs, triples]], right


def _count_phrases(bits: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The batch's phrases of numbered words as filters, one per range."""
    # Passed on without names, so that each step's arrays are freed before the next one's are made.
    high, further, counts = merged(*_aligned(*permuted(*_numbered_phrases(bits, texts, answers), bits), bits))
    lang, parts = texts["lang"][0].as_py(), texts["batches"][0].as_py()
    rows = [{"lang": lang, "range": part, **to_filter(high[a:b], further[a:b], counts[a:b])} for part, a, b in ranges(high, parts)]
    return pa.Table.from_pylist(rows, pa.schema([("lang", pa.string()), ("range", pa.int64()), ("slots", pa.binary()),
                                                 ("remainders", pa.binary()), ("further", pa.binary()), ("counts", pa.binary())]))


def _merge_filters(bits: int, least: int, group: pa.Table) -> pa.Table:
    """Merge the filters of one range and give the words of every phrase found ``least`` times or more."""
    filters = [from_filter(*f) for f in zip(*(group[c].to_pylist() for c in ("slots", "remainders", "further", "counts")))]
    high, further, counts = merged(*(np.concatenate(c) for c in zip(*filters)))
    often = counts >= least
    left, right = restored(*_unaligned(high[often], further[often], bits), bits)
    return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(left), pa.string()), "w1": left.astype(np.int64),
                     "w2": (right >> np.uint64(bits)).astype(np.int64), "w3": (right & np.uint64((1 << bits) - 1)).astype(np.int64),
                     "a": counts[often].astype(np.int64)})


def count_phrases(documents: DataFrame, text: str, lang: str, least: int = LEAST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases found ``least`` times or more, the numbered words, and the number of all words.

    These are tables of ``lang``, ``w1``, ``w2``, ``w3`` (0 in a phrase of two
    words) and ``a``; of ``lang``, ``id``, ``word`` and ``f``; and of ``lang``
    and ``n``. A word that occurs less often is in no such phrase and gets no number.
    """
    rows = in_batches(documents.select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")), "lang", ["text"])
    asked = rows.groupBy("lang", "batch").applyInArrow(_ask, _ASKED)
    answers = staged(asked.groupBy("lang", "range").applyInArrow(lambda group: _answer(least, group), _ANSWERED), "word-numbers")
    words = answers.select("lang", F.explode("entries").alias("entry")).select("lang", "entry.*")
    bits = max(1, int(words.agg(F.max("id")).first()[0] or 0).bit_length())
    if bits > 32:
        raise ValueError("more than 2^32 frequent words in one language")
    filters = (rows.groupBy("lang", "batch").cogroup(answers.select("lang", "batch", "range", "ids").groupBy("lang", "batch"))
               .applyInArrow(lambda texts, answers: _count_phrases(bits, texts, answers), _FILTER))
    phrases = filters.groupBy("lang", "range").applyInArrow(lambda group: _merge_filters(bits, least, group), _PHRASES)
    return staged(phrases, "phrase-counts"), words, answers.groupBy("lang").agg(F.sum("n").alias("n"))


def _scored(cut: int, left: str, right: str) -> Column:
    """The score of a phrase cut into parts that occur ``left`` and ``right`` times, in exact whole numbers."""
    a, parts = "CAST(a AS DECIMAL(38,0))", f"(CAST({left} AS DECIMAL(38,0)) * CAST({right} AS DECIMAL(38,0)))"
    return F.struct(F.expr(f"1000000 * {a} * {a} div {parts}").alias("score"), F.lit(cut).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))


def mine_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, most: int = MOST) -> DataFrame:
    """The phrases of two or three words that hold together best, per language.

    A phrase lies within a piece, which punctuation and line breaks end; A to Z
    count as lower case. It is cut where its parts explain it best: ``score``
    is 1,000,000 * a * a / (l * r), rounded down, for ``a`` occurrences of the
    phrase and ``l`` and ``r`` of its parts. A phrase with CONTAINED percent of
    its occurrences inside one longer frequent phrase is left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of that
    language) and ``score`` for the first ``most`` phrases by score, ``a`` and
    phrase. Null text counts as empty, null ``lang`` as ``und``; repeated rows
    count as often as they occur; an empty table gives an empty result.
    """
    phrases, words, sizes = count_phrases(documents, text, lang, least)
    pairs, triples = phrases.where("w3 = 0").drop("w3"), phrases.where("w3 > 0")

    def with_word(df: DataFrame, at: str, *columns: Column) -> DataFrame:
        return df.join(words.select("lang", F.col("id").alias(at), *columns), ["lang", at])

    around = (triples.select("lang", "a", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("part"))
              .groupBy("lang", "part.w1", "part.w2").agg(F.max("a").alias("around")))
    free = pairs.join(around, ["lang", "w1", "w2"], "left").where(F.expr(f"around IS NULL OR 100 * around < {CONTAINED} * a"))
    two = with_word(with_word(free, "w1", F.col("f").alias("f1")), "w2", F.col("f").alias("f2")).select(
        "lang", "w1", "w2", F.lit(0).cast("long").alias("w3"), "a", _scored(1, "f1", "f2").alias("best"))
    three = (
        with_word(with_word(triples, "w1", F.col("f").alias("f1")), "w3", F.col("f").alias("f3"))
        .join(pairs.withColumnRenamed("a", "f12"), ["lang", "w1", "w2"])
        .join(pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["lang", "w2", "w3"])
        .select("lang", "w1", "w2", "w3", "a", F.least(_scored(1, "f1", "f23"), _scored(2, "f12", "f3")).alias("best")))
    # Ranks within salts come first, so that no task sorts a whole language; ties stay until the words decide.
    order = [F.desc("best.score"), F.desc("a")]
    salted = two.unionByName(three).withColumn("salt", F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(SALTS)))
    leading = salted.withColumn("place", F.rank().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("place") <= most)
    leading = leading.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= most)
    spelled = with_word(with_word(staged(leading.drop("salt", "place"), "leading-phrases"), "w1", F.col("word").alias("t1")), "w2", F.col("word").alias("t2"))
    spelled = spelled.join(words.select("lang", F.col("id").alias("w3"), F.col("word").alias("t3")), ["lang", "w3"], "left")
    spelled = spelled.withColumn("phrase", F.concat_ws(" ", "t1", "t2", "t3"))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= most).join(sizes, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
