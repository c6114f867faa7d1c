"""Language-model scores by deleted interpolation.

A token's probability mixes three estimates: how often it follows the token
before it, how often it occurs at all, and an equal share for every token. The
mixture weights depend on how frequent the token before is. They are learned
by expectation-maximisation from held-out counts: a tenth of the training
documents is deleted from the counts, and the weights that make it likeliest
are kept. The scores then use the counts of all training documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from marketlake.llm.batches import (
    byte_kinds, byte_words, in_batches, joined, packed, packed_sorted, ranges, totals, unpacked, unpacked_sorted)
from marketlake.llm.staging import staged
from marketlake.llm.words import MIX, scrambled

DELETED = 10  # one batch in so many is deleted to learn the weights
CLASSES = 48  # of context frequency: one per power of two
STEPS, ENOUGH = 40, 1e-4  # expectation-maximisation ends when no weight changes by more
START = (0.4, 0.5, 0.1)  # weights before learning: pair, single token, equal share
_KINDS = byte_kinds(b" \t\n\v\f\r")
_END = np.uint64(0x5851F42D4C957F2D)  # the token after a text's last word
_SCORES = (StructType().add("n_tokens", LongType()).add("n_known", LongType()).add("train_tokens", LongType())
           .add("base_score", DoubleType()).add("score", DoubleType()))
_ASKED = "batch long, size int, range long, keys binary, counts binary"
_ANSWERED = "batch long, size int, range long, counts binary, remaining binary, tokens long, vocabulary long"


def _tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, each text closed by _END, and the number of tokens per text."""
    data, ends = joined(texts)
    numbers, starts, _ = byte_words(data.lower(), _KINDS)
    text = np.searchsorted(ends, starts, side="right")
    tokens = np.full(len(numbers) + len(texts), _END, dtype=np.uint64)
    tokens[np.arange(len(numbers)) + text] = numbers
    return tokens, np.bincount(text, minlength=len(texts)) + 1


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it; a text's first token follows _END."""
    return scrambled(scrambled(np.r_[_END, tokens[:-1]] + MIX) + tokens)


def _ask(group: pa.Table) -> pa.Table:
    """The batch's distinct tokens and pairs, with their counts in training documents."""
    tokens, lengths = _tokens(group["text"].to_pylist())
    learns = np.repeat(group["learns"].to_numpy(), lengths)
    batch, parts, out = group["batch"][0].as_py(), group["batches"][0].as_py(), []
    for size, keys in ((1, tokens), (2, _pairs(tokens))):
        distinct, counts, _ = totals(keys, learns)
        out += [(batch, size, part, packed_sorted(distinct[a:b]), packed(counts[a:b])) for part, a, b in ranges(distinct, parts)]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["batch", "size", "range", "keys", "counts"])


def _answer(group: pa.Table) -> pa.Table:
    """For each batch the training counts of its keys; deleted batches also get them without all deleted batches."""
    keys = [unpacked_sorted(k) for k in group["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])
    counts = np.concatenate([unpacked(c) for c in group["counts"].to_pylist()])
    deleted = group["batch"].to_numpy() % DELETED == 0
    distinct, total, place = totals(np.concatenate(keys), counts)
    remaining = total - np.bincount(place, weights=np.where(np.repeat(deleted, np.diff(ends, prepend=0)), counts, 0), minlength=len(distinct)).astype(np.uint64)
    places = np.split(place, ends[:-1])
    n = group.num_rows
    first = [1] + [0] * (n - 1)  # totals of the range are given once
    return pa.table({
        "batch": group["batch"], "size": group["size"], "range": group["range"],
        "counts": pa.array([packed(total[p]) for p in places], pa.binary()),
        "remaining": pa.array([packed(remaining[p]) if d else None for p, d in zip(places, deleted)], pa.binary()),
        "tokens": pa.array([int(total.sum()) * f for f in first], pa.int64()),
        "vocabulary": pa.array([int(np.count_nonzero(total)) * f for f in first], pa.int64())})


def _counts(tokens: np.ndarray, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the counts of its pair, of the token before it and of itself."""
    answers = answers.sort_by([("size", "ascending"), ("range", "ascending")])
    sizes, found = answers["size"].to_numpy(), answers[column].to_pylist()
    single, double = (np.concatenate([unpacked(c) for c, s in zip(found, sizes) if s == size]).astype(np.int64) for size in (1, 2))
    distinct, place = np.unique(tokens, return_inverse=True)
    own = single[place]
    end = np.searchsorted(distinct, _END)
    return double[np.unique(_pairs(tokens), return_inverse=True)[1]], np.r_[single[end], own[:-1]], own


def _held_out(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """How often each combination of counts occurs among the deleted tokens."""
    tokens, lengths = _tokens(texts["text"].to_pylist())
    learns = np.repeat(texts["learns"].to_numpy(), lengths)
    found = pa.table([pa.array(c[learns]) for c in _counts(tokens, answers, "remaining")], names=["pair", "before", "own"])
    return found.group_by(["pair", "before", "own"]).aggregate([([], "count_all")]).rename_columns(["pair", "before", "own", "n"])


def _class_of(before: np.ndarray) -> np.ndarray:
    """Class of a context's frequency: 0 if unseen, then one per power of two."""
    return np.minimum(np.frexp(before.astype(float))[1], CLASSES - 1)


def learn_weights(held_out: DataFrame, tokens: int, vocabulary: int) -> np.ndarray:
    """Mixture weights per context class from ``held_out`` counts (``pair``, ``before``, ``own``, ``n``).

    The counts stay in Spark. Each step brings back three sums per class.
    """
    level = F.when(F.col("before") == 0, 0).otherwise(F.least(F.length(F.bin("before")), F.lit(CLASSES - 1)))
    estimates = staged(held_out.select(
        level.alias("level"), "n", F.when(F.col("before") > 0, F.col("pair") / F.col("before")).otherwise(0.0).alias("e0"),
        (F.col("own") / max(tokens, 1)).alias("e1"), F.lit(1 / (vocabulary + 1)).alias("e2")), "held-out-estimates")
    weights = np.tile(START, (CLASSES, 1))
    weights[0] = 0, START[1] + START[0], START[2]  # nothing is known to follow an unseen token
    for _ in range(STEPS):
        parts = [F.get(F.array(*map(F.lit, weights[:, i].tolist())), F.col("level")) * F.col(f"e{i}") for i in range(3)]
        whole = parts[0] + parts[1] + parts[2]
        sums = estimates.groupBy("level").agg(*[F.sum(F.col("n") * p / whole) for p in parts]).collect()
        new = weights.copy()
        for level_no, *share in sums:
            new[level_no] = np.array(share) / sum(share)
        new = np.maximum(new, 1e-9)
        new /= new.sum(axis=1, keepdims=True)
        change, weights = np.abs(new - weights).max(), new
        if change < ENOUGH:
            break
    return weights


def score_texts(documents: DataFrame, learns: str, carry: Sequence[str], text: str = "text") -> DataFrame:
    """Log probability of every text under a model learned from the rows where ``learns`` is true.

    Words are runs of anything but space, tab and line breaks, with A to Z in
    lower case; every text ends with a token of its own. Returns one row per
    input row: ``row`` (the columns in ``carry`` as a struct), ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (add-one estimate of single tokens) and ``score``, both as
    log10 of the text's probability. Null text counts as empty: only the end
    is scored. Null in ``learns`` counts as false. Repeated rows count as
    often as they occur. Without training rows every token is equally likely.
    """
    rows = in_batches(documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.coalesce(F.col(learns), F.lit(False)).alias("learns"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")), None, ["row", "text"], DELETED)
    asked = rows.select("text", "learns", "batch", "batches").groupBy("batch").applyInArrow(_ask, _ASKED)
    answers = staged(asked.groupBy("size", "range").applyInArrow(_answer, _ANSWERED), "token-counts")
    tokens, vocabulary = (x or 0 for x in answers.where("size = 1").agg(F.sum("tokens"), F.sum("vocabulary")).first())
    deleted = F.col("batch") % DELETED == 0
    held_out = (
        rows.where(deleted).select("text", "learns", "batch").groupBy("batch")
        .cogroup(answers.where(deleted).select("batch", "size", "range", "remaining").groupBy("batch"))
        .applyInArrow(_held_out, "pair long, before long, own long, n long")
        .groupBy("pair", "before", "own").agg(F.sum("n").alias("n")))
    weights = learn_weights(held_out, tokens, vocabulary)

    def score(group: pa.Table, found: pa.Table) -> pa.Table:
        numbers, lengths = _tokens(group["text"].to_pylist())
        pair, before, own = _counts(numbers, found, "counts")
        mix = weights[_class_of(before)]
        likely = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * own / max(tokens, 1) + mix[:, 2] / (vocabulary + 1)
        begins = np.cumsum(lengths) - lengths
        return pa.table({
            "row": group["row"], "n_tokens": lengths.astype(np.int64), "n_known": np.add.reduceat((own > 0).astype(np.int64), begins),
            "train_tokens": np.full(len(lengths), tokens, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10((own + 1) / (tokens + vocabulary + 1)), begins),
            "score": np.add.reduceat(np.log10(likely), begins)})

    schema = StructType([rows.schema["row"], *_SCORES])
    return (rows.select("row", "text", "batch").groupBy("batch")
            .cogroup(answers.select("batch", "size", "range", "counts").groupBy("batch")).applyInArrow(score, schema))
