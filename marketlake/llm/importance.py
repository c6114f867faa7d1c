"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are counted: one of
target texts, one of everything. A document's weight is the ratio of its
probabilities under both. Adding Gumbel noise to the log weights and taking the
largest draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import running_totals, staged
from marketlake.llm.words import MIX, scrambled, word_numbers

BUCKETS = 10_000
MOST_TARGETS = 20_000  # target documents that the target model is counted from
KEEP_SHARE = 0.8
SMOOTHING = 1.0


def _buckets(text: str) -> np.ndarray:
    words = word_numbers(text, signs=True)
    pairs = scrambled(words[:-1] * MIX + words[1:])
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each task's counts, one row per bucket."""
    everything, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, is_target in zip(batch["text"], batch["target"]):
            counts = np.bincount(_buckets(text), minlength=BUCKETS)
            everything += counts
            if is_target:
                target += counts
    used = np.flatnonzero(everything)
    yield pd.DataFrame({"bucket": used, "everything": everything[used], "target": target[used]})


def log_ratios(documents: DataFrame, targets: DataFrame, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """Log probability under the target model less that under the model of all ``documents``, per bucket."""
    picked = targets.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct().orderBy(F.xxhash64("key"), "key").limit(MOST_TARGETS)
    texts = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = texts.join(F.broadcast(picked.withColumn("target", F.lit(True))), "key", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = (marked.mapInPandas(_count, "bucket int, everything long, target long")
              .groupBy("bucket").agg(F.sum("everything").alias("everything"), F.sum("target").alias("target")).toPandas())
    table = np.full((2, BUCKETS), SMOOTHING)
    table[0, counts["bucket"]] += counts["everything"]
    table[1, counts["bucket"]] += counts["target"]
    if not counts["target"].sum():
        return np.zeros(BUCKETS)
    return np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())


def resample(
    documents: DataFrame, targets: DataFrame, text: str = "text", key: str = "doc_id",
    share: float = KEEP_SHARE, carry: Sequence[str] | None = None, seed: int = 11,
) -> DataFrame:
    """Draw ``share`` of the documents, those that resemble the ``targets`` before others.

    ``targets`` lists the keys of target documents; at most MOST_TARGETS of
    them, picked by hash, make the target model. Returns ``row`` (the columns
    ``carry`` as a struct, all by default) and ``log_weight`` of each document
    drawn. Without targets every document weighs the same. Null and empty texts
    weigh 0. Repeated rows get the same noise and are drawn together or, at the
    last place, as far as the share allows. Reruns draw the same documents.
    """
    ratios = log_ratios(documents, targets, text, key)

    @F.pandas_udf("double")
    def log_weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(ratios[_buckets(t)].sum()) for t in texts], dtype=float)

    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(1 << 53)
    rows = documents.select(
        F.struct(*[documents[f"`{c}`"] for c in carry or documents.columns]).alias("row"),
        F.monotonically_increasing_id().alias("id"),
        log_weight(F.coalesce(F.col(text), F.lit(""))).alias("log_weight"), (-F.log(-F.log(even))).alias("noise"))
    weighed = staged(rows, "resample-weights")
    ranked = running_totals(weighed.select("id", (-F.col("log_weight") - F.col("noise")).alias("place"), F.lit(1).alias("one")), [], ["place", "id"], "one")
    drawn = ranked.where(F.col("before") < int(np.ceil(weighed.count() * share)))
    return weighed.join(drawn.select("id"), "id", "leftsemi").select("row", "log_weight")
