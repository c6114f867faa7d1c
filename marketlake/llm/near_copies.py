"""Near duplicates by Order MinHash, verified by alignment.

A text is a sequence of five-word shingles, each labelled with its occurrence
number. For every hash function the sketch keeps the few smallest shingles in
the order in which they stand in the text, so two texts agree in a sketch entry
only if they share those shingles in that order. Texts that agree in an entry
form a group. Each member is aligned with one pivot of its group, never with
all members. Groups in which some member fails are split by a further entry
and get new pivots, so unlike texts that share a common passage part while
similar ones meet again. This goes on until no group has unlike members or all
entries are used, when groups no longer split. Texts that earlier comparisons
already put into one class are not compared again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from marketlake.llm.staging import staged, whole_row
from marketlake.llm.words import MIX, scrambled, word_numbers

SHINGLE = 5
SIMILARITY = 0.8
ENTRIES = 12  # sketch entries; texts of similarity 0.8 agree in about half of them
MINIMA = 3  # shingles in an entry


def shingles(words: np.ndarray) -> np.ndarray:
    """A number for each run of SHINGLE words; a shorter text is one shingle."""
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE, len(words))):
        total = scrambled(total + words[i:i + n] + MIX)
    return total


def labelled(runs: np.ndarray) -> np.ndarray:
    """Shingles told apart by their occurrence: the second one alike gets another number."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    if first.all():
        return runs
    at = np.arange(len(runs))
    nth = np.empty(len(runs), dtype=np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(nth > 0, scrambled(runs + nth * MIX), runs)


def order_sketch(runs: np.ndarray) -> list[int]:
    """Order MinHash of labelled shingles: one number per entry."""
    seeds = scrambled(np.arange(1, ENTRIES + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    n = min(MINIMA, len(runs))
    drawn = np.empty((ENTRIES, n), dtype=np.uint64)
    for entry, seed in enumerate(seeds):
        ranks = runs * seed  # shingles are scrambled already, so an odd factor orders them anew
        least = np.sort(np.argpartition(ranks, n - 1)[:n])  # in text order
        drawn[entry] = runs[least]
    names = seeds
    for i in range(n):
        names = scrambled(names + drawn[:, i])
    return names.astype(np.int64).tolist()


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    return int(differs[0]) if len(differs) else n


def aligned_runs(a: np.ndarray, b: np.ndarray, band: int) -> list[tuple[int, int, int]] | None:
    """Longest alignment of two word sequences within ``band`` edits, as (start in a, start in b, length) runs.

    Works outwards over the diagonals, one more edit at a time; each diagonal
    looks up its next mismatch in a list made once. None if ``band`` is not enough.
    """
    head = _common_start(a, b)
    tail = _common_start(a[head:][::-1], b[head:][::-1])
    x, y = a[head:len(a) - tail], b[head:len(b) - tail]
    ends = [(0, 0, head), (len(a) - tail, len(b) - tail, tail)]
    if not len(x) or not len(y):
        return ends if abs(len(x) - len(y)) <= band else None
    mismatches: dict[int, list[int]] = {}

    def slide(i: int, k: int) -> int:
        """How far the texts stay equal from x[i] on the diagonal k = i - j."""
        if k not in mismatches:
            start, n = max(0, k), min(len(x), len(y) + k)
            mismatches[k] = (np.flatnonzero(x[start:n] != y[start - k:n - k]) + start).tolist() + [n]
        ahead = mismatches[k]
        return ahead[bisect_left(ahead, i)] if i < ahead[-1] else i

    reach, history = {1: 0}, []
    for edits in range(band + 1):
        history.append(reach)
        reached = {}
        for k in range(-edits, edits + 1, 2):
            down = k == -edits or (k != edits and reach.get(k - 1, -1) < reach.get(k + 1, -1))
            i = reach.get(k + 1, -1) if down else reach.get(k - 1, -1) + 1
            if i < 0 or i > len(x) or i - k > len(y) or i - k < 0:
                continue
            reached[k] = i = slide(i, k)
            if i >= len(x) and i - k >= len(y):
                runs = []
                for before in reversed(history):
                    if edits == 0:
                        runs.append((head, head, i))
                        break
                    down = k == -edits or (k != edits and before.get(k - 1, -1) < before.get(k + 1, -1))
                    start = before.get(k + 1, -1) if down else before.get(k - 1, -1) + 1
                    runs.append((head + start, head + start - k, i - start))
                    k, edits = (k + 1, edits - 1) if down else (k - 1, edits - 1)
                    i = before[k]
                return [ends[0], *reversed(runs), ends[1]]
        reach = reached
    return None


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shingles of either text that an alignment leaves whole in both; 0 if below SIMILARITY.

    Counting common shingles first spares most unlike pairs the alignment, as it
    cannot keep more than those.
    """
    sa, sb = np.sort(labelled(shingles(a))), np.sort(labelled(shingles(b)))
    least = SIMILARITY / (1 + SIMILARITY) * (len(sa) + len(sb))  # common shingles that are needed
    common = len(np.intersect1d(sa, sb, assume_unique=True))
    if common < least or not common:
        return 0.0
    if min(len(a), len(b)) < SHINGLE:
        return 1.0
    # Each lost shingle may come from an edited word of its own at the text's ends.
    runs = aligned_runs(a, b, int(len(sa) + len(sb) - 2 * least) + 2 * SHINGLE)
    if runs is None:
        return 0.0
    joined: list[list[int]] = []
    for i, j, n in runs:
        if joined and joined[-1][0] + joined[-1][2] == i and joined[-1][1] + joined[-1][2] == j:
            joined[-1][2] += n
        elif n:
            joined.append([i, j, n])
    kept = sum(max(0, n - SHINGLE + 1) for _, _, n in joined)
    share = kept / (len(sa) + len(sb) - kept)
    return share if share >= SIMILARITY else 0.0


@F.pandas_udf(ArrayType(LongType()))
def _sketches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        runs = (labelled(shingles(word_numbers(t))) for t in texts)
        yield pd.Series([order_sketch(r) if len(r) else [] for r in runs], dtype=object)


@F.pandas_udf(DoubleType())
def _similarities(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for left, right in batches:
        yield pd.Series([similarity(word_numbers(a), word_numbers(b)) for a, b in zip(left, right)], dtype=float)


def connected(links: DataFrame) -> DataFrame:
    """Components of ``links`` (a, b): one row (node, component) per linked node, component the least node in it.

    Two steps alternate until the links no longer change: every node hands its
    larger neighbours to its least one, then its smaller neighbours and itself.
    What is left are stars around the least nodes. Links never leave Spark.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = staged(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _near_links(texts: DataFrame) -> DataFrame:
    """Verified links (a, b) that connect ``texts`` (``id``, ``sketch``, ``text``) into classes.

    ``home`` names a text that is known to be in the same class. Texts with one
    home need no comparison, so a family that one entry brings together costs
    one comparison per text, not one per text and entry.
    """
    # A group is named by the sketch entries that its members share.
    groups = texts.select("id", "sketch", F.posexplode("sketch").alias("entry", "name"))
    # Texts that share entries with many others are the least edited of their family and like most of it: they are the best pivots.
    sizes = groups.groupBy("entry", "name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    company = staged(
        groups.select("id", "entry", "name").join(sizes, ["entry", "name"]).groupBy("id").agg(F.sum("n").alias("company")), "near-company")
    groups = staged(groups.join(company, "id").withColumn("home", F.col("id")), "near-groups")
    grouped_texts = staged(texts.select("id", "text").join(company, "id", "leftsemi"), "near-texts")  # most texts are in no group
    checked: DataFrame | None = None

    def compare(groups: DataFrame, level: int) -> DataFrame:
        """Align members with the pivot of their group where their homes differ; returns those members."""
        nonlocal checked
        # Each entry draws pivots of its own, so that a text in a large family meets many different ones.
        draw = F.struct(-F.col("company"), F.xxhash64("id", "entry", F.lit(level)), "id", "home")
        pivots = (groups.groupBy("entry", "name").agg(F.min(draw).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                  .select("entry", "name", "n", F.col("first.id").alias("pivot"), F.col("first.home").alias("pivot_home")))
        members = staged(
            groups.join(pivots, ["entry", "name"]).where("home != pivot_home")
            .select("entry", "name", "n", "id", "pivot", "pivot_home", F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")),
            "near-members")
        pairs = members.select("a", "b").distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "leftanti")
        compared = staged(
            pairs.join(grouped_texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(grouped_texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", _similarities("text_a", "text_b").alias("similarity")), "near-pairs")
        checked = compared if checked is None else checked.unionByName(compared)
        return members

    def rehomed(groups: DataFrame, members: DataFrame) -> DataFrame:
        """Members that are like their pivot move to its home."""
        moved = members.join(checked.where("similarity > 0"), ["a", "b"]).groupBy("id").agg(F.min("pivot_home").alias("moved"))
        return groups.join(moved, "id", "left").withColumn("home", F.coalesce("moved", "home")).drop("moved")

    # The first entry alone settles most members of large families.
    groups = staged(rehomed(groups, compare(groups.where("entry = 0"), 1)), "near-groups")
    for level in range(1, ENTRIES + 1):
        members = compare(groups, level)
        # With two members every pair is done; with more, a failed one may still be like another.
        mixed = members.where("n > 2").join(checked.where("similarity = 0"), ["a", "b"]).select("entry", "name", "pivot").distinct()
        if level == ENTRIES or mixed.isEmpty():
            break
        # A pivot is done with its whole group and leaves it.
        further = F.get("sketch", (F.col("entry") + level) % ENTRIES)
        left = groups.join(mixed, ["entry", "name"]).where("id != pivot").drop("pivot").withColumn("name", F.xxhash64("name", further))
        groups = staged(rehomed(left, members), "near-groups")
    return checked.where("similarity > 0").select("a", "b")


def _classes(documents: DataFrame, text: str, key: str) -> tuple[DataFrame, DataFrame]:
    """The staged rows with an ``id`` each, and (id, root, links): the row that stands for each row's class."""
    body = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    rows = staged(
        documents.select(whole_row(documents).alias("row")).select(
            "row", F.col(f"row.{key}").alias("key"), F.monotonically_increasing_id().alias("id"),
            F.sha2(body.cast("binary"), 256).alias("digest"), _sketches(body).alias("sketch")), "near-rows")
    firsts = rows.groupBy("digest").agg(F.min(F.struct("key", "id"))["id"].alias("first"))
    copies = staged(rows.select("id", "digest").join(firsts, "digest").select("id", "first"), "near-firsts")
    distinct = rows.join(copies.where("id = first").select("id"), "id", "leftsemi").select("id", "sketch", body.alias("text"))
    links = staged(_near_links(distinct), "near-verified")
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = ends.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    found = connected(links)
    roots = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct()).join(degree, "node")
    return rows, copies.join(roots, F.col("first") == F.col("node"), "left").select(
        "id", F.coalesce("component", "first").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))


def mark_near_copies(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Put every document into a class of near duplicates.

    Two texts are linked if an alignment leaves at least SIMILARITY of their
    five-word shingles whole; a class is what links connect. Returns one row
    per input row: ``key``, ``class_id`` (the key of the row that stays),
    ``links`` (verified links of its text to other texts; every text but the
    pivots is compared with pivots only, and not with those already known to
    be in its class) and ``kept`` (true for one row of
    each class). Equal texts share a class; texts without words are alike only
    if equal. Null text counts as empty. Repeated rows are copies of each other.
    """
    rows, classes = _classes(documents, text, key)
    keys = rows.select("id", "key")
    roots = classes.select("root").distinct().join(keys.select(F.col("id").alias("root"), F.col("key").alias("class_id")), "root")
    return keys.join(classes, "id").join(roots, "root").select("key", "class_id", "links", (F.col("id") == F.col("root")).alias("kept"))


def drop_near_copies(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The input's rows and columns with one row left of each class of near duplicates."""
    rows, classes = _classes(documents, text, key)
    return rows.select("id", "row").join(classes.where("id != root").select("id"), "id", "leftanti").select("row.*")
