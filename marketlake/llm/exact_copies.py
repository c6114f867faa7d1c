"""Exact duplicates by distributed most-significant-byte-first partitioning.

Documents are split by their length and leading bytes, the groups that remain
by their next bytes, and so on. A document leaves as soon as its group holds
nothing else; a group whose texts have ended holds equal texts. No digest
decides equality. Each pass looks at a longer block of bytes than the last,
so even very long texts need few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged, whole_row

FIRST_BLOCK = 64  # bytes compared in the first pass
GROWTH = 16  # each pass compares this many times more bytes than the one before
LARGEST_BLOCK = 1 << 20


def mark_exact_copies(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group identical texts and mark the row of each group that stays.

    Returns one row per input row: ``row`` (all input columns as a struct),
    ``keep_id`` (``key`` of the row that stays: the largest, nulls last),
    ``group_size`` and ``kept``. Null text counts as empty. Of repeated rows
    with the same text and key exactly one is kept. An empty table gives an
    empty result.
    """
    body = F.coalesce(F.col(f"row.{text}"), F.lit("")).cast("binary")
    rows = (
        documents.select(whole_row(documents).alias("row"))
        .withColumn("key", F.col(f"row.{key}"))
        .withColumn("n_bytes", F.octet_length(body).cast("long"))
        .withColumn("block", F.substring(body, 1, FIRST_BLOCK))
    )
    # First pass: most documents are alone in length and leading bytes and leave here.
    shared = rows.groupBy("n_bytes", "block").count().where("count > 1")
    marked = (
        rows.join(shared, ["n_bytes", "block"], "left")
        .select("row", "key", "n_bytes", F.monotonically_increasing_id().alias("row_no"),
                F.lit(-1).cast("long").alias("parent"), F.col("key").alias("keep_id"),
                F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
                F.col("count").isNotNull().alias("open"))
    )
    table = staged(marked, "exact-copies", ["open"])
    result = [table.where("not open")]
    seen, width = 0, FIRST_BLOCK * GROWTH
    while not (state := table.where("open")).isEmpty():
        state = state.select("row", "key", "n_bytes", "row_no", "parent",
                             F.substring(body, seen + 1, width).alias("block"))
        groups = state.groupBy("parent", "n_bytes", "block").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("key", "row_no")).alias("top"))
        split = state.join(groups, ["parent", "n_bytes", "block"]).select(
            "row", "key", "n_bytes", "row_no", F.col("top.row_no").alias("parent"),
            F.col("top.key").alias("keep_id"), "group_size",
            (F.col("row_no") == F.col("top.row_no")).alias("kept"),
            ((F.col("group_size") > 1) & (F.col("n_bytes") > seen + width)).alias("open"))
        table = staged(split, "exact-copies", ["open"])
        result.append(table.where("not open"))
        seen, width = seen + width, min(width * GROWTH, LARGEST_BLOCK)
    out = result[0]
    for part in result[1:]:
        out = out.unionByName(part)
    return out.select("row", "keep_id", "group_size", "kept")


def drop_exact_copies(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The input's rows and columns with one row left of each group of equal texts."""
    return mark_exact_copies(documents, text, key).where("kept").select("row.*")


EXACT_COPIES_SQL = """
SELECT doc_id, keep_id, group_size, rank = 1 AS kept, text_sha256 FROM (
  SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
         row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC) AS rank,
         sha256(coalesce(text, '')) AS text_sha256
  FROM documents WINDOW same AS (PARTITION BY coalesce(text, '')))
"""
