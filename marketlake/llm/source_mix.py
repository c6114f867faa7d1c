"""Mix text sources to target weights.

Every document gets a hash-random key. Sorted by that key within its source,
a distributed running total of word counts finds where the source's budget is
used up. That cut is one row per source, so applying it to the documents
needs no shuffle of their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import running_totals, staged, whole_row

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Share the total size over the sources by weight, at most ``most_repeats`` times a source's size.

    ``sizes`` has ``source`` and ``source_size``. Weights repeat over the sources
    in code point order, null last. What capped sources cannot take is shared
    again by weight: every other source gets ``level`` times its weight, and
    sorting by cap per weight shows where the capped ones end.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onwards = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) / F.sum("weight").over(onwards)
    return (
        sizes.withColumn("weight", F.element_at(cycle, ((place - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
    weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, seed: int = 7,
) -> DataFrame:
    """Say how often the mix takes each document so that every source meets its target in words.

    Returns one row per input row: ``row`` (all input columns as a struct),
    ``size`` (words), ``source_size``, ``target``, ``copies`` (how often the
    whole document is taken), ``cut_words`` (words of one further copy that the
    budget cuts) and ``taken`` (``copies * size + cut_words``). A target above
    the source's size repeats whole epochs first. Null and blank texts have
    size 0 and are taken as often as their neighbours; null is a source of its
    own. Repeated rows share a key and are treated alike. Reruns agree, because
    the random key is a hash of ``key`` and ``seed``.
    """
    sized = documents.select(whole_row(documents).alias("row")).select(
        "row",
        F.col(f"row.{key}").alias("id"),
        F.col(f"row.{source}").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"row.{text}"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(f"row.{key}")).alias("draw"))
    narrow = staged(sized.drop("row"), "mix-sizes")
    targets = staged(source_targets(
        narrow.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "mix-targets")
    plan = targets.select(
        F.col("source").alias("plan_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long").alias("epochs"))
    plan = plan.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    # The document in which a source's remaining budget ends; there is one per source at most.
    ends = (
        running_totals(narrow, ["source"], ["draw", "id"], "size")
        .join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
        .groupBy("plan_source").agg(F.min(F.struct("draw", "id", (F.col("rest") - F.col("before")).alias("words"))).alias("end"))
        .withColumnRenamed("plan_source", "end_source")
    )
    cuts = staged(plan.join(ends, F.col("plan_source").eqNullSafe(F.col("end_source")), "left").drop("end_source"), "mix-cuts")
    at, end = F.struct("draw", "id"), F.struct("end.draw", "end.id")
    return (
        sized.join(cuts, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("copies", F.col("epochs") + F.when(F.col("end").isNotNull() & (at < end), 1).otherwise(0))
        .withColumn("cut_words", F.when(F.col("end").isNotNull() & (at == end), F.col("end.words")).otherwise(0).cast("long"))
        .select("row", "size", "source_size", "target", "copies", "cut_words",
                (F.col("copies") * F.col("size") + F.col("cut_words")).alias("taken"))
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, with the input's columns.

    Texts stay whole: the one document per source that the budget would cut is
    taken if at least half of it fits.
    """
    times = F.col("copies") + (F.col("cut_words") * 2 >= F.greatest("size", F.lit(1))).cast("int")
    return (
        mix_sources(documents, **options).withColumn("times", times.cast("int")).where("times > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
    )
