"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves. Within a group they stand in the order of a key, and every
FANOUT neighbours become their parent's digest until one is left; the groups'
digests are joined in the same way. Parents are found by a slot pivot: windows
over the rows below a parent spread its children into FANOUT columns. All
columns together make the parent; all but the row's own are its siblings.

Whole subtrees of LEVELS levels share a partition, in which one sort serves
all levels, so even 10^12 rows take four shuffles on the way up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import running_totals, staged

FANOUT = 3
LEVELS = 7  # levels per shuffle; FANOUT ** LEVELS rows stay together


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its ``path`` (siblings to the left and right, level by level)."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings_digest(path: Column) -> Column:
    """One digest for all siblings on a path."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``top`` and ``path`` up to LEVELS levels above ``nodes`` (``tree``, ``at``, ``n``, ``node``).

    ``at`` is a node's place in its tree from 0, ``n`` the number of nodes there.
    """
    ancestors = [F.expr(f"at div {FANOUT ** level}") for level in range(1, LEVELS + 1)]
    rows = nodes.withColumns({f"up{i}": a for i, a in enumerate(ancestors, 1)}).withColumn("top", F.col("node"))
    rows = rows.repartition("tree", f"up{LEVELS}")
    for level in range(LEVELS):
        # Naming all higher ancestors first keeps one order of rows good for every level.
        parent = Window.partitionBy("tree", *[f"up{i}" for i in range(LEVELS, level, -1)])
        slot = F.expr(f"at div {FANOUT ** level} % {FANOUT}")
        many = F.col("n") > FANOUT ** level  # else the tree's top is reached
        children = {f"child{s}": F.coalesce(F.max(F.when(slot == s, F.col("top"))).over(parent), F.lit("")) for s in range(FANOUT)}
        rows = rows.withColumns(children)
        left = F.concat(*[F.when(slot > s, F.col(f"child{s}")).otherwise("") for s in range(FANOUT)])
        right = F.concat(*[F.when(slot < s, F.col(f"child{s}")).otherwise("") for s in range(FANOUT)])
        rows = rows.withColumns({
            f"step{level}": F.when(many, F.struct(left.alias("left"), right.alias("right"))),
            "top": F.when(many, digest(*[F.col(c) for c in children])).otherwise(F.col("top"))}).drop(*children)
    path = F.filter(F.array(*[F.col(f"step{i}") for i in range(LEVELS)]), lambda step: step.isNotNull())
    return rows.withColumn("path", path).withColumnRenamed(f"up{LEVELS}", "above").drop(
        *[f"up{i}" for i in range(1, LEVELS)], *[f"step{i}" for i in range(LEVELS)])


def _to_the_top(nodes: DataFrame, most: int) -> DataFrame:
    """As ``_climb``, up to the one node that is left of each tree; ``most`` is the largest ``n``."""
    rows = _climb(nodes)
    if most <= FANOUT ** LEVELS:
        return rows.drop("above")
    width = FANOUT ** LEVELS
    heads = staged(rows.where(F.expr(f"at % {width}") == 0).select(
        "tree", F.col("above").alias("at"), F.ceil(F.col("n") / width).alias("n"), F.col("top").alias("node")), "manifest-heads")
    upper = staged(_to_the_top(heads, -(-most // width)).select(
        F.col("tree").alias("upper_tree"), F.col("at").alias("upper_at"), F.col("top").alias("upper_top"), F.col("path").alias("upper_path")), "manifest-upper")
    return (rows.join(upper, (F.col("tree") == F.col("upper_tree")) & (F.col("above") == F.col("upper_at")))
            .withColumn("path", F.concat("path", "upper_path")).withColumn("top", F.col("upper_top"))
            .drop("above", "upper_tree", "upper_at", "upper_top", "upper_path"))


def _ranked(rows: DataFrame, within: Sequence[str], key: str, *ties: str) -> DataFrame:
    """Add ``at``: each row's place by ``key``, null first, then by ``ties``."""
    ordered = rows.withColumn("known", F.col(key).isNotNull()).withColumn("one", F.lit(1).cast("long"))
    return running_totals(ordered, within, ["known", key, *ties], "one").withColumnRenamed("before", "at").drop("known", "one", "block")


def build_manifest(rows: DataFrame, leaf: Column, key: str, group: str, carry: Sequence[Column]) -> DataFrame:
    """Digest ``rows`` into one root, group by group.

    ``leaf`` is each row's digest (see ``leaf_digest``). Returns one row per
    input row: ``row`` (the columns in ``carry`` as a struct), ``leaf``,
    ``subroot`` (the group's digest), ``root`` and ``path``, from which
    ``folded`` works out the root again. Rows stand in the order of ``key``,
    null first; repeated keys in the order of their digests. Groups come in
    byte order, null first, which is a group of its own. An empty table gives
    an empty result.
    """
    leaves = staged(rows.select(F.struct(*carry).alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("node")), "manifest-leaves")
    groups = staged(_ranked(leaves.groupBy("group").agg(F.count(F.lit(1)).alias("n")), [], "group")
                    .select(F.col("group").alias("own_group"), "n", F.col("at").alias("tree")), "manifest-groups")
    placed = staged(_ranked(leaves, ["group"], "key", "node")
                    .join(groups, F.col("group").eqNullSafe(F.col("own_group"))).select("row", "tree", "at", "n", "node"), "manifest-places")
    n_groups, most = groups.agg(F.count(F.lit(1)), F.max("n")).first()
    inner = _to_the_top(placed, most or 0)
    subroots = staged(inner.where("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).alias("n"), F.col("top").alias("node")), "manifest-subroots")
    outer = staged(_to_the_top(subroots, n_groups).select(F.col("at").alias("outer_at"), F.col("top").alias("root"), F.col("path").alias("outer_path")), "manifest-roots")
    return inner.join(outer, F.col("tree") == F.col("outer_at")).select(
        "row", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "outer_path").alias("path"))
