"""Merkle manifest of a dataset: one hash for all rows, and for each row what proves that it belongs.

Rows of a group (a language, say) are the leaves of a binary tree in order of their id, and the
groups' roots are the leaves of the last tree.  A node hashes its two children, or its only one.

Each pass adds ``LEVELS`` levels to all trees.  It cuts the leaves into blocks of two to that
power, which whole subtrees cover, and works on each block with window functions: on every level
the first row of a node finds the node beside it by a lead or lag of fixed length, masked by its
slot and by how many nodes there are, and the first row of a node's first child hashes the parent.
The blocks' roots are the leaves of the next pass.  However large a group, no task holds more than
its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.llm.ranges import numbered
from lumen.llm.tables import join_ids, saved
from lumen.session import work_dir

LEVELS = 8
NONE = ""


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row: of each value ``-`` if it is null, else its length in bytes, a colon and its text."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to along a ``path`` of the manifest."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all hashes on a path, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Each node's ``block``, its ``path`` to the block's root, and that root as ``top``.

    ``nodes`` has ``tree``, ``place`` (from 0 in its tree, without gaps) and ``node``.
    """
    rows = nodes.withColumn("block", F.shiftright("place", LEVELS))
    within = Window.partitionBy("tree", "block").orderBy("place")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"top": F.col("node"), "number": F.count("*").over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    steps = []
    for level in range(LEVELS):
        size, place = 1 << level, F.col("place")
        second = place.bitwiseAND(F.lit(size)) != 0
        more = (F.col("block") > 0) | (F.col("number") > size)  # the tree has several nodes on this level
        rows = rows.withColumns({"ahead": F.coalesce(F.lead("top", size).over(within), F.lit(NONE)), "behind": F.lag("top", size).over(within)})
        beside = F.when(place % size == 0, F.when(second, F.col("behind")).otherwise(F.col("ahead")))
        parent = F.when(place % (2 * size) == 0, F.when(more, F.sha2(F.concat("top", "ahead"), 256)).otherwise(F.col("top")))
        rows = rows.withColumns({"beside": beside, "parent": parent})
        # all rows of a node take what its first row found
        rows = rows.withColumns({f"beside_{level}": F.last("beside", True).over(so_far), "top": F.last("parent", True).over(so_far)})
        sides = F.when(second, F.col(f"beside_{level}")).otherwise(NONE), F.when(second, NONE).otherwise(F.col(f"beside_{level}"))
        steps.append(F.when(more, F.struct(sides[0].alias("before"), sides[1].alias("after"))))
    path = F.filter(F.array(*steps), lambda s: s.isNotNull())
    return rows.select(*nodes.columns, "block", "top", path.alias("path"))


def _trees(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (``tree``, ``place``, ``node`` and more) with the ``path`` to their tree's root, and that ``top``."""
    passes = [saved(_blocks(leaves), f"{folder}/0")]
    while not passes[-1].where("block > 0").isEmpty():
        tops = passes[-1].where(F.col("place") % (1 << LEVELS) == 0).select("tree", F.col("block").alias("place"), F.col("top").alias("node"))
        passes.append(saved(_blocks(tops), f"{folder}/{len(passes)}"))
    above = passes.pop()
    while passes:
        upper = above.select("tree", F.col("place").alias("block"), F.col("top").alias("root"), F.col("path").alias("rest"))
        lower = passes.pop()
        above = lower.join(upper, ["tree", "block"]).select(*[c for c in lower.columns if c not in ("top", "path")], F.col("root").alias("top"), F.concat("path", "rest").alias("path"))
    return above.drop("block")


def manifest(df: DataFrame, id_column: str, group_column: str, fields: list[str], keep: dict[str, Column] | None = None) -> DataFrame:
    """For each row ``id``, ``leaf``, ``subroot`` (of its group), ``root`` and the ``path`` from leaf to root.

    Leaves hash ``fields``.  Groups are ordered by their text, null first; a null group is one of
    its own.  Ids ascend, null first, and rows with equal ids are ordered by hash, so the order in
    which rows are read changes nothing and repeated rows are leaves of their own.  An empty table
    has an empty manifest.  A step of the path has the hashes ``before`` and ``after`` a node under
    its parent, empty where there is none; ``folded`` climbs it.  ``keep`` names further columns to
    compute from ``df`` and pass on.
    """
    folder = work_dir(df.sparkSession, "manifest")
    keep = keep or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    kept = F.struct(*[c.alias(name) for name, c in keep.items()]) if keep else F.lit(None)
    leaves = saved(df.select(tree.alias("tree"), F.col(id_column).alias("id"), row_hash(*fields).alias("node"), kept.alias("kept")), f"{folder}/leaves")
    ordered = numbered(leaves, ["tree", "id", "node"], f"{folder}/ordered")
    first = saved(ordered.groupBy("tree").agg(F.min("position").alias("first")), f"{folder}/groups")
    placed = join_ids(ordered, first, "tree", "inner").withColumn("place", F.col("position") - F.col("first")).drop("position", "first")
    rows = saved(_trees(placed, f"{folder}/rows"), f"{folder}/paths")
    groups = rows.where("place = 0").select(F.col("tree").alias("group"), F.col("top").alias("node"))
    groups = numbered(groups, ["group"], f"{folder}/subroots").select(F.lit("").alias("tree"), F.col("position").alias("place"), "node", "group")
    last = saved(_trees(groups, f"{folder}/last").select(F.col("group").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest")), f"{folder}/root")
    joined = join_ids(rows, last, "tree", "inner")
    return joined.select("id", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"), *[f"kept.{name}" for name in keep])
