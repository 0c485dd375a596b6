"""A Merkle tree over a dataset: one digest for all, a proof for each row.

Rows are ordered within their group and hashed in runs of ``fanout``.  Each
level pivots: conditional aggregates spread the children of a parent into one
column for each slot.  All columns together hash to the parent; those left and
right of a slot are its siblings.  The groups' own roots form one more tree.

Proofs are put together from the root down.  Eight rows share all but the
lowest level of theirs, so only an eighth of the rows carries it about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import cut_lineage

STEP = "struct<left: string, right: string>"


def leaf(*columns: Column) -> Column:
    """Digest of a row's values, each with its length in bytes; null is a dash."""
    values = [x.cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values)), 256)


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf and its siblings, level by level, give."""
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """A path's digests end to end, level by level and left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place in their tree, and ``nodes``, the tree's size.

    Rows are sorted over all tasks at once and counted from the number that
    each task's share of a tree begins with, so a large tree stays spread out.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    held = cut_lineage(ordered.withColumn("number", F.monotonically_increasing_id()).withColumn("share", F.shiftright("number", 33)))
    shares = held.groupBy("tree", "share").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("share")) - F.col("n")
    shares = shares.select("tree", "share", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    return held.join(shares, ["tree", "share"]).select(*rows.columns, "nodes", (F.col("number") + F.col("shift")).alias("at"))


def _paths(rows: DataFrame, order: list[str], fanout: int) -> tuple[DataFrame, DataFrame]:
    """(tree, top) for every tree, and (row, hash, path) for every row of ``rows`` (tree, hash, row, order)."""
    nodes = _numbered(rows, order).select("tree", "nodes", "at", "hash", "row")
    nodes = leaves = cut_lineage(nodes)
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    levels, tops = [], [nodes.filter("nodes = 1").select("tree", F.col("hash").alias("top"))]
    while most > 1:
        slots = [F.first(F.when(F.col("at") % fanout == i, F.struct(*(x for x in nodes.columns if x in ("hash", "row")))), True).alias(f"slot{i}") for i in range(fanout)]
        parents = nodes.filter("nodes > 1").groupBy("tree", "nodes", F.floor(F.col("at") / fanout).alias("at")).agg(*slots)
        together = F.concat_ws("", *(F.col(f"slot{i}.hash") for i in range(fanout)))
        levels.append(cut_lineage(parents.withColumn("hash", F.sha2(together, 256)).withColumn("nodes", F.ceil(F.col("nodes") / fanout))))
        nodes, most = levels[-1].select("tree", "nodes", "at", "hash"), -(-most // fanout)
        tops.append(nodes.filter("nodes = 1").select("tree", F.col("hash").alias("top")))
    none = F.array().cast(f"array<{STEP}>")
    above = None
    for depth, level in reversed(list(enumerate(levels))):
        if above is not None:
            level = level.join(above, ["tree", "at"], "left")
        upper = F.coalesce("path", none) if above is not None else none
        hashes = [F.col(f"slot{i}.hash") for i in range(fanout)]
        children = F.array(*(
            F.when(hashes[i].isNotNull(), F.struct(
                F.lit(i).alias("slot"), F.col(f"slot{i}").alias("node"),
                F.struct(F.concat_ws("", *hashes[:i]).alias("left"), F.concat_ws("", *hashes[i + 1 :]).alias("right")).alias("step"),
            ))
            for i in range(fanout)
        ))
        each = level.select("tree", "at", upper.alias("upper"), F.explode(F.array_compact(children)).alias("child"))
        path = F.concat(F.array("child.step"), "upper").alias("path")
        if depth:
            above = cut_lineage(each.select("tree", (F.col("at") * fanout + F.col("child.slot")).alias("at"), path))
        else:
            above = each.select("tree", "child.node.row", "child.node.hash", path)
    alone = leaves.filter("nodes = 1").select("tree", "row", "hash", none.alias("path"))
    top = tops[0]
    for x in tops[1:]:
        top = top.unionByName(x)
    return top, alone if above is None else above.unionByName(alone)


def manifest(rows: DataFrame, group: Column, order: list[Column], node: Column, fanout: int = 8) -> DataFrame:
    """(row, leaf, subroot, root, path) for every row.

    ``row`` holds all columns of ``rows``, whatever their names.  ``node`` is a
    row's leaf digest.  Within a ``group`` rows ascend by ``order``, nulls first
    and ties by leaf, so the digests do not depend on the order of equal rows.
    A group of one row has its leaf as subroot; the subroots, ordered by group
    with null first and then by bytes, give the root.  ``path`` lists the
    siblings left and right of the row's branch on every level up to the root,
    for ``siblings`` and ``fold``.  An empty table gives no rows.
    """
    keys = [f"key{i}" for i in range(len(order))]
    named = rows.select(
        F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"), node.alias("hash"),
        F.struct(*(F.col(f"`{x}`") for x in rows.columns)).alias("row"), *(x.alias(k) for x, k in zip(order, keys)),
    )
    top, found = _paths(cut_lineage(named), [*keys, "hash"], fanout)
    trees = top.select(F.lit("").alias("tree"), F.col("top").alias("hash"), F.col("tree").alias("row"))
    root, groups = _paths(trees, ["row"], fanout)
    groups = groups.join(root, "tree").select(F.col("row").alias("tree"), F.col("hash").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("upper"))
    return found.join(groups, "tree").select("row", F.col("hash").alias("leaf"), "subroot", "root", F.concat("path", "upper").alias("path"))
