"""The manifest's digests against a tree built by hand."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tickwise.llm.merkle_manifest import fold, leaf, manifest, siblings

SCHEMA = "id long, kind string, tree string, hash string, path int, slot0 string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """The root of ``nodes`` and each one's siblings, end to end."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            first = i - i % fanout
            beside[k] += "".join(nodes[first:i] + nodes[i + 1 : first + fanout])
        at = [i // fanout for i in at]
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], beside


def plain(rows, fanout):
    groups = defaultdict(list)
    for i, kind, *_ in rows:
        groups[kind].append((i is not None, i, digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (i, kind)))))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([x[2] for x in sorted(groups[name], key=lambda x: (x[0], x[1] or 0, x[2]))], fanout) for name in names]
    root, above = climb([top for top, _ in trees], fanout)
    found = []
    for name, (top, beside), upper in zip(names, trees, above):
        for (_, i, node), own in zip(sorted(groups[name], key=lambda x: (x[0], x[1] or 0, x[2])), beside):
            found.append((i is not None, i or 0, name or "", node, top, root, digest(own + upper)))
    return sorted(found)


def built(spark, rows, fanout):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest(table, F.col("kind"), [F.col("id")], leaf(F.col("id"), F.col("kind")), fanout).cache()
    assert found.filter(fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    assert found.filter(fold(F.lit("0" * 64), F.col("path")) == F.col("root")).isEmpty()
    assert found.select("row.*").columns == table.columns
    proof = F.sha2(siblings(F.col("path")), 256)
    return sorted((x[0] is not None, x[0] or 0, x[1] or "", *x[2:]) for x in found.select("row.id", "row.kind", "leaf", "subroot", "root", proof).collect())


def row(i, kind):
    return i, kind, "t", "h", 1, "s"


def test_digests_of_groups_of_many_sizes(spark):
    """One group holds most rows, others one, a full run, or one more than that."""
    sizes = {"hot": 700, "é": 9, None: 8, "one": 1, "": 65, "z": 2}
    rows = [row(i * 7 - 50, kind) for kind, n in sizes.items() for i in range(n)]
    assert built(spark, rows, 8) == plain(rows, 8)


def test_nulls_and_repeated_rows(spark):
    rows = [row(i, kind) for kind in ("a", None) for i in (None, None, 3, 3, 3, -1)] + [row(None, "b")]
    assert built(spark, rows, 2) == plain(rows, 2)


def test_a_lone_row_is_its_own_root(spark):
    assert built_root(spark, [row(1, "a")]) == [(digest("1:11:a"), digest("1:11:a"), digest(""))]
    assert built_root(spark, []) == []


def built_root(spark, rows):
    found = manifest(spark.createDataFrame(rows, SCHEMA), F.col("kind"), [F.col("id")], leaf(F.col("id"), F.col("kind")))
    return [tuple(x) for x in found.select("subroot", "root", F.sha2(siblings(F.col("path")), 256)).collect()]
