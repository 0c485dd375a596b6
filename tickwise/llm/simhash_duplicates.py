"""SimHash near-duplicates through an index of fingerprint bytes.

A 64-bit fingerprint is eight positional bytes.  When two differ in at most
``distance`` bits they share at least ``8 - distance`` of them, which is the
guaranteed minimum of matches.  The index therefore lists each fingerprint
under every choice of that many of its bytes, so that a list holds only
fingerprints that can be close: two fingerprints of one list have tallied the
minimum already, and each pair is verified by its differing bits.  Single
bytes would make lists of one in 256 fingerprints and pairs without number.

Only distinct fingerprints are indexed, whatever the number of equal texts.
Within a list, links are joined at once to trees, so n fingerprints give fewer
than n links instead of all pairs.  A list longer than a tile is compared tile
by tile in separate tasks.  Links then shrink to components by repeatedly
hanging every node below its smallest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.arrays import text_bytes
from tickwise.session import cut_lineage

TILE = 2048
LOWER = bytes(x + 32 if ord("A") <= x <= ord("Z") else x for x in range(256))


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, 42)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist())], np.uint64)
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """(doc_id, fingerprint long) of the lower-cased words' shingles, repeats included."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            prints = [_fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, np.uint64).view(np.int64)})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(each, "doc_id long, fingerprint long")


def _find(parent: np.ndarray, x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _tree(a: np.ndarray, b: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join whatever close pairs between ``a`` and ``b`` join."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent, links = np.arange(len(nodes)), []
    for i, x in enumerate(a):
        for j in np.flatnonzero(np.bitwise_count(b ^ x) <= distance):
            p, q = _find(parent, at[i]), _find(parent, at[len(a) + j])
            if p != q:
                parent[max(p, q)] = min(p, q)
                links.append((int(nodes[at[i]].view(np.int64)), int(nodes[at[len(a) + j]].view(np.int64))))
    return links


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that give the same
    components as all pairs that differ in at most ``distance`` bits."""
    choices = []
    for places in combinations(range(8), 8 - distance):
        mask = sum(0xFF << 8 * x for x in places)
        choices.append(mask - (1 << 64) if mask >> 63 else mask)
    masks = F.array(*(F.lit(x).cast("long") for x in choices))
    # the hash stands for the choice and its bytes; if two share it, a list is longer
    listed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("list"), "fingerprint"
    )
    listed = listed.withColumn("n", F.count("*").over(Window.partitionBy("list"))).filter("n > 1")
    # pairs of a long list's tiles meet in tasks of their own
    placed = listed.select("list", "fingerprint", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    )
    met = placed.select("list", "fingerprint", "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).select(
        "list", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "fingerprint"
    )

    keys = ["list", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            values = np.stack([np.asarray(rest[x]).astype(np.int64) for x in keys])
            cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
            if len(cuts):
                yield found(rest.slice(0, cuts[-1]), [0, *cuts])
                rest = rest.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield found(rest, [0, rest.num_rows])

    def found(rows: pa.Table, cuts: list[int]) -> pa.RecordBatch:
        prints, tile = np.asarray(rows["fingerprint"]).view(np.uint64), np.asarray(rows["tile"])
        links = []
        for a, b in zip(cuts, cuts[1:]):
            part, side = prints[a:b], tile[a:b] == tile[a]
            if b - a == 2:
                if int(part[0] ^ part[1]).bit_count() <= distance:
                    links.append((int(part[0].view(np.int64)), int(part[1].view(np.int64))))
            elif b - a > 2:
                links += _tree(part[side], part[~side] if not side.all() else part, distance)
        return pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return met.repartition(*keys).sortWithinPartitions(*keys, "tile").mapInArrow(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that links ``a``-``b`` reach from each.

    Every round hangs a node's larger neighbours below its smallest one, then
    its smaller ones too; links that stay the same end it.  Rounds grow with
    the logarithm of the longest chain.
    """
    edges = cut_lineage(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = cut_lineage(small.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).filter("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row for each document.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``distance`` bits (0 to 7).  Fewer words than a shingle
    count as one; a null text or one without words has fingerprint zero and is
    linked like any other.  Repeated rows and texts share a component; a row
    with a null id has its component but never names it, unless all are null.
    An empty table gives no rows; other columns of ``docs`` are ignored.
    """
    rows = cut_lineage(fingerprints(docs, doc_id, text, shingle))
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(close_links(prints.select("fingerprint"), distance))
    prints = prints.join(roots, F.col("node") == F.col("fingerprint"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    named = prints.join(least, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
