"""Exact top-k inner products over vectors grouped by length.

An inner product is at most the product of both lengths.  Vectors are dealt
over parts from the longest to the shortest, and a part is cut into buckets of
similar length.  The longest vectors of all give each query a first floor
under its k-th score, so a query visits only parts whose lengths can reach it.

In a bucket the floor becomes a cosine: no direction further from the query's
than that can score enough.  Where it is narrow, the query's strongest
coordinate bounds the candidates; elsewhere their length does.  Whatever is
left is verified by its product, and every bucket raises the floor for the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.arrays import mix

STEPS = 8  # classes of length for each doubling
SEEDS = 512
SEED_BYTES = 1 << 17
BUCKET_VALUES = 1 << 18
QUERIES = 256
SLACK = 1e-9  # covers the rounding of lengths and cosines
ROW = "id long, vector binary, length double"


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, scale: float) -> DataFrame:
    """(id, vector, length) of the rows that take part, in whole numbers ``floor(scale * x)``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            offsets = np.asarray(lists.offsets).astype(np.int64)
            values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy(zero_copy_only=False)
            offsets, known = offsets - offsets[0], np.isfinite(values)  # a null is NaN here
            valid = np.diff(np.concatenate([[0], np.cumsum(~known)])[offsets]) == 0
            with np.errstate(over="ignore"):
                whole = np.nan_to_num(np.floor(scale * values))
            length = np.zeros(len(valid))
            for size in np.unique(np.diff(offsets)):
                at = np.flatnonzero(np.diff(offsets) == size)
                length[at] = np.linalg.norm(whole[offsets[at][:, None] + np.arange(size)], axis=1)
            packed = pa.Array.from_buffers(pa.binary(), len(valid), [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(whole)])
            found = pa.record_batch({"id": batch["id"], "vector": packed, "length": np.nan_to_num(length)})
            yield found.filter(pa.array(valid))

    named = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return named.filter("id is not null and vector is not null").mapInArrow(each, ROW)


def dense(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """The packed vectors as a matrix; short ones end in zeros."""
    vectors = [np.frombuffer(x.as_buffer(), np.float64) for x in vectors]
    out = np.zeros((len(vectors), max(width, max(map(len, vectors), default=0))))
    for row, x in zip(out, vectors):
        row[: len(x)] = x
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held within the range of a long."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if a.shape[1] * np.abs(a).max() * np.abs(b).max() < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), -(1 << 63), (1 << 63) - 1).astype(np.int64)


def ranked(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's k best: highest scores, then smallest ids; an id counts once."""
    order = np.lexsort((~score, ids, row))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(row[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[first]
    order = order[np.lexsort((ids[order], ~score[order], row[order]))]
    start = np.searchsorted(row[order], row[order])
    return order[np.arange(len(order)) - start < k]


class Buckets:
    """The vectors of one part, longest first, searched bucket by bucket."""

    def __init__(self, rows: pa.Table):
        length = np.asarray(rows["length"])
        order = np.argsort(-length, kind="stable")
        self.ids, self.length = np.asarray(rows["id"])[order], length[order]
        self.vectors = dense(rows["vector"])[order]
        size = max(1, BUCKET_VALUES // max(1, self.vectors.shape[1]))
        self.buckets = [slice(x, x + size) for x in range(0, len(order), size)]
        self.columns: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def column(self, at: slice, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """A bucket's rows in the order of one coordinate of their directions, and its values."""
        key = at.start, coordinate
        if key not in self.columns:
            values = self.vectors[at, coordinate] / np.maximum(self.length[at], 1e-300)
            order = np.argsort(values)
            self.columns[key] = order, values[order]
        return self.columns[key]

    def search(self, ids: np.ndarray, vectors: np.ndarray, length: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query row, score, id) of the k best vectors for each query that reach its floor."""
        width = max(vectors.shape[1], self.vectors.shape[1])
        vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
        floor, best = floor.copy(), tuple(np.zeros(0, np.int64) for _ in range(3))
        strong = np.abs(vectors).argmax(axis=1) if width else np.zeros(len(ids), np.int64)
        lead = vectors[np.arange(len(ids)), strong] / np.maximum(length, 1e-300) if width else length
        for at in self.buckets:
            need = np.where(floor > 0, floor / np.maximum(length, 1e-300) * (1 - SLACK), 0.0)
            long_enough = np.searchsorted(-self.length[at], -need, "right")
            cosine = need / max(self.length[at][0], 1e-300)
            angle, spread = np.arccos(np.clip(lead, -1, 1)), np.arccos(np.clip(cosine, 0, 1)) + 1e-7
            low, high = np.cos(np.minimum(angle + spread, np.pi)), np.cos(np.maximum(angle - spread, 0))
            found, dealt = [best], long_enough == 0
            for coordinate in np.unique(strong[(cosine > 0.5) & ~dealt]):
                order, values = self.column(at, int(coordinate))
                mine = np.flatnonzero((strong == coordinate) & (cosine > 0.5) & ~dealt)
                a, b = np.searchsorted(values, low[mine] - SLACK), np.searchsorted(values, high[mine] + SLACK, "right")
                for i, x, y in zip(mine, a, b):
                    if 4 * (y - x) < long_enough[i]:
                        dealt[i] = True
                        found.append(self._reach(ids, vectors, floor, np.array([i]), at.start + order[x:y]))
            rest = np.flatnonzero(~dealt)
            if len(rest):
                found.append(self._reach(ids, vectors, floor, rest, np.arange(at.start, at.start + long_enough[rest].max())))
            row, score, other = (np.concatenate(x) for x in zip(*found))
            keep = ranked(row, score, other, k)
            best = row[keep], score[keep], other[keep]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
            floor[full] = np.maximum(floor[full], best[1][np.searchsorted(best[0], full, "right") - 1])
        return best

    def _reach(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        scores = products(vectors[queries, : self.vectors.shape[1]], self.vectors[rows])
        q, c = np.nonzero((scores >= floor[queries][:, None]) & (self.ids[rows] != ids[queries][:, None]))
        return queries[q], scores[q, c], self.ids[rows][c]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1.0, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query.

    Components count as ``floor(scale * x)``, so scores are exact; one beyond
    the range of a long is held at its end.  A query is not its own candidate.
    Ties go to the smaller id; fewer than k candidates are all returned.  A null
    id, a null vector and one with a null or non-finite component take no part.
    Repeated rows count once, and of several vectors with one id the best score
    counts.  A shorter vector counts as ending in zeros.  Without queries or
    candidates there are no rows; other columns are ignored.

    A part is a shuffle partition and must fit in a task's memory.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = whole_vectors(vectors, vec_id, vector, scale)
    step = F.when(F.col("length") > 0, F.floor(F.log2("length") * STEPS)).otherwise(-(1 << 20)).cast("int")
    counts = held.groupBy(step.alias("step")).count().orderBy(F.desc("step")).toPandas()
    steps, sizes = counts["step"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    ends, total = np.cumsum(sizes), int(sizes.sum())
    seeds = held.filter(F.octet_length("vector") <= SEED_BYTES).orderBy(F.desc("length"), "id").limit(SEEDS).toArrow()
    seed = Buckets(seeds)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's part, by its place in the order of lengths."""
        for batch in batches:
            at = np.searchsorted(-steps, -np.asarray(batch["step"]).astype(np.int64))
            place = ends[at] - sizes[at] + (mix(np.asarray(batch["id"]).view(np.uint64)) % sizes[at].astype(np.uint64)).astype(np.int64)
            columns = [batch[x] for x in ("id", "vector", "length")]
            yield pa.record_batch([pa.array((place * parts // total).astype(np.int32)), *columns, pa.nulls(len(at), pa.int64())], PART_NAMES)

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with its floor, for every part that can reach it."""
        for whole in batches:
            for start in range(0, whole.num_rows, QUERIES):
                batch = whole.slice(start, QUERIES)
                ids, length = np.asarray(batch["id"]), np.asarray(batch["length"])
                floor = np.full(len(ids), -(1 << 63), np.int64)
                row, score, _ = seed.search(ids, dense(batch["vector"]), length, floor, k)
                full = np.flatnonzero(np.bincount(row, minlength=len(ids)) == k)
                floor[full] = score[np.searchsorted(row, full, "right") - 1]
                need = np.where(floor > 0, floor / np.maximum(length, 1e-300) * (1 - SLACK), 0.0)
                longest = np.exp2((steps + 1) / STEPS) * (1 + SLACK)
                reached = np.where(need > 0, np.searchsorted(-longest, -need, "right"), len(steps))
                last = np.where(reached > 0, (ends[np.maximum(reached, 1) - 1] - 1) * parts // total, -1)
                at = np.repeat(np.arange(len(ids)), last + 1)
                part = np.arange(len(at)) - np.repeat(np.cumsum(last + 1) - last - 1, last + 1)
                columns = [batch[x].take(pa.array(at)) for x in ("id", "vector", "length")]
                yield pa.record_batch([pa.array(part.astype(np.int32)), *columns, pa.array(floor[at])], PART_NAMES)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of a part for each query: its vectors come first, then the queries one batch after another."""
        now, rows, index = None, [], None
        for batch in batches:
            part, asks = np.asarray(batch["part"]), np.asarray(batch["floor"].is_valid())
            cuts = [0, *(np.flatnonzero((np.diff(part) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if part[a] != now:
                    now, rows, index = part[a], [], None
                if not asks[a]:
                    rows.append(batch.slice(a, b - a))
                    continue
                if index is None and rows:
                    index, rows = Buckets(pa.Table.from_batches(rows)), []
                for start in range(a, b if index else a, QUERIES):
                    some = batch.slice(start, min(QUERIES, b - start))
                    ids = np.asarray(some["id"])
                    row, score, other = index.search(ids, dense(some["vector"]), np.asarray(some["length"]), np.asarray(some["floor"]), k)
                    yield pa.record_batch({"query_id": ids[row], "vec_id": other, "score": score})

    schema = f"part int, {ROW}, floor long"
    asked = whole_vectors(queries, vec_id, vector, scale).distinct().mapInArrow(aim, schema) if total else spark.createDataFrame([], schema)
    dealt = held.withColumn("step", step).mapInArrow(deal, schema).unionByName(asked)
    met = dealt.repartition("part").sortWithinPartitions("part", F.col("floor").isNotNull())
    scores = met.mapInArrow(meet, "query_id long, vec_id long, score long").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


PART_NAMES = ["part", "id", "vector", "length", "floor"]
