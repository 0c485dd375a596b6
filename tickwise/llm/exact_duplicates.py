"""Exact duplicates by composable polynomial fingerprints.

A text is hashed in chunks side by side.  The fingerprint of two parts in a
row is ``H(a) + r^|a| * H(b)``, so chunk hashes combine into the text's
whatever its length.  Texts that share fingerprint and length are then
compared byte by byte with the one to stay, a chunk at a time, in a stream
that holds two chunks.  Texts that turn out different (two 31-bit primes make
that one pair in 2^62) form groups of their own in a further round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrays import WHITESPACE, row_slices, text_bytes
from tickwise.session import cut_lineage

CHUNK = 4096
COMPARED = 1 << 18
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_069 * 7_919)
MEMBERS = 500


def normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' bytes with each run of white space as one space."""
    space = WHITESPACE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return np.where(space, np.uint8(0x20), data)[keep], at


def powers(base: int, n: int, prime: int = PRIME) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out[:n]


def fingerprint(data: np.ndarray, offsets: np.ndarray, prime: int = PRIME) -> np.ndarray:
    """The fingerprint of each row's bytes."""
    n_chunks = -(-np.diff(offsets) // CHUNK)
    row = np.repeat(np.arange(len(n_chunks)), n_chunks)
    number = np.arange(len(row)) - np.repeat(np.cumsum(n_chunks) - n_chunks, n_chunks)
    starts = offsets[:-1][row] + number * CHUNK
    lengths = np.diff(np.append(starts, len(data)))
    out = np.zeros(len(n_chunks), np.uint64)
    for base in BASES:
        weights, hashes = powers(base, CHUNK, prime), np.zeros(len(row), np.uint64)
        for at in range(0, len(row), 256):  # bounds the working memory
            part = slice(at, at + 256)
            a, b = starts[part][0], starts[part][-1] + lengths[part][-1]
            place = np.arange(b - a) - np.repeat(starts[part] - a, lengths[part])
            # + 1 tells texts of zero bytes apart
            hashes[part] = np.add.reduceat((data[a:b].astype(np.uint64) + np.uint64(1)) * weights[place], starts[part] - a) % np.uint64(prime)
        shift = powers(pow(base, CHUNK, prime), int(n_chunks.max(initial=0)) + 1, prime)
        total = np.zeros(len(n_chunks), np.uint64)
        np.add.at(total, row, hashes * shift[number] % np.uint64(prime))
        out = out << np.uint64(31) | total % np.uint64(prime)
    return out


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut to little text, which bounds the working memory."""
    for batch in batches:
        for x in row_slices(text_bytes(batch["text"])[1]):
            yield batch.slice(x.start, x.stop - x.start)


def _prints(rows: DataFrame, prime: int) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            data, offsets = normalised(*text_bytes(batch["text"]))
            digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "fingerprint": fingerprint(data, offsets, prime).view(np.int64),
                "n_bytes": np.diff(offsets), "text_sha256": digests,
            })

    return rows.mapInArrow(each, "doc_id long, fingerprint long, n_bytes long, text_sha256 string")


def _different(rows: DataFrame, members: DataFrame, prime: int) -> DataFrame:
    """Ids among ``members`` whose text is not that of the row to stay."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            data, offsets = normalised(*text_bytes(batch["text"]))
            own = fingerprint(data, offsets, prime).view(np.int64) == np.asarray(batch["fingerprint"])
            keep_ids, ids, parts = (batch[x].to_pylist() for x in ("keep_id", "doc_id", "parts"))
            for i in np.flatnonzero(own):
                # the text to stay meets every part of a large group
                to = range(parts[i]) if ids[i] == keep_ids[i] else [ids[i] % parts[i]]
                for n, at in enumerate(range(offsets[i], offsets[i + 1], COMPARED)):
                    chunk = data[at : min(at + COMPARED, offsets[i + 1])].tobytes()
                    yield pa.record_batch({
                        "keep_id": [keep_ids[i]] * len(to), "part": pa.array(to, pa.int32()), "chunk": pa.array([n] * len(to), pa.int32()),
                        "first": pa.array([int(ids[i] != keep_ids[i])] * len(to), pa.int32()), "doc_id": [ids[i]] * len(to), "bytes": [chunk] * len(to),
                    })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, stays = None, b""
        for batch in batches:
            out = []
            for *now, first, doc_id, chunk in zip(*(batch[x].to_pylist() for x in ("keep_id", "part", "chunk", "first", "doc_id", "bytes"))):
                if now != key:
                    key, stays = now, chunk
                elif first and chunk != stays:
                    out.append(doc_id)
            yield pa.record_batch({"doc_id": pa.array(out, pa.int64())})

    texts = rows.join(members, "doc_id").select("doc_id", "text", "fingerprint", "keep_id", "parts")
    chunks = texts.mapInArrow(cut, "keep_id long, part int, chunk int, first int, doc_id long, bytes binary")
    order = ["keep_id", "part", "chunk"]
    return chunks.repartition(*order).sortWithinPartitions(*order, "first").mapInArrow(compare, "doc_id long").distinct()


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", prime: int = PRIME) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are equal when they are identical after each run of ASCII white
    space becomes one space; null counts as empty.  The smallest id of a group
    stays.  Rows that repeat an id with its text share its verdict; a row
    without an id never stays beside one that has one.  An empty table gives
    no rows; other columns of ``docs`` are ignored.  A smaller ``prime`` makes
    fingerprints collide more often and changes no result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints = cut_lineage(_prints(rows, prime).withColumn("round", F.lit(0)))
    key, n = ["fingerprint", "n_bytes", "round"], 0
    while True:
        groups = prints.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        parts = F.ceil(F.col("group_size") / MEMBERS).cast("int").alias("parts")
        members = prints.filter(F.col("round") == n).join(groups.filter("group_size > 1 and n_bytes > 0"), key)
        members = members.select("doc_id", "fingerprint", "keep_id", parts).distinct()
        others = cut_lineage(_different(rows, members, prime))
        if others.isEmpty():
            break
        n += 1
        moved = others.withColumn("moved", F.lit(n))
        prints = cut_lineage(prints.join(moved, "doc_id", "left").withColumn("round", F.coalesce("moved", "round")).drop("moved"))
    return prints.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256"
    )
