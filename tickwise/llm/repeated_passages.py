"""Remove word passages that occur earlier in the corpus.

A word goes when a window of ``window`` consecutive words that covers it
also starts earlier: in a document with a smaller id, or further up in the
same one.  Fixed-block anchors find such windows:

1. Every document is cut into non-overlapping blocks of half a window, the
   reference index.  Any repeated window holds one of them whole.
2. Every rolling half window of every document probes that index.  Only
   windows around a hit can repeat.
3. Around the hits, whole windows are compared across the corpus and each
   learns whether it is the first of its kind.  Overlapping windows join to
   maximal repeats.

Anchors are compared by 48 bits of their hash, which only lets a few more
windows through; whole windows are compared by 64 bits.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import blocks as B
from tickwise.llm.arrays import (
    covered,
    integers,
    pack,
    rolling,
    runs,
    span_hashes,
    text_bytes,
    unpack,
    whole_windows,
    word_spans,
)

NO_ID = np.iinfo(np.int64).max
LOW = np.uint64(0xFFFF)


class _Words:
    """The words of a block in document order, and its rolling hashes."""

    def __init__(self, rows: pa.Table, window: int):
        self.data, offsets = text_bytes(rows["text"])
        self.ids = integers(rows["doc_id"], NO_ID)
        self.starts, self.ends, self.bounds = word_spans(self.data, offsets)
        self.offsets, self.window, self.half = offsets, window, window // 2
        self.words = span_hashes(self.data, self.starts, self.ends)
        self.position = np.arange(len(self.words)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each half window, low bits clear, and its first word."""
        at = np.flatnonzero(whole_windows(self.bounds, self.half))
        return rolling(self.words, self.half)[at] & ~LOW, at

    def candidates(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window around a half window in ``hits``, and its first word."""
        anchors, at = self.anchors()
        near = np.zeros(len(self.words) + 1, np.int64)
        if len(hits):
            found = np.minimum(np.searchsorted(hits, anchors), len(hits) - 1)
            near[at[hits[found] == anchors] + 1] = 1
        near = np.cumsum(near)
        fits = whole_windows(self.bounds, self.window)
        starts = np.arange(len(fits))
        chosen = np.flatnonzero(fits & (near[starts + self.window - self.half + 1] > near[starts]))
        return rolling(self.words, self.window)[chosen], chosen

    def firsts(self, hits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct window hashes with the id and position of each one's first
        occurrence here; and, for each candidate, its hash's number and start."""
        hashes, at = self.candidates(hits)
        ids, positions = np.repeat(self.ids, np.diff(self.bounds))[at], self.position[at]
        # equal hashes keep this order, so that the first of each comes first
        by_id = np.argsort(ids, kind="stable") if len(np.unique(self.ids)) == len(self.ids) else np.lexsort((positions, ids))
        order, first, of = runs(hashes[by_id])
        number = np.empty(len(order), np.int64)
        number[by_id] = of
        lead = by_id[order[first]]
        later = (ids != ids[lead][number]) | (positions != positions[lead][number])
        return hashes[lead], ids[lead], positions[lead], number, at, later


def _sharded(keys: np.ndarray, shards: int, columns: dict[str, np.ndarray], low: int = 0) -> dict[str, list]:
    cuts = B.shard_bounds(keys, shards)
    out: dict[str, list] = {"shard": list(range(shards)), "keys": [pack(keys[a:b], low) for a, b in zip(cuts, cuts[1:])]}
    return out | {name: [column[a:b] for a, b in zip(cuts, cuts[1:])] for name, column in columns.items()}


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): each document without the
    words of passages that occur earlier.

    Kept words are joined by one space.  A null text has no words; a null id
    counts as the largest; rows repeated with their id are the same place, so
    neither is earlier than the other.  An empty table gives no rows, and
    other columns of ``docs`` are ignored.  ``window`` must be even.
    """
    shards = B.shards_for(docs)
    blocks = B.packed(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")))

    def probe(rows: pa.Table) -> pa.Table:
        words = _Words(rows, window)
        keys, at = words.anchors()
        reference = words.position[at] % words.half == 0
        keys = np.sort(keys | reference.astype(np.uint64))
        # one entry for each distinct key: bit 0 says indexed block, bit 1 seen more than once
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] ^ keys[:-1]) > LOW
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(keys))[: len(first)] - 1
        flags = (keys[last] & np.uint64(1)) | ((last > first).astype(np.uint64) << np.uint64(1))
        keys = keys[first] & ~LOW
        columns = _sharded(keys, shards, {"flags": flags.astype(np.uint8)}, 2)
        return pa.table(columns | {"flags": [np.packbits(np.stack([x & 1, x >> 1])).tobytes() for x in columns["flags"]]},
                        schema=pa.schema({"shard": pa.int32(), "keys": pa.binary(), "flags": pa.binary()}))

    def hits(questions: pa.Table) -> pa.Table:
        pieces = [unpack(x.as_py(), 2) for x in questions["keys"]]
        flags = [np.unpackbits(np.frombuffer(f.as_py(), np.uint8))[: 2 * len(k)].reshape(2, -1) for f, k in zip(questions["flags"], pieces)]
        keys, both = np.concatenate(pieces), np.concatenate(flags, axis=1)
        order, first, of = runs(keys)
        repeated = np.zeros(len(first), bool)
        if len(first):
            indexed = np.maximum.reduceat(both[0][order], first)
            repeated = (indexed > 0) & (np.add.reduceat(both[1][order].astype(np.int64) + 1, first) > 1)
        hit, at, out = repeated[of], 0, []
        for piece in pieces:
            out.append(pack(piece[hit[at : at + len(piece)]], 2))
            at += len(piece)
        return pa.table({"block": questions["block"], "shard": questions["shard"], "hits": pa.array(out, pa.binary())})

    def compare(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([unpack(x.as_py(), 2) for x in answers["hits"]]))
        keys, ids, positions, *_ = _Words(rows, window).firsts(found)
        columns = _sharded(keys, shards, {"ids": ids, "positions": positions})
        for name in ("ids", "positions"):
            columns[name] = [pack(x.view(np.uint64)) for x in columns[name]]
        # what the block knows so far travels with its first question
        columns["hits"] = [pack(found, 2), *[b""] * (shards - 1)]
        return pa.table(columns, schema=pa.schema([("shard", pa.int32()), *((x, pa.binary()) for x in ("keys", "ids", "positions", "hits"))]))

    def earliest(questions: pa.Table) -> pa.Table:
        pieces = {name: [unpack(x.as_py()) for x in questions[name]] for name in ("keys", "ids", "positions")}
        keys, ids, positions = (np.concatenate(pieces[name]) for name in ("keys", "ids", "positions"))
        ids, positions = ids.view(np.int64), positions.view(np.int64)
        order = np.lexsort((positions, ids, keys))
        ordered = keys[order]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        lead = order[new][np.cumsum(new) - 1]
        later = np.empty(len(order), bool)
        later[order] = (ids[order] != ids[lead]) | (positions[order] != positions[lead])
        cuts = np.cumsum([0, *map(len, pieces["keys"])])
        return pa.table({
            "block": questions["block"], "shard": questions["shard"], "hits": questions["hits"],
            "later": pa.array([np.packbits(later[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "n": pa.array(np.diff(cuts)),
        })

    def strip(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        words = _Words(rows, window)
        found = np.concatenate([unpack(x.as_py(), 2) for x in answers["hits"]])
        *_, number, at, later = words.firsts(found)
        elsewhere = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8))[: n.as_py()] for x, n in zip(answers["later"], answers["n"])])
        gone = np.zeros(len(words.words) + 1, bool)
        gone[at] = later | elsewhere.astype(bool)[number]
        keep = ~covered(gone, window, len(words.words))
        texts = []
        for a, b, c, d in zip(words.offsets, words.offsets[1:], words.bounds, words.bounds[1:]):
            texts.append(b" ".join(compress(words.data[a:b].tobytes().split(), keep[c:d])))
        kept = np.concatenate([[0], np.cumsum(keep)])
        n_words = np.diff(words.bounds)
        return pa.table({"doc_id": rows["doc_id"], "n_words": n_words, "n_removed": n_words - np.diff(kept[words.bounds]), "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    questions = B.ask(blocks, probe, "block long, shard int, keys binary, flags binary")
    answers = B.answer(questions, hits, "block long, shard int, hits binary")
    questions = B.ask_again(blocks, answers, compare, "block long, shard int, keys binary, ids binary, positions binary, hits binary")
    answers = B.answer(questions, earliest, "block long, shard int, hits binary, later binary, n long")
    return B.finish(blocks, answers, strip, "doc_id long, n_words long, n_removed long, kept_text string")
