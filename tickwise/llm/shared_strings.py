"""Remove long byte strings that occur more than once in the corpus.

Every string of ``length`` bytes that also starts elsewhere loses all its
bytes.  Comparing each of them with each would send many times the text, so
the places where strings start are taken in segments first:

1. Anchors are places whose next 16 bytes hash to a certain value, about one
   in 64.  Equal strings hold equal anchors at equal distances.  The starts
   at a similar distance before an anchor form a segment, and all strings that
   start there share their bytes after the anchor.
2. Where no other segment has those bytes, none of the strings repeats.
   Where all that have them agree in everything that their strings cover, all
   repeat.  This settles the inside of repeated passages and what is unique.
3. Only at the edges of repeats do segments partly agree.  Their strings are
   compared one by one, as are strings without any anchor.

Strings are compared by 64 bits of their hash, whole segments by 48 bits among
those that share the bytes after the anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import blocks as B
from tickwise.llm.arrays import mix, pack, rolling, runs, sorting, span_hashes, text_bytes, unpack

GRAM = 16
STEP = 64
SLICE = 1 << 20
SINGLE, SAME, MIXED = 0, 1, 2


def _anchors(data: np.ndarray) -> np.ndarray:
    """Places whose ``GRAM`` bytes hash to a multiple of ``STEP``."""
    found = []
    for at in range(0, len(data), SLICE):
        grams = rolling(mix(data[at : at + SLICE + GRAM - 1].astype(np.uint64) + np.uint64(1)), GRAM)
        found.append(np.flatnonzero(grams % np.uint64(STEP) == 0) + at)
    return np.concatenate([np.zeros(0, np.int64), *found])


class _Starts:
    """The places of a block where strings of ``length`` bytes start."""

    def __init__(self, texts: pa.ChunkedArray, length: int):
        self.data, self.offsets = text_bytes(texts)
        self.length = length
        anchors = _anchors(self.data)
        row = np.searchsorted(self.offsets, anchors, "right") - 1
        inside = anchors + GRAM <= self.offsets[row + 1]
        anchors, row = anchors[inside], row[inside]
        first = self.offsets[row].copy()  # first start before this anchor and after the last
        same = row[1:] == row[:-1]
        first[1:][same] = anchors[:-1][same] + 1
        last = self.offsets[row + 1] - length
        reach = (length - GRAM) // STEP  # anchors further ahead are not within the string
        n = np.minimum((anchors - first) // STEP + 1, reach)
        of = np.repeat(np.arange(len(anchors)), n)
        distance = (np.repeat(np.cumsum(n), n) - 1 - np.arange(len(of))) * STEP
        low = anchors[of] - distance - STEP + 1
        a, b = np.maximum(low, first[of]), np.minimum(anchors[of] - distance, last[of])
        used = a <= b
        self.a, self.b = a[used], b[used]
        after = span_hashes(self.data, anchors[of][used], low[used] + length)
        self.after = mix(after ^ distance[used].astype(np.uint64)) & ~np.uint64(0xFFFF)
        self.whole = span_hashes(self.data, self.a, self.b + length) & ~np.uint64(0xFFFF)
        # starts with no anchor in reach
        ends = np.minimum(anchors - reach * STEP, last)
        tail = self.offsets[:-1].copy()
        tail[row] = anchors + 1
        starts = np.concatenate([first, tail])
        sizes = np.maximum(np.concatenate([ends, self.offsets[1:] - length]) - starts + 1, 0)
        self.bare = np.sort(ragged_range(starts, sizes))

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (after, whole) pairs, whether each occurs here more than
        once, and the pair of each segment."""
        order = np.lexsort((self.whole, self.after))
        after, whole = self.after[order], self.whole[order]
        new = np.ones(len(order), bool)
        new[1:] = (after[1:] != after[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        of = np.empty(len(order), np.int64)
        of[order] = np.cumsum(new) - 1
        return after[first], whole[first], np.diff(np.append(first, len(order))) > 1, of

    def single(self, mixed: np.ndarray) -> np.ndarray:
        """The starts to be compared one by one, in order."""
        return np.sort(np.concatenate([self.bare, ragged_range(self.a[mixed], (self.b - self.a + 1)[mixed])]))


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _from_bits(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8))[:n].astype(bool)


def without_shared_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each document's UTF-8 bytes
    without those in a string of ``length`` bytes that also starts elsewhere.

    ``n_spans`` counts the maximal removed runs.  Strings never cross
    documents; overlapping ones of one document count.  A null text is empty;
    a repeated row shares all its strings; an empty table gives no rows; other
    columns of ``docs`` are ignored.  ``length`` is at least 80.
    """
    shards = B.shards_for(docs)
    blocks = B.packed(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), 6 << 20)
    shard_column = pa.array(range(shards), pa.int32())

    def sent(*columns: list[bytes]) -> pa.Table:
        return pa.table([shard_column, *(pa.array(x, pa.binary()) for x in columns)], ["shard", "keys", "more", "extra"][: len(columns) + 1])

    def ask_segments(rows: pa.Table) -> pa.Table:
        after, whole, twice, _ = _Starts(rows["text"], length).segments()
        cuts = list(zip(c := B.shard_bounds(after, shards), c[1:]))
        return sent([pack(after[a:b], 2) for a, b in cuts], [pack(whole[a:b], 2) for a, b in cuts], [_bits(twice[a:b]) for a, b in cuts])

    def settle(questions: pa.Table) -> pa.Table:
        after = [unpack(x.as_py(), 2) for x in questions["keys"]]
        whole = np.concatenate([unpack(x.as_py(), 2) for x in questions["more"]])
        twice = np.concatenate([_from_bits(x.as_py(), len(k)) for x, k in zip(questions["extra"], after)])
        order, first, of = runs(np.concatenate(after))
        state = np.zeros(len(first), np.uint8)
        if len(first):
            n = np.add.reduceat(1 + twice[order].astype(np.int64), first)
            same = np.minimum.reduceat(whole[order], first) == np.maximum.reduceat(whole[order], first)
            state = np.where(n == 1, SINGLE, np.where(same, SAME, MIXED)).astype(np.uint8)
        cuts = np.cumsum([0, *map(len, after)])
        states = state[of]
        return pa.table({"block": questions["block"], "shard": questions["shard"], "states": pa.array([states[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def joined(answers: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_py() for x in answers.sort_by("shard")["states"]), np.uint8)

    def ask_strings(rows: pa.Table, answers: pa.Table) -> pa.Table:
        starts, states = _Starts(rows["text"], length), joined(answers)
        single = starts.single(states[starts.segments()[3]] == MIXED)
        keys = span_hashes(starts.data, single, single + length)
        keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        twice, keys = np.diff(np.append(first, len(keys))) > 1, keys[first]
        cuts = list(zip(c := B.shard_bounds(keys, shards), c[1:]))
        # what the block knows so far travels with its first question
        return sent([pack(keys[a:b]) for a, b in cuts], [_bits(twice[a:b]) for a, b in cuts], [states.tobytes(), *[b""] * (shards - 1)])

    def repeated(questions: pa.Table) -> pa.Table:
        keys = [unpack(x.as_py()) for x in questions["keys"]]
        twice = np.concatenate([_from_bits(x.as_py(), len(k)) for x, k in zip(questions["more"], keys)])
        order, first, of = runs(np.concatenate(keys))
        again = np.add.reduceat(1 + twice[order].astype(np.int64), first) > 1 if len(first) else np.zeros(0, bool)
        cuts, again = np.cumsum([0, *map(len, keys)]), again[of]
        return pa.table({
            "block": questions["block"], "shard": questions["shard"], "states": questions["extra"],
            "again": pa.array([_bits(again[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()), "n": pa.array(np.diff(cuts)),
        })

    def strip(rows: pa.Table, answers: pa.Table) -> pa.Table:
        starts, states = _Starts(rows["text"], length), joined(answers)
        states = states[starts.segments()[3]]
        single = starts.single(states == MIXED)
        keys = span_hashes(starts.data, single, single + length)
        order = sorting(keys)
        of = np.empty(len(keys), np.int64)
        of[order] = np.cumsum(np.concatenate([[False], keys[order][1:] != keys[order][:-1]])[: len(keys)])
        answers = answers.sort_by("shard")
        again = np.concatenate([_from_bits(x.as_py(), n.as_py()) for x, n in zip(answers["again"], answers["n"])])
        turn = np.zeros(len(starts.data) + 1, np.int32)
        same, hit = states == SAME, single[again[of]]
        for at, by in ((starts.a[same], 1), (starts.b[same] + length, -1), (hit, 1), (hit + length, -1)):
            np.add.at(turn, at, by)
        gone = np.cumsum(turn[:-1], dtype=np.int32) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = starts.offsets[:-1][np.diff(starts.offsets) > 0]
        begins[edges] = gone[edges]

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts.offsets])

        kept = starts.data[~gone]
        ends = np.concatenate([[0], np.cumsum(~gone)])[starts.offsets]
        return pa.table({
            "doc_id": rows["doc_id"], "n_bytes": np.diff(starts.offsets), "n_removed": per_text(gone), "n_spans": per_text(begins),
            "kept": pa.array([kept[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
        })

    schema = "block long, shard int, keys binary, more binary, extra binary"
    answers = B.answer(B.ask(blocks, ask_segments, schema), settle, "block long, shard int, states binary")
    questions = B.ask_again(blocks, answers, ask_strings, schema)
    answers = B.answer(questions, repeated, "block long, shard int, states binary, again binary, n long")
    kind = docs.schema[doc_id].dataType.simpleString()
    return B.finish(blocks, answers, strip, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
