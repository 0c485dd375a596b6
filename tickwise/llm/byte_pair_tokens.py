"""Byte-level BPE encoding and decoding over a shared dictionary of words.

A text is split into pre-tokens ("words") by the tokenizer's pattern, and a
word's ids never depend on its neighbours.  So each block of documents sends
its distinct words to the shard of their hash; the shard encodes each word of
the corpus once; the ids go back to the blocks, where they are laid out in
the words' positions.  Decoding looks every id up in the token-byte table,
whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import blocks as B
from tickwise.llm.arrays import ragged, row_slices, runs, span_hashes, text_bytes

# The split pattern that the byte-pair vocabularies were trained with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Text in one block; a block's words, their places and ids take many times that.
BLOCK_BYTES = 5 << 20


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its id a line."""
    with open(path, "rb") as file:
        return file.read()


@cache
def _table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines()) if token}


@cache
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    """Encodes a whole string as one word."""
    return tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=_table(ranks), special_tokens={})


class _Classes:
    """The encoding library's class of each character: 0 white space, 1 letter,
    2 digit, 3 other.  Asked once for every character that texts hold."""

    def __init__(self) -> None:
        one_byte = {bytes([x]): x for x in range(256)}
        self.encoders = [
            tiktoken.Encoding("class", pat_str=x, mergeable_ranks=one_byte, special_tokens={}).encode_ordinary
            for x in (r"\s", r"\p{L}", r"\p{N}")
        ]
        self.table = np.full(0x110000, 255, np.uint8)

    def of(self, points: np.ndarray) -> np.ndarray:
        found = self.table[points]
        if (found == 255).any():
            for x in np.unique(points[found == 255]).tolist():
                self.table[x] = next((k for k, encode in enumerate(self.encoders) if encode(chr(x))), 3)
            found = self.table[points]
        return found


@cache
def _classes() -> _Classes:
    return _Classes()


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte position at which each pre-token of the split pattern begins.

    The rules of ``SPLIT`` for whole arrays: a run of letters, of digits or of
    other signs is a word and takes along one space before it; of other white
    space before a word the last character stands alone; a contraction such as
    ``'re`` is split off where no other sign or space comes before it.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    if not len(at):
        return at
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = _classes().of(points)
    top = np.zeros(len(at) + 1, bool)
    top[np.searchsorted(at, offsets)] = True
    change = top[:-1].copy()
    change[1:] |= kind[1:] != kind[:-1]
    space = points == 0x20
    after_space = np.zeros(len(at), bool)
    after_space[1:] = space[:-1]
    after_space &= ~top[:-1]
    starts = change & ~(after_space & (kind > 0))
    # the last white space before a word
    starts[:-1] |= (kind[:-1] == 0) & (kind[1:] > 0) & ~top[1:-1]
    # contractions
    quotes = np.flatnonzero(starts & (points == ord("'")))
    padded = np.concatenate([np.where(top[:-1], 0, points), np.zeros(2, np.uint32)])
    for ending in CONTRACTIONS:
        fits = np.ones(len(quotes), bool)
        for k, letter in enumerate(ending, 1):
            fits &= padded[np.minimum(quotes + k, len(at))] == ord(letter)
        found = quotes[fits]
        after = found + 1 + len(ending)
        starts[found + 1] = False
        after = after[after < len(at)]
        starts[after[(kind[after] == 1)]] = True
    return at[starts]


def _numbered(texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """The block's distinct words by hash, and the number of each word in turn.

    Gives the words' hashes, the places of one copy of each in the texts'
    bytes and their lengths, the numbers, and where each text's words begin
    among them.  A few texts are split at a time, so that what this takes
    beside its result does not grow with the block.
    """
    data, offsets = text_bytes(texts)
    nothing = np.zeros(0, np.int64)
    hashes, places, lengths, numbers, counts = [nothing.view(np.uint64)], [nothing], [nothing], [], [np.zeros(1, np.int64)]
    for x in row_slices(offsets):
        part, rows = data[offsets[x.start] : offsets[x.stop]], offsets[x.start : x.stop + 1] - offsets[x.start]
        starts = word_starts(part, rows)
        ends = np.append(starts, len(part))[1:]
        found = span_hashes(part, starts, ends)
        order, first, of = runs(found)
        lead = order[first]
        hashes.append(found[lead])
        places.append(starts[lead] + offsets[x.start])
        lengths.append((ends - starts)[lead])
        numbers.append(of.astype(np.int32))
        counts.append(np.diff(np.searchsorted(starts, rows)))
    before = np.cumsum([len(x) for x in hashes])
    found = np.concatenate(hashes)
    order, first, of = runs(found)
    lead, of = order[first], of.astype(np.int32)
    numbers = np.concatenate([nothing.astype(np.int32), *(of[x + at] for x, at in zip(numbers, before))])
    return found[lead], np.concatenate(places)[lead], np.concatenate(lengths)[lead], numbers, np.cumsum(np.concatenate(counts))


def _squeezed(values: np.ndarray) -> bytes:
    return np.int64(values.nbytes).tobytes() + pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _opened(squeezed: bytes, kind: type) -> np.ndarray:
    size = int(np.frombuffer(squeezed[:8], np.int64)[0])
    return np.frombuffer(pa.decompress(squeezed[8:], decompressed_size=size, codec="zstd", asbytes=True), kind)


def encode(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_tokens, ids): the token ids of each document.

    ``ids`` holds little-endian unsigned 32-bit integers, the layout of
    training shards.  Special tokens are ordinary text.  A null or empty text
    has no tokens; repeated rows and ids each give their own row; other
    columns of ``docs`` are ignored.  Smaller blocks take less memory and
    exchange more, as a word travels once for each block that holds it.
    """
    shards = B.shards_for(docs)
    blocks = B.packed(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), block_bytes)

    def distinct(rows: pa.Table) -> pa.Table:
        data, _ = text_bytes(rows["text"])
        hashes, places, lengths, *_ = _numbered(rows["text"])
        cuts = B.shard_bounds(hashes, shards)
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return pa.table({
            "shard": pa.array(range(shards), pa.int32()),
            "words": pa.array([_squeezed(ragged(data, places[x], lengths[x])) for x in parts], pa.binary()),
            "lengths": pa.array([_squeezed(lengths[x].astype(np.uint32)) for x in parts], pa.binary()),
        })

    def encode_once(questions: pa.Table) -> pa.Table:
        table, encoder = _table(ranks), _encoder(ranks).encode_ordinary
        number: dict[bytes, int] = defaultdict(count().__next__)
        pieces = []
        for words, lengths in zip(questions["words"], questions["lengths"]):
            data = _opened(words.as_py(), np.uint8).tobytes()
            ends = np.cumsum(_opened(lengths.as_py(), np.uint32), dtype=np.int64).tolist()
            pieces.append(np.fromiter((number[data[a:b]] for a, b in zip([0, *ends], ends)), np.int64, len(ends)))
        ids = [[table[x]] if x in table else encoder(x.decode()) for x in number]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((y for x in ids for y in x), np.uint32, int(lengths.sum()))
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "block": questions["block"],
            "shard": questions["shard"],
            "ids": pa.array([_squeezed(ragged(flat, starts[x], lengths[x])) for x in pieces], pa.binary()),
            "lengths": pa.array([_squeezed(lengths[x].astype(np.uint32)) for x in pieces], pa.binary()),
        })

    def lay_out(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        *_, numbers, bounds = _numbered(rows["text"])
        flat = np.concatenate([_opened(x.as_py(), np.uint32) for x in answers["ids"]])
        lengths = np.concatenate([_opened(x.as_py(), np.uint32) for x in answers["lengths"]]).astype(np.int64)
        starts, out, n_tokens = np.cumsum(lengths) - lengths, [], []
        for a, b in zip(bounds, bounds[1:]):
            ids = ragged(flat, starts[numbers[a:b]], lengths[numbers[a:b]])
            out.append(ids.astype("<u4", copy=False).tobytes())
            n_tokens.append(len(ids))
        return pa.table({"doc_id": rows["doc_id"], "n_tokens": pa.array(n_tokens, pa.int64()), "ids": pa.array(out, pa.binary())})

    kind = docs.schema[doc_id].dataType.simpleString()
    questions = B.ask(blocks, distinct, "block long, shard int, words binary, lengths binary")
    answers = B.answer(questions, encode_once, "block long, shard int, ids binary, lengths binary")
    return B.finish(blocks, answers, lay_out, f"doc_id {kind}, n_tokens long, ids binary")


def decode(tokens: DataFrame, ranks: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its ids stand for; null ids give null."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(ranks)
        lengths, starts = np.zeros(max(table.values()) + 1, np.int64), np.zeros(max(table.values()) + 1, np.int64)
        numbers = np.fromiter(table.values(), np.int64)
        lengths[numbers] = sizes = np.fromiter(map(len, table), np.int64)
        starts[numbers] = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(table), np.uint8)
        for batch in batches:
            out = []
            for x in batch.column(ids):
                numbers = np.frombuffer(x.as_py() or b"", "<u4")
                out.append(ragged(data, starts[numbers], lengths[numbers]).tobytes() if x.is_valid else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, into])

    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in tokens.schema)
    return tokens.mapInArrow(look_up, f"{schema}, `{into}` binary")
