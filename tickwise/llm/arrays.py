"""Vectorised text kernels: word spans, span hashes, rolling hashes, packing.

All work on whole columns of UTF-8 text held as one byte array with row
offsets.  Hashes are 64-bit polynomials with wrapping arithmetic over random
byte values, followed by a bijective mix; two different spans share a hash
with a chance of about one in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
MASK = (1 << 64) - 1

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the offset of each row; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int = 1 << 18) -> Iterator[slice]:
    """Successive rows with at most ``most`` bytes together, or a single row."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield slice(at, end)
        at = end


def integers(column: pa.ChunkedArray | pa.Array, null: int) -> np.ndarray:
    return np.asarray(pc.fill_null(column.cast(pa.int64()), null))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-white-space bytes, and each row's first word."""
    inside = ~WHITESPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each character in 16 bits, and each row's first one.

    A-Z are lower-cased, digits become 0 and white space a blank; characters
    beyond the basic plane keep their low bits.
    """
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[ord("0") : ord("9") + 1] = ord("0")
    table[0x09:0x0E] = ord(" ")
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    points = np.frombuffer(table[data].tobytes().decode().encode("utf-32-le"), np.uint32)
    return points.astype(np.uint64) & np.uint64(0xFFFF), lead[offsets]


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base, of its inverse, and a random value for each byte."""
    rows = np.full((2, SEGMENT + 1), 1, np.uint64)
    rows[0, 1:], rows[1, 1:] = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    powers = np.cumprod(rows, axis=1)
    return powers[0], powers[1], np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole word; one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; starts and ends must both be in ascending order.

    Bytes are taken a segment at a time, so the working memory does not grow
    with the text.
    """
    powers, inverse, values = _powers()
    first, last, back = (np.zeros(len(starts), np.uint64) for _ in range(3))
    carry, scale, unscale = np.zeros(1, np.uint64), 1, 1
    for at in range(0, max(len(data), 1), SEGMENT):
        piece = values[data[at : at + SEGMENT]]
        piece *= powers[: len(piece)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece, dtype=np.uint64)])
        sums *= np.uint64(scale)
        sums += carry
        final = at + SEGMENT >= len(data)
        for positions, out in ((starts, first), (ends, last)):
            a, b = np.searchsorted(positions, [at, len(data) + 1 if final else at + SEGMENT])
            out[a:b] = sums[positions[a:b] - at]
            if out is first:
                back[a:b] = inverse[positions[a:b] - at] * np.uint64(unscale)
        carry = sums[-1:]
        scale = scale * int(powers[SEGMENT]) & MASK
        unscale = unscale * int(inverse[SEGMENT]) & MASK
    return mix((last - first) * back + (ends - starts).astype(np.uint64))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, built by doubling."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    n, done, out, span, power = len(values) - width + 1, 0, None, 1, values
    while True:
        if width & span:
            part = power[done : done + n]
            out = part.copy() if out is None else out * np.uint64(pow(BASE, span, 1 << 64)) + part
            done += span
        if done == width:
            return mix(out)
        power = power[:-span] * np.uint64(pow(BASE, span, 1 << 64)) + power[span:]
        span *= 2


def whole_windows(bounds: np.ndarray, width: int) -> np.ndarray:
    """True for each window start whose run of ``width`` values stays in one row.

    ``bounds`` holds each row's first value and, last, their number.
    """
    n = max(0, int(bounds[-1]) - width + 1)
    turn = np.zeros(int(bounds[-1]) + 1, np.int32)
    ends = bounds[1:]
    np.add.at(turn, np.maximum(ends - width + 1, bounds[:-1]), 1)
    np.add.at(turn, ends, -1)
    return np.cumsum(turn[:n]) == 0


def covered(flags: np.ndarray, width: int, length: int) -> np.ndarray:
    """True for each of ``length`` values inside a flagged window of ``width``."""
    turn = np.zeros(length + 1, np.int32)
    at = np.flatnonzero(flags)
    turn[at] += 1
    turn[at + width] -= 1
    return np.cumsum(turn[:length]) > 0


def pack(values: np.ndarray, low: int = 0) -> bytes:
    """Sorted 64-bit values byte plane by byte plane, which compresses well.

    The ``low`` lowest bytes of each value are left out.
    """
    return np.ascontiguousarray(values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, low:].T).tobytes()


def unpack(packed: bytes, low: int = 0) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8 - low, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, low:] = planes.T
    return out.view("<u8").ravel()


def sorting(keys: np.ndarray) -> np.ndarray:
    """The order that sorts 64-bit keys, equal ones by position.

    Sorting plain integers is several times faster than sorting an index, so
    each position replaces its key's low bits.  Where those bits mattered the
    result shows it, and the index is sorted after all.
    """
    bits = np.uint64(max(1, len(keys).bit_length()))
    order = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = keys[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(keys, kind="stable")


def _run_starts(ordered: np.ndarray) -> np.ndarray:
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return first


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in ascending order."""
    ordered = np.sort(keys)
    return ordered[_run_starts(ordered)]


def one_of_each(keys: np.ndarray) -> np.ndarray:
    """The first place of each different 64-bit key, in the keys' order."""
    order = sorting(keys)
    return order[_run_starts(keys[order])]


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorting order, first place of each run of equal keys, run of each entry."""
    order = sorting(keys)
    first = _run_starts(keys[order])
    of = np.empty(len(keys), np.int64)
    of[order] = np.cumsum(first) - 1
    return order, np.flatnonzero(first), of


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` that begin at ``starts``, end to end."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]
