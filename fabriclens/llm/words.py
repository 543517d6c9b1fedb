"""Hashing of words and word runs for whole Arrow batches at a time.

Tasks receive text columns as Arrow arrays, whose bytes lie in one buffer.
Words are found and hashed with a few vectorised passes over that buffer, so
no Python object is made per word. Hashes have 64 bits: among ``n`` different
values a collision is expected about ``n * n / 2**65`` times.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The word pattern in the syntax of Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(
    1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each run, from one running sum.

    Equal runs have equal hashes wherever they stand.
    """
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray = _BYTE_CODES, block: int = 1 << 19) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and don't overlap.

    Works through blocks of whole spans, so memory stays at a few times
    ``block`` however long the buffer is.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + block, "right")))
        part = codes[data[base:ends[to - 1]]]
        out[at:to] = run_hashes(part, starts[at:to] - base, ends[at:to] - base)
        at = to
    return out


class Words(NamedTuple):
    """Words of a slice of documents: document ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts (with the end of the last)."""
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = int(offsets[0]) if len(offsets) else 0
    return raw[low:int(offsets[-1])] if len(offsets) else raw, offsets.astype(np.int64) - low


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z to a-z first. Null: no words."""
    data, offsets = text_bytes(column)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(data, starts, ends, _LOWER_CODES if lower else _BYTE_CODES)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``most_bytes`` (one text at least)."""
    for batch in batches:
        if not len(batch):
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
