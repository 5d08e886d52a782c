"""Words of whole texts and their 64-bit hashes, a slice of a batch at a time.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Hashing works on the UTF-8 bytes of many texts at once; memory is bounded by `SLICE_BYTES`
or, for a longer text, by that text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finalizer); one-to-one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
        if size > SLICE_BYTES + 1:  # a very long text: do not keep its tables
            kept, _powers = _powers, (np.ones(1, dtype=np.uint64),) * 2
            return kept
    return _powers


class Words(NamedTuple):
    """Words of several texts: `offsets[i]:offsets[i + 1]` are those of text i."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: Sequence[bytes]) -> Words:
    """Find and hash the words of some texts. Equal words have equal hashes in any batch."""
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
    starts, ends = edge[::2], edge[1::2]
    power, inverse = _power_tables(len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into smaller ones, so that only a few texts at a time are Python objects."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def by_size(batches: Iterator[pa.RecordBatch], text_col: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of at most `size` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy().astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + size, "right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of about `SLICE_BYTES`, with the position of each run; null is empty."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if run and size + len(raw) > SLICE_BYTES:
            yield first, run
            first, size, run = i, 0, []
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield first, run


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive words (one for each start)."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    factor = 1
    for k in range(n):
        out += hashes[k : len(hashes) - n + 1 + k] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(out)
