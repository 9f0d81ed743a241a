"""Words of Arrow text columns as numpy arrays.

A task receives its documents in Arrow batches. Splitting and hashing the
words of a whole batch at once keeps Python out of the loop over words. Words
are identified by a 64-bit hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
_HASHED_AT_ONCE = (1 << 20) - 1

_RNG = np.random.default_rng(20240501)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """What each byte of a text counts as: 0 inside separators, else itself (A-Z as a-z if folded).

    A NUL that is no separator counts as 255, which UTF-8 never uses.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if fold_case:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


# Words are runs of anything but space, tab, newline, vertical tab, form feed and return.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
PLAIN = byte_table(BLANKS)
LOWER = byte_table(BLANKS, fold_case=True)


@lru_cache(maxsize=2)
def _powers(size: int) -> np.ndarray:
    steps = np.full(size, _BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SliceHasher:
    """Hashes any slice of one buffer in constant time, through prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        self.powers = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.take(_BYTE_VALUES, data, out=self.sums[1:])
        self.sums[1:] *= self.powers[:len(data)]
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        # The last power of the table aligns every slice to the same exponent. The table's size
        # depends on the buffer, so the aligned exponent must not: undo it with the inverse.
        top = len(self.powers) - 1
        return mix((self.sums[end] - self.sums[start]) * self.powers[top - start] * _inverse_power(top))


@lru_cache(maxsize=64)
def _inverse_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), -exponent, 1 << 64))


def hash_slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hashes of many slices in ascending order, with tables for about a megabyte of the buffer at a time."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        stop = max(i + 1, int(np.searchsorted(end, start[i] + _HASHED_AT_ONCE, "right")))
        first = start[i]
        out[i:stop] = SliceHasher(data[first:end[stop - 1]])(start[i:stop] - first, end[i:stop] - first)
        i = stop
    return out


class Words:
    """Words of several texts: byte range, text number and hash of each, in order."""

    def __init__(self, texts: pa.Array, table: np.ndarray = PLAIN, keys: bool = True):
        raw, bounds = text_bytes(texts)
        self.data = table[raw]
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = self.data != 0
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        # A word also ends where its text does, even if the next text goes on without a blank.
        touching = bounds[(bounds > 0) & (bounds < len(raw))]
        touching = touching[inside[touching] & inside[touching + 1]]
        first[touching] = True
        last[touching] = True
        self.start = np.flatnonzero(first[:-1])
        self.end = np.flatnonzero(last)
        self.offsets = np.searchsorted(self.start, bounds)
        self.counts = np.diff(self.offsets)
        self.bounds = bounds
        if keys:
            self.key = hash_slices(self.data, self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (and the last ends). Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of text; a longer text is a piece of its own."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[row] + limit - size, "right")) - 1
            if stop <= row:
                if held:
                    yield _joined(held)
                    held, size = [], 0
                    continue
                stop = row + 1
            held.append(batch.slice(row, stop - row))
            size += int(bounds[stop] - bounds[row])
            row = stop
            if row < batch.num_rows or size >= limit:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    return held[0] if len(held) == 1 else pa.concat_batches(held)


def run_ends(changed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run, given where a new run starts (the first entry counts as one)."""
    if not len(changed):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(changed)
    if not len(starts) or starts[0]:
        starts = np.concatenate([[0], starts])
    return starts, np.diff(np.append(starts, len(changed)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    if not len(starts):
        return np.zeros(0, np.int64)
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return shift + np.arange(len(shift))


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the ranges."""
    edges = np.bincount(starts, minlength=size + 1)[:size + 1] - np.bincount(starts + lengths, minlength=size + 1)[:size + 1]
    return np.cumsum(edges)[:size] > 0


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray | None = None) -> pa.Array:
    """The given slices of a UTF-8 buffer as strings; those from one place in ``first`` to the next make one string."""
    size = end - start
    bounds = np.append(0, np.cumsum(size))
    offsets = bounds if first is None else bounds[np.append(first, len(start))]
    letters = pa.py_buffer(data[ranges(start, size)].tobytes())
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64).tobytes()), letters)
