"""Array views of text columns for the operators that run inside Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13, so words can be
found in UTF-8 without decoding it. Words and runs of words are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first, done = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(first, last - first)
            first, done = last, int(ends[last - 1])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (with the end appended); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8, offsets[-1] - offsets[0], offsets[0]) if data and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def byte_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SPACES = byte_table(b" \t\n\v\f\r")


def word_spans(data: np.ndarray, rows: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word. ``rows`` is where rows begin; ``gaps`` marks the bytes between words."""
    inside = np.empty(len(data) + 1, bool)
    np.logical_not(gaps[data], out=inside[:-1])
    inside[-1] = False
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = rows[:-1]
    starts[cuts] = inside[cuts]
    ends[:-1] &= ~inside[1:]
    ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(rows, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _sized_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(1 << 20, 1 << (size + 1).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256)
    if lower:
        codes[65:91] += 32
    return mix((codes + 1).astype(np.uint64) * np.uint64(_BASE))


_EXACT, _LOWER = _byte_values(False), _byte_values(True)


def span_fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``values[start:end]``, equal for equal contents wherever they stand."""
    powers, inverse = _sized_powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Fingerprints of words; with ``lower``, A-Z count as a-z."""
    return span_fingerprints((_LOWER if lower else _EXACT)[data], starts, ends)


def hash_of(word: bytes, lower: bool = False) -> int:
    """The fingerprint of one word, as :func:`word_fingerprints` gives it."""
    data = np.frombuffer(word, np.uint8)
    return int(word_fingerprints(data, np.array([0]), np.array([len(data)]), lower)[0])


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
