"""Texts of Arrow columns as numpy arrays, cut into spans and hashed without a loop per row.

Tasks that read whole texts spend their time on bytes.  These helpers keep a
batch of texts as one byte array with row bounds, so that finding words,
hashing them and combining them are a few array operations a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once: small enough for the processor's caches.
CHUNK_BYTES = 1 << 20

# Spans are hashed as polynomials in a fixed base modulo a prime.  Two different spans of n bytes
# have the same hash for at most n of all 2 ** 61 bases, whatever they consist of.
_PRIME = np.uint64((1 << 61) - 1)
_BASE = 0x0D1CE5B7A3F9642B
_INVERSE = pow(_BASE, -1, int(_PRIME))
_LOW_31, _LOW_30 = np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)
_30, _31, _61 = np.uint64(30), np.uint64(31), np.uint64(61)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, or of one longer row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                         .to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the rows' bounds in them; a null is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return values[bounds[0]:bounds[-1]], bounds - bounds[0]


def _reduced(x: np.ndarray) -> np.ndarray:
    """64-bit numbers modulo the prime."""
    x = (x & _PRIME) + (x >> _61)
    return np.where(x >= _PRIME, x - _PRIME, x)


def _times_2_31(x: np.ndarray) -> np.ndarray:
    """A number below 2 ** 62 equal to ``x * 2 ** 31`` modulo the prime, for ``x`` below 2 ** 62."""
    return ((x & _LOW_30) << _31) + (x >> _30)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The products of two arrays modulo the prime, from halves of 31 bits."""
    a_high, a_low, b_high, b_low = a >> _31, a & _LOW_31, b >> _31, b & _LOW_31
    return _reduced(np.uint64(2) * (a_high * b_high) + _times_2_31(a_high * b_low + a_low * b_high) + a_low * b_low)


def _power(base: int, n: int, start: int = 0) -> np.ndarray:
    """``n`` powers of ``base`` modulo the prime, from that of ``start`` on; the first ones are kept."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, _product(known, _single_power(base, len(known)))])
    _powers[base] = known
    return _product(known[:n], _single_power(base, start)) if start else known[:n]


def _single_power(base: int, exponent: int) -> np.ndarray:
    return np.array([pow(base, exponent, int(_PRIME))], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, from running sums over all bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    for at in range(0, len(data), CHUNK_BYTES):  # longer sums could exceed 64 bits
        value = data[at:at + CHUNK_BYTES].astype(np.uint64) + np.uint64(1)
        power = _power(_BASE, len(value), at)
        high, low = np.cumsum(value * (power >> _31)), np.cumsum(value * (power & _LOW_31))
        sums[at + 1:at + 1 + len(value)] = _reduced(_times_2_31(high) + low + sums[at])
    chunk, place = np.divmod(starts, CHUNK_BYTES)
    back = _power(_INVERSE, min(len(data) + 1, CHUNK_BYTES))[place]
    if len(data) >= CHUNK_BYTES:
        steps = [_single_power(_INVERSE, at) for at in range(0, len(data) + 1, CHUNK_BYTES)]
        back = _product(back, np.concatenate(steps)[chunk])
    return mix(_product(_reduced(sums[ends] + (_PRIME - sums[starts])), back))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than ASCII white space, and each row's first run."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    # a row may end in a word and the next begin with one
    inner = bounds[1:-1]
    joined = inner[solid[inner] & solid[inner + 1]]
    starts[joined] = True
    ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, bounds)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all items of the given ranges, range after range."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def list_column(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Ranges of ``values`` as one Arrow list a row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
