"""Vectorised 64-bit hashes of words, shingles and byte strings over Arrow text columns.

A byte string hashes to a polynomial in an odd base modulo 2**64 over random byte values, so
the hash of any substring comes from two prefix sums. The constants are fixed: every worker
of every run gives the same hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C13
SPACES = b" \t\n\x0b\x0c\r"
MAX_SLICE_BYTES = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def sequence(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=U) + U(seed << 32)) * U(0x9E3779B97F4A7C15))


BYTE_VALUES = sequence(256, 1) | U(1)
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32
IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACES, np.uint8))
#: ASCII characters other than letters and digits, white space included.
IS_MARK = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])

_powers: list[np.ndarray] = [np.ones(1, U), np.ones(1, U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, MAX_SLICE_BYTES + 1)
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            p = np.full(size, base, U)
            p[0] = 1
            _powers[k] = np.cumprod(p, dtype=U)
    return _powers[0], _powers[1]


@dataclass
class Texts:
    """The UTF-8 bytes of consecutive rows: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = MAX_SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``limit`` bytes; a longer text stays whole. Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield Texts(start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


@dataclass
class Words:
    """Words of some rows: their hashes, byte starts and ends, and per row the first word's index."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(texts: Texts, between: np.ndarray = IS_SPACE) -> Words:
    """Split at the bytes marked in ``between``, by default ASCII white space, and hash each word with A-Z lower-cased."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U), none, none, np.zeros(len(offsets), np.int64))
    solid = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~cut[:-1]
    after = np.concatenate((solid[1:], [False])) & ~cut[1:]
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    p, inverse = powers(len(data) + 1)
    if len(starts):
        hashes = mix(np.add.reduceat(np.where(solid, BYTE_VALUES[FOLD[data]], U(0)) * p[: len(data)], starts) * inverse[starts])
    else:
        hashes = np.zeros(0, U)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` word hashes; a shorter text is one shingle, an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    factors = sequence(size, 2) | U(1)
    total = hashes[: len(hashes) - size + 1] * factors[0]
    for k in range(1, size):
        total = total + hashes[k : len(hashes) - size + 1 + k] * factors[k]
    return mix(total + U(size))


def signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)
