"""Words of many texts at once, as numpy arrays over Arrow's bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about so many bytes, which bounds memory; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Words are letters and digits, ASCII letters in either case; bytes from 128 on belong to other letters.
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_IN_WORD = np.zeros(256, dtype=bool)
for _range in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _IN_WORD[slice(*_range)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Consecutive texts: ``rows`` says which; text i has bytes offsets[i] to offsets[i + 1] of ``data``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[Block]:
    """Cut a column of texts into blocks; NULL is an empty text."""
    column = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "").cast(pa.large_string())
    if not len(column):
        return
    _, ends, body = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield Block(slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_UP, _DOWN = _powers(_BASE, 2 * BLOCK_BYTES), _powers(_INVERSE, 2 * BLOCK_BYTES)


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of each word, and the words' offsets: text i has words offsets[i] to offsets[i + 1].

    A word's hash is a polynomial in its bytes, taken as a difference of running sums.
    """
    n = len(block.data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(block.offsets), np.int64)
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_INVERSE, n))
    inside = _IN_WORD[block.data]
    begins = np.empty(n + 1, dtype=bool)
    begins[1:n] = inside[1:] & ~inside[:-1]
    begins[0], begins[n] = inside[0], False
    edge = block.offsets[:-1][block.offsets[:-1] < n]
    begins[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    ends = np.empty(n + 1, dtype=bool)
    ends[1:n] = inside[:-1] & (~inside[1:] | begins[1:n])
    ends[0], ends[n] = False, inside[-1]
    stops = np.flatnonzero(ends)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_LOWER[block.data] * up[:n], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts]), starts, np.searchsorted(starts, block.offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row; of all words together if there are fewer, of none if there are none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:len(hashes) - size + 1 + i]
    return mix(total)
