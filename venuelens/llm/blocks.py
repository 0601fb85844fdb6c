"""Vectorised words and hashes over blocks of UTF-8 texts.

An Arrow batch is cut into blocks of about a megabyte.  A block is one byte
array with document bounds; words are found with byte classes and hashed with
prefix sums, so that no Python code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Byte classes.  A byte of a multi-byte character always counts as part of a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)]] = True

#: A-Z mapped to a-z, everything else to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: One random-looking value per byte; in the second table equal for both cases of a letter.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
CASELESS = EXACT[LOWER]
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        while len(cls.up) < size:
            n = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, n, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_INVERSE, n, 1 << 64))])
        return cls.up, cls.down


@dataclass
class Block:
    """Some whole documents of a batch: rows ``first`` to ``last`` and their bytes."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes()


@dataclass
class Words:
    """Words of a block: byte starts and ends, hashes, and each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``size`` bytes; a document is never cut, null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = CASELESS
) -> np.ndarray:
    """64-bit hashes of byte spans, blind to the case of A-Z by default."""
    up, down = _Powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def find_words(block: Block, inside: np.ndarray) -> Words:
    """Maximal runs of bytes whose class is ``inside``; a word never crosses documents."""
    mask = inside[block.data]
    size = len(mask)
    edge = np.zeros(size + 1, dtype=bool)
    edge[block.bounds] = True
    start, end = mask.copy(), mask.copy()
    if size:
        start[1:] &= ~mask[:-1] | edge[1:size]
        end[:-1] &= ~mask[1:] | edge[1:size]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(starts, ends, span_hashes(block.data, starts, ends), np.searchsorted(starts, block.bounds))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ``size - 1`` positions have none."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``starts``, one range after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total)


def spread(block_sums: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per-document sums of values that lie one after the other, empty documents included."""
    total = np.concatenate([np.zeros(1, dtype=block_sums.dtype), np.cumsum(block_sums)])
    return total[first[1:]] - total[first[:-1]]
