"""Words of many texts at once, found and hashed with numpy on the bytes of an Arrow column.

A word is a longest run of bytes other than ASCII white space (tab to carriage
return, and space), so words never depend on a locale or a Unicode version. The
functions work on a block: the UTF-8 bytes of several texts, one after another,
and the offsets at which they start. Blocks keep memory bounded whatever the
number of rows in an Arrow batch; a single longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
SHINGLE_WORDS = 5

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NEWLINE = 10

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Block:
    """Some texts: row numbers from ``first``, their bytes and ``len(rows) + 1`` offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte spans of the words of a block, and the index of each word's text."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of about ``size`` bytes; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(block: Block, breaks: np.ndarray = SPACE) -> Words:
    """Runs of bytes that are not in ``breaks``; a run never crosses into the next text."""
    inside = ~breaks[block.data]
    edge = np.zeros(len(block.data) + 1, dtype=bool)
    edge[block.offsets] = True
    first, last = edge[:-1].copy(), edge[1:].copy()
    first[1:] |= ~inside[:-1]
    last[:-1] |= ~inside[1:]
    starts = np.flatnonzero(first & inside)
    return Words(starts, np.flatnonzero(last & inside) + 1,
                 np.searchsorted(block.offsets, starts, side="right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_cached: dict[str, np.ndarray] = {}


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes or code points that depends on its content alone."""
    if len(_cached.get("up", ())) <= len(data):
        size = max(len(data), BLOCK_BYTES) + 1
        _cached.update(up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data.astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * _cached["up"][:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _cached["down"][starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, text: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words inside one text, and the index of their first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * _BASE + hashes[i:i + count]
    whole = np.flatnonzero(text[:count] == text[length - 1:])
    return mix(total[whole]), whole
