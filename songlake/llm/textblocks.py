"""Words of many texts at once, as arrays.

A block is a run of consecutive texts held as one byte buffer. Words are found and hashed for
the whole block with array operations, so the cost per word does not depend on Python loops.
A word is a run of bytes other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


@dataclass
class Block:
    """Texts ``first`` to ``first + len(offsets) - 2`` of a column, as one UTF-8 buffer."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte spans of a block's words; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``max_bytes`` (one longer text is one block).
    A NULL text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
        to = min(to, len(column))
        yield Block(at, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (((data - np.uint8(65)) < 26).view(np.uint8) << 5)


def find_words(block: Block) -> Words:
    """Where each word of the block starts and ends."""
    data = block.data
    inside = ((data - np.uint8(9)) > 4) & (data != 32)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection of 64-bit values)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power(base: np.uint64, count: int) -> np.ndarray:
    known = _powers.get(str(base))
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES * 5 // 4), base, np.uint64)
        known[0] = 1
        known = _powers[str(base)] = np.cumprod(known, dtype=np.uint64)
    return known[:count]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit codes: equal spans have equal hashes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_STEP, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_UNSTEP, len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte."""
    return _BYTE_CODES[data]


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hashes(_BYTE_CODES[data], words.starts, words.ends)
