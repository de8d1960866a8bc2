"""Vectorised word splitting and hashing of Arrow text columns.

Texts are cut into words on the UTF-8 bytes with numpy: every word becomes a 64-bit hash,
so a task works on flat integer arrays instead of Python strings.  Two words share a hash
with a chance of about 2**-64 per pair.  Nulls and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once, so that arrays stay in cache; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 19
_SLICE = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20_231).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Everything but ASCII white space.
NON_SPACE = ~_byte_class((0x09, 0x0D), (0x20, 0x20))
#: ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = _byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class WordBlock(NamedTuple):
    """The words of consecutive rows: row ``first_row + i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = _powers(_BASE, _SLICE)
_INVERSES = _powers(pow(_BASE, -1, 2**64), _SLICE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word from running sums, a slice of the bytes at a time."""
    out = np.empty(len(starts), np.uint64)
    powers, inverses = _POWERS, _INVERSES
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SLICE, side="right")))
        a, b = starts[i], ends[j - 1]
        if b - a > len(powers):  # one word longer than a slice
            powers, inverses = _powers(_BASE, b - a), _powers(pow(_BASE, -1, 2**64), b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[a:b]] * powers[:b - a], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * inverses[starts[i:j] - a]
        i = j
    return mix(out)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and the data buffer; nulls become empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return at.astype(np.int64), np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def word_blocks(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = True,
                block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Cut a text column into blocks of about ``block_bytes`` and split each into hashed words.

    A word is a maximal run of the bytes in ``word_bytes``; ``lower`` folds A-Z to a-z first.
    """
    offsets, data = _text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        at = offsets[row:last + 1] - offsets[row]
        part = data[offsets[row]:offsets[last]]
        part = _LOWER[part] if lower else part
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = word_bytes[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = inside[:-1]
        cuts = at[(at > 0) & (at < len(part))]
        joined = cuts[inside[cuts] & before[cuts]]  # a word ends one text and another starts the next
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(~inside & before)
        if len(joined):
            joined = np.unique(joined)
            starts, ends = np.sort(np.append(starts, joined)), np.sort(np.append(ends, joined))
        yield WordBlock(row, np.searchsorted(starts, at), _hash_words(part, starts, ends))
        row = last


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; rows are not told apart."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * np.uint64(_BASE) + words[j:j + n]
    return mix(out + np.uint64(length))


def starts_within(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions from which ``length`` words lie in the same row."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Lookup:
    """Finds the place of 64-bit hashes in a sorted array through an index on their first bits."""

    def __init__(self, keys: np.ndarray):
        bits = max(1, int(len(keys)).bit_length() + 1)
        self.keys, self.shift = keys, np.uint64(64 - bits)
        slots = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.first = np.append(np.searchsorted(keys, slots), len(keys)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted hash, or -1."""
        slot = (wanted >> self.shift).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        out = np.full(len(wanted), -1, np.int32)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            place = at[open_]
            hit = self.keys[place] == wanted[open_]
            out[open_[hit]] = place[hit]
            open_ = open_[~hit]
            at[open_] += 1
            open_ = open_[at[open_] < end[open_]]
        return out
