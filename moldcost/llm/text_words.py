"""Vectorised splitting of Arrow text columns into words that stay strings.

Texts are worked on a few megabytes at a time, whatever the size of the batches Spark sends, so a task's
memory does not depend on how long the texts are; only a longer single text makes a larger part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once.
PART_BYTES = 1 << 23

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def bytes_in(ranges: str) -> np.ndarray:
    r"""Table over all bytes of those in character ranges, written as in ``"\x00-\x20:"``."""
    table, codes, i = np.zeros(256, bool), ranges.encode("latin-1"), 0
    while i < len(codes):
        last = i + 2 if codes[i + 1:i + 2] == b"-" and i + 2 < len(codes) else i
        table[codes[i]:codes[last] + 1] = True
        i = last + 1
    return table


def text_parts(batches: Iterator[pa.RecordBatch], text: str, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``part_bytes`` together; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        filled = batch.column(at).cast(pa.large_string()).fill_null("")
        batch = pa.RecordBatch.from_arrays([filled if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names)
        ends = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset + 1:filled.offset + len(filled) + 1] if len(filled) else np.zeros(0)
        row = 0
        while row < batch.num_rows:
            start = ends[row - 1] if row else 0
            last = max(row + 1, int(np.searchsorted(ends, start + part_bytes, side="right")))
            yield batch.slice(row, last - row)
            row = last


class Words(NamedTuple):
    """All words of consecutive texts."""

    strings: pa.Array
    #: The text that each word is from, by its place among the texts.
    rows: np.ndarray
    #: Whether a word continues the phrase of the word before it.
    joined: np.ndarray


def split_words(texts: pa.Array, gaps: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Lower-case A-Z and cut texts at the bytes in ``gaps``, which must be ASCII.

    Those of them that are also in ``breaks`` end a phrase as well as a word, as the end of a text does.
    ``texts`` is a large-string column without nulls.
    """
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return Words(pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, bool))
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    part = _LOWER[np.frombuffer(data, np.uint8)[at[0]:at[-1]]]
    at = at - at[0]
    inside = np.zeros(len(part) + 2, bool)  # a gap on either side
    np.logical_not(gaps[part], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    cuts = at[(at > 0) & (at < len(part))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # a word ends one text and another starts the next
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    rows = np.searchsorted(at, starts, side="right") - 1
    lengths = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=lengths[1:])
    strings = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(part[inside[1:-1]])])
    joined = np.zeros(len(starts), bool)
    if len(starts):
        joined[1:] = rows[1:] == rows[:-1]
        if breaks is not None:
            broken = np.flatnonzero(breaks[part])
            joined[1:] &= np.searchsorted(broken, starts[1:]) == np.searchsorted(broken, starts[:-1])
    return Words(strings, rows, joined)
