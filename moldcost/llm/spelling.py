"""How likely the spelling of a word is, so that words never seen in training get a probability of their own.

Bytes follow each other with probabilities that depend on the kinds of the two before them; the end of the word is
one more symbol.  The probabilities of all byte strings together, the empty one included, are thus 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_words import bytes_in, split_words, text_parts

WHITE_SPACE = bytes_in("\t-\r ")
_END, _SYMBOLS, _KINDS = 256, 257, 64
#: Kinds that bytes have as context: the start of a word, each small letter, digits, other ASCII, and 32 for the rest.
_KIND = np.full(_SYMBOLS, 2, np.int64)
_KIND[_END] = 0
_KIND[48:58] = 1
_KIND[97:123] = np.arange(3, 29)
_KIND[128:256] = 29 + np.arange(128) % 32
SMOOTHING = 0.05


def _steps(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table cells that spelling the words passes, one per byte and end, and where each word's cells begin."""
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    starts = at[:-1] - at[0] + np.arange(len(words))
    symbols = np.full(at[-1] - at[0] + len(words), _END, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[starts + np.diff(at)] = False
    symbols[inside] = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else 0
    kind = _KIND[symbols]
    before = np.append(0, kind[:-1])  # an end stands before each word
    second = np.append([0, 0], kind[:-2])[:len(kind)]
    second[starts] = 0
    return (second * _KINDS + before) * _SYMBOLS + symbols, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_KINDS * _KINDS * _SYMBOLS, np.int64)
    for part in text_parts(batches, "text"):
        words = split_words(part.column("text"), WHITE_SPACE).strings.unique()
        if len(words):
            total += np.bincount(_steps(words)[0], minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])


class Spelling:
    def __init__(self, counts: np.ndarray):
        """``counts``: how often each symbol follows each two kinds."""
        smoothed = counts.reshape(-1, _SYMBOLS) + SMOOTHING
        self.logs = np.log10(smoothed / smoothed.sum(1, keepdims=True)).astype(np.float32).ravel()

    @classmethod
    def learn(cls, texts: DataFrame) -> Spelling:
        """Learn from the distinct words of the column ``text``; the table has a fixed size."""
        counts = np.zeros(_KINDS * _KINDS * _SYMBOLS)
        found = texts.select("text").mapInArrow(_count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        counts[found["cell"].to_numpy(np.int64)] = found["n"]
        return cls(counts)

    def log10(self, words: pa.Array) -> np.ndarray:
        """log10 of the probability of each word's spelling; ``words`` is a large-string column."""
        if not len(words):
            return np.zeros(0)
        cells, starts = _steps(words)
        return np.add.reduceat(self.logs[cells].astype(np.float64), starts)
