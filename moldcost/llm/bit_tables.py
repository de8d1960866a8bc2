"""64-bit keys of terms, and telling tasks which of them are worth counting in a table of fixed size.

A set of keys may grow with the corpus, so it can't be sent to every task.  A ``BitTable`` can: each key sets the
bit that its hash names, whatever the number of keys.  A key without its bit is surely not in the set; one with it
may not be either, so results must be decided by exact counts afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a table: 8 MB.
BITS = 1 << 26
_BUCKET = 1 << 15  # bits that one bitmap of Spark's aggregate holds


def term_keys(langs: pa.Array, terms: pa.Array, lang: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct pairs of ``langs[lang]`` and ``terms[term]``, and each pair's place among them.

    A key is what Spark's ``xxhash64`` makes of the same two strings.
    """
    place, pairs = pd.factorize(lang.astype(np.int64) * len(terms) + term)
    lang, term = np.divmod(pairs, max(len(terms), 1))
    seeds = [xxhash.xxh64_intdigest(name.encode(), 42) for name in langs.to_pylist()]
    found = terms.cast(pa.binary()).take(pa.array(term)).to_pylist()
    return np.fromiter((xxhash.xxh64_intdigest(t, seeds[i]) for t, i in zip(found, lang.tolist())), np.uint64, len(pairs)), place


class BitTable:
    def __init__(self, packed: np.ndarray):
        self.packed = packed

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> BitTable:
        """The table of all 64-bit ``key`` values of ``df``."""
        bit = F.pmod(key, F.lit(BITS))
        buckets = df.select(F.floor(bit / _BUCKET).alias("bucket"), (bit % _BUCKET).alias("bit"))
        packed = np.zeros((BITS // _BUCKET, _BUCKET // 8), np.uint8)
        for bucket, bits in buckets.groupBy("bucket").agg(F.bitmap_construct_agg("bit")).collect():
            packed[bucket] = np.frombuffer(bits, np.uint8)
        return cls(packed.ravel())

    def __bool__(self) -> bool:
        return bool(self.packed.any())

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether the bit of each 64-bit key is set."""
        bit = keys.astype(np.int64) & (BITS - 1)
        return (self.packed[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
