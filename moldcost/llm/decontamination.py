"""Finding benchmark text in training documents with suffix arrays.

Documents are worked on in shards of a few megabytes.  Each shard gets a suffix array over
its words, and every suffix of every benchmark item is looked up in it by binary search,
which yields the verbatim matches and where they are.  The array is sparse: it holds the
suffixes whose first words also start some benchmark window, since no other suffix can match.

A window is ``WINDOW`` consecutive words of an item, or the whole of a shorter item.
Matches of neighbouring windows are joined, so a match is as long as the shared passage.
Words are runs of letters and digits, in lower case; a null or empty text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import ALPHANUMERIC, gram_hashes, starts_within, word_blocks

WINDOW = 13
#: Benchmark words searched in one pass over a shard; a larger benchmark takes more passes.
WORDS_PER_PASS = 2_000_000
#: Percentage of a document's words in matches from which it counts as contaminated.
CONTAMINATED_PERCENT = 5

_FILTER_BITS = 22

MATCH = T.ArrayType(T.StructType([T.StructField("item", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("words", T.IntegerType())]))


class Suffixes(NamedTuple):
    """Benchmark suffixes that start a window, as hashed words."""

    items: list[str | None]
    words: np.ndarray
    at: np.ndarray
    item: np.ndarray
    length: np.ndarray


def _suffixes(items: list[str | None], texts: list[str | None], window: int) -> Suffixes:
    blocks = list(word_blocks(pa.array(texts, pa.string()), ALPHANUMERIC, block_bytes=1 << 62))
    words, bounds = (blocks[0].hashes, blocks[0].bounds) if blocks else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
    counts = np.diff(bounds)
    length = np.minimum(counts, window)
    windows = np.where(counts > 0, counts - length + 1, 0)
    item = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + bounds[:-1][item]
    return Suffixes(items, words, at, item, length[item])


def benchmark_passes(benchmark: DataFrame, item_id: str, text: str, window: int = WINDOW,
                     words_per_pass: int = WORDS_PER_PASS) -> Iterator[Suffixes]:
    """Read the benchmark in parts of bounded size, each ready to be searched for."""
    items, texts, held = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "") // 2 + 1
        if held >= words_per_pass:
            yield _suffixes(items, texts, window)
            items, texts, held = [], [], 0
    if items:
        yield _suffixes(items, texts, window)


def _suffix_array(words: np.ndarray, ends: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes starting at ``at`` in order of their first ``depth`` words, with those words as columns.

    ``ends`` is where each suffix's document stops; past it a suffix has zeros.
    """
    columns = np.zeros((depth, len(at)), np.uint64)
    for j in range(depth):
        inside = at + j < ends
        columns[j, inside] = words[at[inside] + j]
    order = np.lexsort(columns[::-1])
    return order, columns[:, order]


def _equal_ranges(columns: np.ndarray, wanted: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted suffix, the range of the suffix array that starts with its first ``length`` words.

    Binary search one word deeper at a time: within the range of the words so far the next word is sorted.
    """
    low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], columns.shape[1], np.int64)
    for j in range(columns.shape[0]):
        open_ = np.flatnonzero((low < high) & (j < length))
        for side in ("left", "right"):
            a, b = low[open_].copy(), high[open_].copy()
            word = wanted[j, open_]
            while (todo := a < b).any():
                middle = (a + b) // 2
                value = columns[j, np.minimum(middle, columns.shape[1] - 1)]
                right = todo & ((value < word) if side == "left" else (value <= word))
                a = np.where(right, middle + 1, a)
                b = np.where(todo & ~right, middle, b)
            if side == "left":
                first = a
            else:
                low[open_], high[open_] = first, a
    return low, high


def _matches(words: np.ndarray, bounds: np.ndarray, suffixes: Suffixes, window: int,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All joined matches of one shard: row, first word in the row, number of words, item number."""
    nothing = (np.zeros(0, np.int64),) * 4
    if not len(words) or not len(suffixes.at):
        return nothing
    shortest = int(min(3, suffixes.length.min()))
    known = np.zeros(1 << _FILTER_BITS, bool)
    shift = np.uint64(64 - _FILTER_BITS)
    known[gram_hashes(suffixes.words, shortest)[suffixes.at] >> shift] = True
    at = starts_within(bounds, shortest)
    at = at[known[gram_hashes(words, shortest)[at] >> shift]]
    if not len(at):
        return nothing
    row = np.searchsorted(bounds, at, side="right") - 1
    depth = int(suffixes.length.max())
    order, columns = _suffix_array(words, bounds[row + 1], at, depth)
    wanted = np.zeros((depth, len(suffixes.at)), np.uint64)
    for j in range(depth):
        inside = j < suffixes.length
        wanted[j, inside] = suffixes.words[suffixes.at[inside] + j]
    low, high = _equal_ranges(columns, wanted, suffixes.length)
    found = high - low
    if not found.sum():
        return nothing
    suffix = np.repeat(np.arange(len(found)), found)
    place = order[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[suffix]]
    start, row, item = at[place], row[place], suffixes.item[suffix]
    # A passage longer than a window matches at consecutive places of text and item: join those.
    lag = start - suffixes.at[suffix]
    order = np.lexsort((start, lag, item, row))
    start, row, item, lag = start[order], row[order], item[order], lag[order]
    length = suffixes.length[suffix][order]
    new = np.ones(len(start), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (lag[1:] != lag[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return row[first], start[first] - bounds[row[first]], start[last] - start[first] + length[last], item[first]


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """Add ``n_words`` and ``matches`` (item, first word, number of words) to every document.

    The columns' names must be free in ``docs``.  All rows stay, and texts are not shuffled.
    An empty benchmark matches nothing.
    """
    context = docs.sparkSession.sparkContext
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("matches", MATCH)])
    out = None
    for part in benchmark_passes(benchmark, item_id, item_text, window, words_per_pass):
        shared = context.broadcast(part)
        out = (docs if out is None else out).mapInArrow(_searcher(shared, text, window, docs.columns), schema)
    if out is None:
        out = docs.mapInArrow(_searcher(context.broadcast(_suffixes([], [], window)), text, window, docs.columns), schema)
    return out


def _searcher(shared, text: str, window: int, columns: list[str]):
    kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = shared.value
        names = pa.array(suffixes.items, pa.string())
        for batch in batches:
            counts, found = [], []
            for block in word_blocks(batch.column(columns.index(text)), ALPHANUMERIC):
                counts.append(block.counts)
                row, start, words, item = _matches(block.hashes, block.bounds, suffixes, window)
                found.append((row + block.first_row, start, words, item))
            row, start, words, item = (np.concatenate(x) if found else np.zeros(0, np.int64)
                                       for x in (zip(*found) if found else [()] * 4))
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            values = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array(start.astype(np.int32)),
                                                 pa.array(words.astype(np.int32))], fields=list(kind.value_type))
            matches = pa.ListArray.from_arrays(pa.array(offsets), values)
            if batch.num_columns > len(columns):  # matches of the passes before
                matches = _joined(batch.column(len(columns) + 1), matches, kind)
            n_words = pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], n_words, matches],
                                             names=[*columns, "n_words", "matches"])

    return search


def _joined(earlier: pa.Array, later: pa.Array, kind: pa.DataType) -> pa.Array:
    return pa.array([a + b for a, b in zip(earlier.to_pylist(), later.to_pylist(), strict=True)], kind)


def hit_words(matches: str | Column = "matches") -> Column:
    """Number of a document's words that lie in any match."""
    matches = F.col(matches) if isinstance(matches, str) else matches
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(spans, start, lambda s, m: F.struct(
        F.greatest(s["end"], m["b"]).alias("end"),
        (s["words"] + F.greatest(m["b"] - F.greatest(s["end"], m["a"]), F.lit(0))).alias("words")), lambda s: s["words"])


def is_contaminated(n_hit: Column, n_words: Column, percent: int = CONTAMINATED_PERCENT) -> Column:
    """Whether at least ``percent`` of the words, and at least one, lie in matches."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Keep the documents that are not contaminated, with their own columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    found = find_matches(packed, benchmark, "text", **options)
    return found.filter(~is_contaminated(hit_words(), F.col("n_words"))).select("row.*")
