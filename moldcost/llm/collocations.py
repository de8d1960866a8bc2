"""Word phrases that occur more often than their parts would have it, for each language.

Words are ranked by frequency.  A phrase of n words is a pair: the phrase of its first n - 1 words, and its last
word.  Tasks count such pairs in a table of ranks by ranks that is cut into square tiles: a tile with many
occurrences is counted cell by cell with a dense ``bincount``, the others as one sorted list of cells.  Spark adds
up the counts; frequent pairs are ranked again and are the rows of the next table.

A phrase can only be frequent if its first and last n - 1 words are, so everything else is left out early.  The
ranks that tasks know are limited in number.  A frequent item beyond them keeps its 64-bit key as its number and is
counted in the sorted list, so results don't depend on the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .bit_tables import BitTable, term_keys
from .tables import staged
from .text_words import bytes_in, split_words, text_parts
from .words import Lookup, mix

GAPS = bytes_in("\t-\r .,;:!?")
#: Gaps that no phrase reaches across.
BREAKS = bytes_in("\n-\r.,;:!?")
LONGEST = 4
LEAST = 30
LISTED = 2000
#: A candidate goes if a longer one has this share of its occurrences, in percent.
COVERED = 80
SCALE = 2_000_000

#: Items of each length that tasks know by rank.
RANKED = 1 << 18
TILE = 1 << 10
#: Occurrences from which counting all cells of a tile is cheaper than sorting.
DENSE = TILE * TILE // 32


class Ranking:
    """Numbers of frequent items: their rank by frequency, or for items beyond the ranked ones a negative key."""

    def __init__(self, ranked_keys: np.ndarray, frequent: BitTable):
        order = np.argsort(ranked_keys)
        self.lookup, self.rank, self.frequent = Lookup(ranked_keys[order]), order, frequent

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key, and whether its item may be frequent."""
        place = self.lookup.find(keys)
        ranked = place >= 0
        numbers = (keys | np.uint64(1 << 63)).view(np.int64)
        numbers[ranked] = self.rank[place[ranked]]
        return numbers, ranked | self.frequent.has(keys)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left.view(np.uint64)) + right.view(np.uint64))


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs: left, right, n."""
    ranked = np.flatnonzero((left >= 0) & (right >= 0))
    rows, columns = left[ranked] // TILE, right[ranked] // TILE
    across = RANKED // TILE
    tile = rows * across + columns
    population = np.bincount(tile, minlength=1)
    counted, rest = [], np.ones(len(left), bool)
    for dense in np.flatnonzero(population >= DENSE):
        inside = ranked[tile == dense]
        corner = np.array(divmod(int(dense), across)) * TILE
        counts = np.bincount((left[inside] - corner[0]) * TILE + right[inside] - corner[1], minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        counted.append((cells // TILE + corner[0], cells % TILE + corner[1], counts[cells]))
        rest[inside] = False
    left, right = left[rest], right[rest]
    _, first, counts = np.unique(_pair_keys(left, right), return_index=True, return_counts=True)
    return tuple(map(np.concatenate, zip(*counted, (left[first], right[first], counts))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        words, langs = split_words(part.column("text"), GAPS), part.column("lang").dictionary_encode()
        encoded = words.strings.dictionary_encode()
        place, pairs = pd.factorize(langs.indices.to_numpy()[words.rows].astype(np.int64) * len(encoded.dictionary) + encoded.indices.to_numpy())
        lang, word = np.divmod(pairs, max(len(encoded.dictionary), 1))
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), encoded.dictionary.take(pa.array(word)),
                                          pa.array(np.bincount(place, minlength=len(pairs)))], names=["lang", "word", "n"])


def _phrase_counter(rankings: list[Broadcast]):
    """Counts phrases with one word more than those that the last ranking numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            words, langs = split_words(part.column("text"), GAPS, BREAKS), part.column("lang").dictionary_encode()
            encoded = words.strings.dictionary_encode()
            keys, place = term_keys(langs.dictionary, encoded.dictionary, langs.indices.to_numpy()[words.rows], encoded.indices.to_numpy())
            word, frequent = (x[place] for x in rankings[0].value.numbers(keys))
            # The phrases at hand: where each starts, and its number.  They grow by a word each time.
            start, number = np.flatnonzero(frequent), word[frequent]
            for length, ranking in enumerate([*rankings[1:], None], 1):
                # A phrase goes on if the one that starts a word later is frequent too and the next word belongs to it.
                goes_on = np.flatnonzero(np.diff(start) == 1)
                goes_on = goes_on[words.joined[start[goes_on] + length]]
                start, number, last = start[goes_on], number[goes_on], word[start[goes_on] + length]
                if ranking:
                    number, frequent = ranking.value.numbers(_pair_keys(number, last))
                    start, number = start[frequent], number[frequent]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in count_pairs(number, last)], names=["first", "last", "n"])

    return count


def _ranking(frequent: DataFrame) -> Ranking:
    """Rank the most frequent rows of (key, n), as many as have a place."""
    size = F.floor(8 * F.log2("n"))  # few classes, so that the least frequency with a place is found without sorting
    total, least = 0, None
    for row in sorted(frequent.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += row["count"]
        if total > RANKED:
            break
        least = row["size"]
    ranked = frequent.filter(size >= least).toPandas() if least is not None else pd.DataFrame({"key": [], "n": []})
    keys = ranked.sort_values(["n", "key"], ascending=False)["key"].to_numpy(np.int64).view(np.uint64)
    return Ranking(keys, BitTable.of(frequent, F.col("key")))


def _numbered(ranking: Broadcast, key: Column) -> Column:
    @F.pandas_udf(LongType())
    def numbers(keys: pd.Series) -> pd.Series:
        return pd.Series(ranking.value.numbers(keys.to_numpy(np.int64).view(np.uint64))[0])

    return numbers(key)


@F.pandas_udf(LongType())
def _keyed(first: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series(_pair_keys(first.to_numpy(np.int64), last.to_numpy(np.int64)).view(np.int64))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and the words of each language.

    ``docs`` has the columns lang and text without nulls.  The first result has lang, phrase (words joined by
    spaces), words (their number) and n; the second has lang and n.
    """
    docs, broadcast = docs.select("lang", "text"), docs.sparkSession.sparkContext.broadcast
    counts = staged(docs.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    words = staged(counts.filter(F.col("n") >= least).withColumn("key", F.xxhash64("lang", "word")), "frequent-words")
    rankings = [broadcast(_ranking(words.select("key", "n")))]
    words = words.withColumn("number", _numbered(rankings[0], F.col("key")))
    found = [staged(words.select("lang", F.col("word").alias("phrase"), "n", "number"), "phrases")]
    last_words = found[0].select(F.col("number").alias("last"), F.col("phrase").alias("last_word"))
    for length in range(2, longest + 1):
        pairs = docs.mapInArrow(_phrase_counter(rankings), "first long, last long, n long").groupBy("first", "last").agg(F.sum("n").alias("n"))
        pairs = staged(pairs.filter(F.col("n") >= least).withColumn("key", _keyed("first", "last")), "frequent-pairs")
        rankings.append(broadcast(_ranking(pairs.select("key", "n"))))
        begins = found[-1].select(F.col("number").alias("first"), "lang", "phrase")
        found.append(staged(pairs.join(begins, "first").join(last_words, "last").select(
            "lang", F.concat_ws(" ", "phrase", "last_word").alias("phrase"), "n", _numbered(rankings[-1], F.col("key")).alias("number")), "phrases"))
    phrases = reduce(DataFrame.unionAll, [f.select("lang", "phrase", F.lit(i).alias("words"), "n") for i, f in enumerate(found, 1)])
    return phrases, counts.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = LEAST, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of two to four words of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has the columns lang and text; other columns are ignored, a null text is empty and a null language is
    ``und``.  A phrase occurs ``a`` times.  It is cut in two where its score, ``a`` against the occurrences ``l`` and
    ``r`` of the two parts, is lowest.  Phrases that mostly occur within one longer phrase are left out.  ``n`` is the
    number of words in the language.  Ties go to the more frequent phrase, then to the smaller one.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(docs, least)
    candidates = phrases.filter("words > 1")
    exact = lambda number, of: F.lit(number).cast("decimal(20,0)") * F.col(of)

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", F.expr("substring_index(phrase, ' ', k)").alias("begin"),
                       F.expr("substring_index(phrase, ' ', k - words)").alias("end"))
    known = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(known("begin", "l"), ["lang", "begin"]).join(known("end", "r"), ["lang", "end"])
    score = F.call_function("div", exact(SCALE, "a"), F.col("l") + F.col("r"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Whatever holds a phrase holds it in one with a word more, which is at least as frequent.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    longer = candidates.filter("words > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    left = weakest.join(longer, ["lang", "phrase"], "left").filter(F.col("within").isNull() | (exact(100, "within") < exact(COVERED, "a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return left.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= listed).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
