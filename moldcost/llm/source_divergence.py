"""How the sources of a language differ in their terms.

Only terms in enough documents of their language count.  They are found by iceberg prefix refinement: terms are
first counted by their leading bytes, then, level by level, by more of them, but only below prefixes that enough
documents have, as no term can be in more documents than its prefix.  A term that fits into a level is complete
there, with its final counts.  The many terms that occur once or twice thus stay in the tasks that read them.

The next pass learns from a bit table of fixed size which prefixes go on.  Two prefixes that share a bit only cost
work: what is kept is decided by exact counts.  All shares and scores are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bit_tables import BitTable, term_keys
from .tables import staged
from .text_words import bytes_in, split_words, text_parts

#: Everything but ASCII letters and bytes beyond ASCII.
NOT_IN_TERMS = bytes_in("\x00-\x40\x5B-\x60\x7B-\x7F")
LEAST_DOCUMENTS = 10
#: Bytes of the first level; each level takes twice as many as the one before.
FIRST_BYTES = 6
SCALE = 1_000_000_000
TERMS_LISTED = 10
#: Cells of the table of terms by sources that is compared at once.
COMPARED_CELLS = 1 << 20


def _counter(length: int, going_on: Broadcast | None):
    """Counts terms by their first ``length`` bytes: in how many documents, and how often.

    After the first level, only longer terms below a prefix of half the length that goes on are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            words = split_words(part.column("text"), NOT_IN_TERMS)
            encoded = words.strings.dictionary_encode()
            terms, code, rows = encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), words.rows
            sizes = pc.binary_length(terms).to_numpy()
            langs, sources = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
            lang, source = langs.indices.to_numpy(), sources.indices.to_numpy()
            if going_on:
                longer = sizes[code] > length // 2
                code, rows = code[longer], rows[longer]
                keys, place = term_keys(langs.dictionary, pc.binary_slice(terms, 0, length // 2), lang[rows], code)
                below = going_on.value.has(keys)[place]
                code, rows = code[below], rows[below]
            prefixes = pc.binary_slice(terms, 0, length).dictionary_encode()
            # A term that is complete and the beginning of longer ones are told apart, though their bytes are the same.
            item, items = 2 * prefixes.indices.to_numpy().astype(np.int64) + (sizes <= length), 2 * len(prefixes.dictionary)
            pairs, times = np.unique(rows * items + item[code], return_counts=True)
            document, item = np.divmod(pairs, max(items, 1))
            group = lang[document].astype(np.int64) * len(sources.dictionary) + source[document]
            found, place = np.unique(group * items + item, return_inverse=True)
            group, item = np.divmod(found, max(items, 1))
            lang, source = np.divmod(group, max(len(sources.dictionary), 1))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), prefixes.dictionary.take(pa.array(item // 2)),
                 pa.array(item % 2 == 1), pa.array(np.bincount(place, minlength=len(found))),
                 pa.array(np.bincount(place, times, minlength=len(found)).astype(np.int64))],
                names=["lang", "source", "term", "complete", "documents", "n"])

    return count


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, first_bytes: int = FIRST_BYTES) -> DataFrame:
    """Terms in at least ``least_documents`` rows of their language: lang, source, term, n (occurrences there).

    ``docs`` has the columns lang, source and text without nulls.  Terms are runs of letters, with A-Z lower-cased.
    """
    length, going_on, found = first_bytes, None, []
    while going_on is None or going_on.value:
        counts = docs.select("lang", "source", "text").mapInArrow(
            _counter(length, going_on), "lang string, source string, term binary, complete boolean, documents long, n long")
        counts = staged(counts.groupBy("lang", "source", "term", "complete").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")), "terms")
        key = ["lang", "term", "complete"]
        enough = staged(counts.groupBy(*key).agg(F.sum("documents").alias("all")).filter(F.col("all") >= least_documents).select(*key), "frequent-terms")
        found.append(counts.join(enough.filter("complete"), key).select("lang", "source", F.col("term").cast("string").alias("term"), "n"))
        going_on = docs.sparkSession.sparkContext.broadcast(BitTable.of(enough.filter("not complete"), F.xxhash64("lang", "term")))
        length *= 2
    return reduce(DataFrame.unionAll, found)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in ``total`` occurrences of ``terms`` kept terms, in billionths, at least 1."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(38,0)") * (n + 2), total + 2 * terms) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every two sources of a language, summed over the terms at hand."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            rows = batch.take(pa.array(np.flatnonzero(langs == lang)))
            absent = np.array(rows.column("absent")[0].as_py(), np.int64)
            n = len(absent)
            sums = np.zeros((n, n), np.int64)
            step = max(1, COMPARED_CELLS // n)
            for start in range(0, rows.num_rows, step):
                part = rows.slice(start, step)
                shares = np.tile(absent, (part.num_rows, 1))
                places = part.column("places")
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(places).to_numpy())
                shares[row, places.flatten().to_numpy()] = part.column("shares").flatten().to_numpy()
                for i in range(n - 1):
                    p, q = shares[:, i:i + 1], shares[:, i + 1:]
                    sums[i, i + 1:] += ((p - q) ** 2 // (p + q)).sum(0)
            first, second = np.triu_indices(n, 1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                                              pa.array(sums[first, second])], names=["lang", "place", "other_place", "value"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed: int = TERMS_LISTED) -> DataFrame:
    """How far each source of a language is from the others, and the terms that mark it most.

    ``docs`` has the columns lang, source and text; nulls are read as empty, and other columns are ignored.  The
    result has lang, source, part, item, value and rank.  Part ``pair`` ranks all other sources of the language by
    the divergence summed over all kept terms; part ``term`` lists the first ``listed`` terms that the source uses
    more than its language does.  Ties go to the smaller item.  A source without terms has pairs only, and where no
    term is kept they are 0.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = staged(kept_terms(docs, least_documents), "kept-terms")
    kept = terms.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = staged(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
                    .na.fill(0, ["total", "terms", "lang_total"]).withColumn("place", place)
                    .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)), "sources")

    shares = terms.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    absent = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "absent"))), lambda g: g["absent"]).alias("absent"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("s")).join(absent, "lang").select(
        "lang", F.col("s.place").alias("places"), F.col("s.p").alias("shares"), "absent")
    sums = by_term.mapInArrow(_compare_sources, "lang string, place int, other_place int, value long")
    sums = sums.groupBy("lang", "place", "other_place").agg(F.sum("value").alias("value"))
    both = sums.unionByName(sums.select("lang", F.col("other_place").alias("place"), F.col("place").alias("other_place"), "value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other_place"))
    pairs = groups.select("lang", "source", "place").join(others, "lang").filter("place != other_place").join(
        both, ["lang", "place", "other_place"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    whole = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    marking = shares.join(whole, ["lang", "term"]).withColumn("q", q).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(marking.withColumn("rank", order).filter(F.col("rank") <= listed))
