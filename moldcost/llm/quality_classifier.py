"""Classifying documents by their perplexity under a model of trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing over words.  It learns from a
bounded sample of trusted documents in each language.  Counting is sharded by n-gram: grouped counts give the
discounts, and joins of n-grams with their contexts give the probabilities.  As the sample bounds the tables,
every task holds them and looks up the n-grams of whole documents.

All other trusted documents, which the model has not seen, show how perplexity spreads in good text of each
language.  A document is rejected beyond that language's threshold, which lies as far above the high
quantile as the quantile lies above the median.  Short texts are drawn towards the median, so a few unusual
words do not condemn them.  Languages without trusted text reject nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import staged
from .words import Lookup, WordBlock, mix, word_blocks

ORDER = 3
#: Trusted documents per language that the model learns from, about, and half of them at most; all others set the threshold.
SAMPLE = 300
#: Longest text, in characters, that the model learns from.
SAMPLE_CHARS = 50_000
QUANTILE = 0.99
#: Words of median perplexity that every text counts as having besides its own.
PRIOR_WORDS = 20
SEED = 61

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _grams(block: WordBlock) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each order from 1: hash of the n-gram that ends at each word, and of the words before it."""
    words, bounds = block.hashes, block.bounds
    position = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    gram, context = mix(words), np.zeros(len(words), np.uint64)
    grams, contexts = [gram], [context]
    for lag in range(1, ORDER):
        before = np.zeros(len(words), np.uint64)
        before[lag:] = words[:-lag] if lag < len(words) else 0
        before[position < lag] = 0
        gram, context = mix(gram * _STEP + before), mix(context * _STEP + before + np.uint64(1))
        grams.append(gram)
        contexts.append(context)
    return grams, contexts


_LEVELS = range(1, ORDER + 1)
_NAMES = [f"g{k}" for k in _LEVELS] + [f"c{k}" for k in _LEVELS]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            grams, contexts = _grams(block)
            _, first, n = np.unique(grams[-1], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column[first].view(np.int64)) for column in grams + contexts), pa.array(n, pa.int64())], names=[*_NAMES, "n"])


@dataclass
class Model:
    """For each order, discounted n-gram probabilities and the weights that contexts leave to the order below."""

    grams: list[Lookup]
    chances: list[np.ndarray]
    contexts: list[Lookup]
    leftovers: list[np.ndarray]
    words: int

    def surprise(self, block: WordBlock) -> np.ndarray:
        """-ln of each word's probability given the words before it."""
        chance = np.full(len(block.hashes), 1 / (self.words + 1))
        for gram, context, known, own, seen, left in zip(*_grams(block), self.grams, self.chances, self.contexts, self.leftovers):
            at = seen.find(context)
            chance *= np.where(at >= 0, left[at], 1)
            at = known.find(gram)
            chance += np.where(at >= 0, own[at], 0)
        return -np.log(chance)


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts for counts of one, two and more, from how many n-grams occur one to four times."""
    by_count = {row.n: row.c for row in counts.filter("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = [by_count.get(k, 0) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) if n[k - 1] and n[k] else 0.5 * k for k in (1, 2, 3)]


def _table(df: DataFrame, key: str, value: str) -> tuple[Lookup, np.ndarray]:
    rows = df.select(key, F.col(value).cast("float").alias(value)).toArrow()
    keys = rows.column(key).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = rows.column(value).to_numpy()[order]
    return Lookup(keys[order]), values if len(values) else np.zeros(1, np.float32)


def fit(texts: DataFrame) -> Model:
    """Learn the model from a table of bounded size with a ``text`` column."""
    counts = staged(texts.mapInArrow(_count, "".join(f"{c} long, " for c in _NAMES) + "n long")
                    .groupBy(*_NAMES).agg(F.sum("n").alias("n")), "grams")
    parts = []
    for k in reversed(_LEVELS):
        d1, d2, d3 = _discounts(counts)
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        contexts = counts.groupBy(f"c{k}").agg(F.sum("n").alias("total"), F.sum(discount).alias("taken"))
        joined = counts.join(contexts, f"c{k}").select(f"g{k}", ((F.col("n") - discount) / F.col("total")).alias("chance"))
        parts.append((_table(joined, f"g{k}", "chance"), _table(contexts.withColumn("left", F.col("taken") / F.col("total")), f"c{k}", "left")))
        if k > 1:  # a shorter n-gram counts once for each word it follows
            counts = counts.groupBy(*(c for c in _NAMES if int(c[1:]) < k)).agg(F.count(F.lit(1)).alias("n"))
    parts.reverse()
    grams, contexts = [p[0] for p in parts], [p[1] for p in parts]
    return Model([g[0] for g in grams], [g[1] for g in grams], [c[0] for c in contexts], [c[1] for c in contexts], len(grams[0][0].keys))


def _scorer(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, surprise = [np.zeros(0, np.int64)], [np.zeros(0)]
            for block in word_blocks(batch.column("_text")):
                sums = np.append(0, np.cumsum(model.value.surprise(block)))
                words.append(block.counts)
                surprise.append(sums[block.bounds[1:]] - sums[block.bounds[:-1]])
            own = [i for i, name in enumerate(batch.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, own), pa.array(np.concatenate(words), pa.int64()), pa.array(np.concatenate(surprise))],
                names=[*(batch.schema.names[i] for i in own), "n_words", "surprise"])

    return score


def classify(docs: DataFrame, trusted: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text",
             lang: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """Judge every document: the columns in ``keep`` with n_words, perplexity, threshold and kept.

    ``trusted`` lists ids of documents known to be good; ids that are null or not in ``docs`` do not count.
    A text without words has a null perplexity and stays.
    """
    ids = trusted.select(F.col(doc_id).alias("_id")).filter("_id is not null").distinct()
    known = docs.select(F.col(doc_id).alias("_id"), F.col(lang).alias("_lang"), F.length(text).alias("_length")).filter(
        F.col("_length").between(1, SAMPLE_CHARS)).join(ids, "_id")
    place = F.pmod(F.xxhash64(F.lit(SEED), "_id"), F.lit(1 << 20)) / float(1 << 20)
    rates = known.groupBy("_lang").agg((sample / F.count(F.lit(1))).alias("rate"))
    chosen = known.join(F.broadcast(rates), known["_lang"].eqNullSafe(rates["_lang"])).filter(place < F.least(F.col("rate"), F.lit(0.5)))
    learn = F.broadcast(staged(chosen.select("_id").distinct(), "learnt"))
    model = docs.sparkSession.sparkContext.broadcast(fit(
        docs.filter(F.length(text) <= SAMPLE_CHARS).join(learn, docs[doc_id] == learn["_id"]).select(F.col(text).alias("text"))))

    own = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(doc_id).alias("_id"), F.col(lang).alias("_lang"), F.col(text).alias("_text"))
    fields = [f for f in own.schema if f.name != "_text"]
    scored = staged(own.mapInArrow(_scorer(model), T.StructType(
        [*fields, T.StructField("n_words", T.LongType()), T.StructField("surprise", T.DoubleType())])), "surprise")
    judged = staged(scored.filter("n_words > 0").select("_id", "_lang", "n_words", "surprise").join(learn, "_id", "left_anti")
                    .join(ids, "_id").drop("_id"), "judged")
    mean = F.col("surprise") / F.col("n_words")
    medians = judged.groupBy("_lang").agg(F.percentile_approx(mean, 0.5, 10_000).alias("median"))
    smooth = (F.col("surprise") + PRIOR_WORDS * F.col("median")) / (F.col("n_words") + PRIOR_WORDS)
    medians = staged(medians, "medians").withColumnRenamed("_lang", "_of")
    limits = judged.join(F.broadcast(medians), F.col("_lang").eqNullSafe(F.col("_of"))).groupBy("_of").agg(
        F.first("median").alias("median"), F.percentile_approx(smooth, QUANTILE, 10_000).alias("high"))
    limits = staged(limits.select("_of", "median", (2 * F.col("high") - F.col("median")).alias("limit")), "limits")
    out = scored.join(F.broadcast(limits), F.col("_lang").eqNullSafe(F.col("_of")), "left")
    return out.select(*(F.col(f"`{c}`") for c in keep), "n_words", F.when(F.col("n_words") > 0, F.exp(smooth)).alias("perplexity"),
                      F.exp("limit").alias("threshold"), F.coalesce((F.col("n_words") == 0) | (smooth <= F.col("limit")), F.lit(True)).alias("kept"))


def keep_good(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", **options) -> DataFrame:
    """Keep the documents that ``classify`` does not reject, with their own columns."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(doc_id).alias("doc_id"),
                       F.col(text).alias("text"), F.col(lang).alias("lang"))
    judged = classify(rows, trusted.select(F.col(doc_id).alias("doc_id")), ["row"], **options)
    return judged.filter("kept").select("row.*")
