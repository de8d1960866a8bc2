"""Catalog term tagging of question text: metrics, dimensions, comparisons, conflicts, scope.

Questions are searched after NFKC and lower-casing.  The catalog's synonym lists are
fixed and short, so every check is an inline ``contains`` expression evaluated in one
projection per row; no join and no Python per row beyond NFKC.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import catalog
from ..functions.text import nfkc


def _nfkc(term: str) -> str:
    return unicodedata.normalize("NFKC", term)


def _norm(term: str) -> str:
    """A catalog word in the form questions are searched in (NFKC, lower case)."""
    return _nfkc(term).lower()


def question_per_request(log: DataFrame) -> DataFrame:
    """(request_id, question) from each request's interpret row."""
    return (log.filter(F.col("stage") == "interpret")
               .groupBy("request_id").agg(F.min_by("question", "log_id").alias("question")))


def _longest(q: Column, entries: list[tuple[str, str]]) -> Column:
    """The longest of ``(id, word)`` entries contained in ``q``; ties go to the earlier entry."""
    hits = [F.when(q.contains(_norm(word)),
                   F.struct(F.lit(-len(word)).alias("neg_len"), F.lit(i).alias("idx"),
                            F.lit(word).alias("term"), F.lit(ident).alias("id")))
            for i, (ident, word) in enumerate(entries)]
    return F.array_min(F.array_compact(F.array(*hits)))


def terms_in(q: Column) -> list[Column]:
    """Of a question after NFKC and lower case: ``m`` and ``c``, the metric and comparison (term, id), and ``dims``."""
    metric_words = [(m, w) for m, words in catalog.METRICS for w in words]
    compare_words = [(c, w) for c, words in catalog.COMPARES for w in words]
    dims = F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(q.contains(_norm(w)), F.lit(d)) for d, words in catalog.DIMENSIONS for w in words]))))
    return [_longest(q, metric_words).alias("m"), dims.alias("dims"), _longest(q, compare_words).alias("c")]


def meaning_of(term: Column, q: Column) -> Column:
    """What an ambiguous metric word means in a question: metric, compare and default_used; null for other words."""
    meaning = None
    for word, rules in catalog.TERM_CONFLICTS.items():
        for cues, metric, compare in rules:
            found = reduce(or_, [q.contains(_norm(cue)) for cue in cues], F.lit(not cues))
            value = F.struct(F.lit(metric).alias("metric"), F.lit(compare).cast("string").alias("compare"),
                             F.lit(not cues).alias("default_used"))
            meaning = (F if meaning is None else meaning).when((term == word) & found, value)
    return meaning


def tag_catalog_terms(log: DataFrame) -> DataFrame:
    """Per request: the metric word and id, the dimensions mentioned and the comparison."""
    base = question_per_request(log).withColumn("_q", F.lower(nfkc(F.col("question"))))
    rows = base.select("request_id", *terms_in(F.col("_q")))
    return rows.select("request_id", F.col("m.term").alias("metric_term"), F.col("m.id").alias("metric"),
                       "dims", F.col("c.id").alias("compare"))


def resolve_term_conflicts(log: DataFrame) -> DataFrame:
    """For 原価, 差異 and 予算 questions: the metric meant, by cue words, else the default."""
    base = question_per_request(log).withColumn("_q", F.lower(nfkc(F.col("question"))))
    rows = base.select("request_id", "_q", terms_in(F.col("_q"))[0]).filter(F.col("m.term").isin(*catalog.TERM_CONFLICTS))
    rows = rows.select("request_id", F.col("m.term").alias("term"), meaning_of(F.col("m.term"), F.col("_q")).alias("meaning"))
    return rows.select("request_id", "term", "meaning.metric", "meaning.compare", "meaning.default_used")


def flag_out_of_scope(log: DataFrame) -> DataFrame:
    """Requests asking what the catalog cannot answer, with the first matching group and word."""
    q = F.col("_q")
    grp = term = None
    for name, words in catalog.OUT_OF_SCOPE:
        hit = F.lit(False)
        first = None
        for w in words:
            wn = _nfkc(w)
            hit = hit | q.contains(wn)
            first = F.when(q.contains(wn), F.lit(w)) if first is None else first.when(q.contains(wn), F.lit(w))
        grp = F.when(hit, F.lit(name)) if grp is None else grp.when(hit, F.lit(name))
        term = F.when(hit, first) if term is None else term.when(hit, first)
    base = question_per_request(log).withColumn("_q", nfkc(F.col("question")))
    rows = base.select("request_id", grp.alias("grp"), term.alias("term"))
    return rows.filter(F.col("grp").isNotNull())

