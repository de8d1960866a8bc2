"""Rejecting documents whose text statistics are robust multivariate outliers.

Each text is described by a few counts.  Their transformed values are compared with what is usual for
the document's language and source: the mean and covariance of the most ordinary documents there
(minimum covariance determinant).  A document is rejected by its Mahalanobis distance from that mean.

The estimate starts from medians and median deviations and takes concentration steps: keep the
``CORE`` share of the documents nearest to the current mean, then estimate again from these.  Each step
is a grouped aggregate, so a large source costs no task more than its share.  Sources with few documents
in a language use the language's estimate.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import BROADCAST_MAX_ROWS
from .tables import staged

CORE = 0.75
STEPS = 4
#: Documents that a source needs in a language for an estimate of its own.
OWN_ESTIMATE = 200
#: Distance, in standard deviations, from which a document is rejected.
FARTHEST = 10.0
#: Standard deviation at least of each statistic; most texts repeat nothing and have no symbols at all.
LEAST_SPREAD = 0.05

STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words")

_SPACES = "\t\n\x0b\x0c\r"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more in the text."""
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(placed, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"]))),
            lambda x: x["i"])))
        begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(starts, begin, lambda done, i: F.struct(
            (i + 3).alias("end"), (done["words"] + i + 3 - F.greatest(done["end"], i)).alias("words")), lambda done: done["words"])

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(text: str) -> Column:
    """Counts of a text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; null has none."""
    own = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.translate(own, _SPACES, " " * len(_SPACES)), " "), "")
    lines = F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(own, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def transformed() -> dict[str, Column]:
    """The statistics that are compared, on scales where ordinary texts spread about evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {"word_length": F.log((F.col("word_chars") + 1) / words), "symbols": F.sqrt(F.col("n_symbols") / words),
            "repeated_lines": F.log1p(F.col("n_dup_lines").cast("double")) / 4, "repeated_words": F.col("n_repeat_words") / words}


def _distance(estimate: str = "estimate") -> Column:
    """Squared Mahalanobis distance, by forward substitution in the factored covariance."""
    whitened: list[Column] = []
    for i, name in enumerate(STATISTICS):
        value = F.col(name) - F.col(f"{estimate}.mean")[i]
        for j in range(i):
            value = value - F.col(f"{estimate}.factor")[i * len(STATISTICS) + j] * whitened[j]
        whitened.append(value / F.col(f"{estimate}.factor")[i * len(STATISTICS) + i])
    return sum((w * w for w in whitened[1:]), whitened[0] * whitened[0])


def _factored(moments: DataFrame) -> DataFrame:
    """Turn covariances ``c_i_j`` into their Cholesky factor, a column at a time: group, estimate."""
    n = len(STATISTICS)
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD**2))) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    factor = F.array(*(F.col(f"l_{i}_{j}") if j <= i else F.lit(0.0) for i in range(n) for j in range(n)))
    return moments.select("group", "rows", F.struct(F.array(*(F.col(f"m_{i}") for i in range(n))).alias("mean"), factor.alias("factor")).alias("estimate"))


def robust_estimates(stats: DataFrame) -> DataFrame:
    """Mean and factored covariance of the most ordinary rows of each ``group``: group, rows, estimate.

    Up to ``BROADCAST_MAX_ROWS`` groups the estimates go to the rows, so that a large group stays spread out.
    """
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    medians = stats.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), *(
        F.percentile_approx(name, [0.16, 0.5, 0.84], 1000).alias(f"q_{i}") for i, name in enumerate(STATISTICS)))
    start = medians.select("group", "rows", *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(STATISTICS))), *(
        ((F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 2, 2)) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs))
    estimates = staged(_factored(start), "estimates")
    spread = F.broadcast if estimates.count() <= BROADCAST_MAX_ROWS else lambda df: df
    for _ in range(STEPS):
        far = stats.join(spread(estimates), "group").withColumn("distance", _distance())
        core = far.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("core"))
        inside = far.drop("estimate").join(spread(core), "group").filter("distance <= core")
        moments = inside.groupBy("group").agg(
            F.first("rows").alias("rows"), *(F.avg(name).alias(f"m_{i}") for i, name in enumerate(STATISTICS)),
            *(F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c_{i}_{j}") for i, j in pairs))
        # Leaving out the farthest quarter makes the core look tighter than the whole; 1.7 makes up for it.
        estimates = staged(_factored(moments.withColumns({f"c_{i}_{j}": F.col(f"c_{i}_{j}") * 1.7 for i, j in pairs})), "estimates")
    return spread(estimates)


def with_distance(stats: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``distance`` from what is usual for a document's language and source.

    ``stats`` has the counts of ``text_statistics`` and is read several times: pass a stored table.
    Null languages and sources are groups like others.
    """
    own = F.struct(F.col(lang).alias("lang"), F.col(source).alias("source"), F.lit(True).alias("own"))
    whole = F.struct(F.col(lang).alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(False).alias("own"))
    name = lambda group: F.to_json(group)
    values = stats.withColumns(transformed())
    grouped = values.select(F.explode(F.array(name(own), name(whole))).alias("group"), *STATISTICS)
    estimates = robust_estimates(grouped).filter((F.col("rows") >= OWN_ESTIMATE) | F.col("group").endswith('"own":false}'))
    nearest = values.withColumn("_own", name(own)).withColumn("_whole", name(whole))
    first = estimates.select(F.col("group").alias("_own"), F.col("estimate").alias("_by_source"))
    second = estimates.select(F.col("group").alias("_whole"), F.col("estimate").alias("_by_lang"))
    joined = nearest.join(first, "_own", "left").join(second, "_whole", "left").withColumn("_estimate", F.coalesce("_by_source", "_by_lang"))
    return joined.select(*stats.columns, F.sqrt(_distance("_estimate")).alias("distance"))
