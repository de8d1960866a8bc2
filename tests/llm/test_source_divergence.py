"""Divergence of sources against a plain computation, on small tables with odd rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moldcost.llm.bit_tables import BitTable, term_keys
from moldcost.llm.source_divergence import kept_terms, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, value string"


def corpus():
    rng = random.Random(4)
    words = ["alpha", "beta", "gamma", "delta", "épsilon", "a", "ab", "abcdef", "abcdefg", "abcdefabcdef", "abcdefabcdefg", "x" * 60, "日本語", "Ωmega"]
    rows = [(None, None, None), ("", "en", "s1"), ("1234 ...", "fr", "s9"), ("only once", "fr", "s8"), ("Alpha " * 20_000, "en", "s1")]
    for i in range(160):
        lang, source = rng.choice(["en", "en", "de"]), rng.choice(["s1", "s1", "s2", "s3", "é"])
        picked = [rng.choice(words[:rng.randrange(1, len(words) + 1)]) for _ in range(rng.randrange(30))]
        rows.append((rng.choice([" ", "-", "\n", "9"]).join(w.upper() if rng.random() < .2 else w for w in picked + [f"rare{chr(97 + i % 26)}{chr(97 + i // 26)}"]), lang, source))
    return rows + rows[-5:]


def plain(rows, least, listed):
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        found = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        group = lambda name: {t: counts[lang, name][t] for t in kept}
        whole = {t: sum(c[t] for (l, _), c in counts.items() if l == lang) for t in kept}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = share(group(source)), share(whole)
        others = {s: share(group(s)) for l, s in counts if l == lang and s != source}
        parts = {"pair": [(-sum(f(p[t], o[t]) for t in kept), s.encode()) for s, o in others.items()],
                 "term": [(-f(p[t], q[t]), t.encode()) for t in kept if own[t] and p[t] > q[t]]}
        for part, items in parts.items():
            for rank, (value, item) in enumerate(sorted(items), 1):
                if part == "pair" or rank <= listed:
                    out.append((lang, source, part, item.decode(), -value, rank))
    return sorted(out)


@pytest.mark.parametrize(("least", "listed"), [(10, 10), (1, 3), (1000, 10)])
def test_divergence_matches_a_plain_computation(spark, least, listed):
    rows = corpus()
    docs = spark.createDataFrame([(i, *r, "own", 5, "own") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = source_divergence(docs, least, listed)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows, least, listed)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_levels_do_not_change_what_is_kept(spark):
    docs = spark.createDataFrame([(i, *(c or "" for c in r), "own", 5, "own") for i, r in enumerate(corpus())], SCHEMA)
    results = [sorted(map(tuple, kept_terms(docs, 10, first).collect())) for first in (1, 64)]
    assert results[0] == results[1] and results[0]


def test_bit_tables_hold_what_spark_hashes(spark):
    df = spark.createDataFrame([(f"term{i}é",) for i in range(500)], "term string")
    table = BitTable.of(df, F.xxhash64(F.lit("en"), "term"))
    terms = pa.array([f"term{i}é" for i in range(500)])
    keys, place = term_keys(pa.array(["de", "en"]), terms, np.ones(1000, np.int32), np.arange(1000) % 500)
    assert len(keys) == 500 and table.has(keys[place]).all()
    assert table.has(np.arange(100_000, dtype=np.int64)).mean() < 0.01
    assert not BitTable.of(df.limit(0), F.xxhash64("term"))
