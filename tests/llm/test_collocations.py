"""Collocations against a plain computation, on small tables with odd rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from moldcost.llm import collocations
from moldcost.llm.bit_tables import BitTable
from moldcost.llm.collocations import Ranking, count_pairs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n long, phrase string, last string"


def corpus():
    rng = random.Random(8)
    fixed = ["in spite of the", "new york", "as well as", "Ärzte ohne Grenzen", "la la la"]
    rows = [(None, None), ("", "en"), (" . , \n", "en"), ("one", None), ("ha " * 400, "en"), ("x\ty\x00z\x0b" * 40, None)]
    for i in range(250):
        words = [rng.choice(fixed) if rng.random() < .3 else f"w{int(40 * rng.random() ** 2)}" for _ in range(rng.randrange(60))]
        rows.append(("".join(w + rng.choice([" ", " ", "  ", ", ", ".\n", "\t"]) for w in words), rng.choice(["en", "en", "de", None])))
    return rows + rows[-4:]


def plain(rows, least, listed):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        total, scored = sum(a for p, a in f.items() if len(p) == 1), []
        for p, a in found.items():
            longer = [b for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "listed"), [(30, 2000), (5, 15)])
def test_collocations_match_a_plain_computation(spark, least, listed):
    docs = spark.createDataFrame([(i, *r, 3, "own", "own") for i, r in enumerate(corpus())], SCHEMA).repartition(3)
    got = collocations.collocations(docs, least, listed)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(corpus(), least, listed)


def test_items_without_a_rank_are_counted_too(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANKED", 12)
    docs = spark.createDataFrame([(i, *r, 3, "own", "own") for i, r in enumerate(corpus())], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(docs, 5).collect())) == plain(corpus(), 5, 2000)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tiles_count_every_pair(monkeypatch):
    monkeypatch.setattr(collocations, "DENSE", 50)
    rng = np.random.default_rng(1)
    left, right = (np.where(rng.random(5000) < .1, -rng.integers(1, 5, 5000), rng.integers(0, 3000, 5000) ** 2 // 9000 * 3) for _ in range(2))
    got = list(zip(*(x.tolist() for x in count_pairs(left, right))))
    assert len({(a, b) for a, b, _ in got}) == len(got)
    assert {(a, b): n for a, b, n in got} == collections.Counter(zip(left.tolist(), right.tolist()))


def test_ranks_follow_the_order_given():
    keys = np.array([9, 4, 7], np.uint64)
    numbers, frequent = Ranking(keys, BitTable(np.zeros(1 << 23, np.uint8))).numbers(np.array([4, 5, 7, 9], np.uint64))
    assert numbers.tolist()[:1] + numbers.tolist()[2:] == [1, 2, 0] and numbers[1] < 0
    assert frequent.tolist() == [True, False, True, True]
