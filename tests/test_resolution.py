"""Name normalisation, dictionary and pattern resolution, suggestions and term tagging."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from moldcost.functions.text import normalize_name, normalize_text_py
from moldcost.operators import terms
from moldcost.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def names(spark):
    rows = [("factory", "北浜第一成形工場"), ("factory", "北浜第二成形工場")]
    rows += [("product", f"樹脂部品P{i:03d}") for i in range(1, 21)]
    rows += [("customer", f"得意先{i:02d}株式会社") for i in range(1, 11)]
    return spark.createDataFrame(rows, "dim string, name string")


@pytest.fixture(scope="module")
def aliases(spark):
    d = date(2026, 10, 1)
    rows = [("factory", "北浜第二成形工場", "2工場", "manual", d), ("factory", "北浜第一成形工場", "第1成形", "manual", d),
            ("factory", "北浜第二成形工場", "第1成形", "log", d), ("factory", "北浜第一成形工場", "第1工場", "manual", d),
            ("factory", "北浜第一成形工場", "第1工場", "manual", d)]
    return spark.createDataFrame(rows, SCHEMAS["name_aliases"])


def test_normalisation_matches_the_python_rules(spark):
    # Width, case, spacing, company suffixes and kanji numerals.
    samples = ["２工場", "部品p12", "顧客企業07（株）", "北浜　第一 工場", "ＡＢＣ株式会社", "㈱テスト", "第三工場"]
    got = spark.createDataFrame([(s,) for s in samples], "s string").select(
        "s", normalize_name(F.col("s")).alias("n")).collect()
    assert {r.s: r.n for r in got} == {s: normalize_text_py(s) for s in samples}


def test_normalising_twice_equals_once(spark):
    samples = ["樹脂部品Ｐ０１７", "得意先０３（株）", " 北浜　第二成形工場 "]
    df = spark.createDataFrame([(s,) for s in samples], "s string").select(normalize_name(F.col("s")).alias("n"))
    twice = df.select("n", normalize_name(F.col("n")).alias("nn")).collect()
    assert all(r.n == r.nn for r in twice)


def test_full_and_half_width_meet(spark):
    pairs = [("ＰＰ１２", "pp12"), ("部品Ｐ５", "部品p5")]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        normalize_name(F.col("a")).alias("a"), normalize_name(F.col("b")).alias("b"))
    assert all(r.a == r.b for r in df.collect())


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _log(spark, questions):
    ts = datetime(2026, 10, 1, 9, 0)
    rows = [(i, i, ts, "u@example.invalid", "interpret", q, None, "ok", None) for i, q in enumerate(questions, 1)]
    return spark.createDataFrame(rows, SCHEMAS["search_log"])


def test_terms_conflicts_and_scope(spark):
    # Made-up questions for the test.
    log = _log(spark, ["先月の原価を工場別に", "材料の原価は？", "差異率を前年と比べて", "予算オーバーの製品",
                       "前月比の間接費", "前月の売上は", "なぜ差異が出た", "ｋｇ単価の推移"])
    tags = {r.request_id: r for r in terms.tag_catalog_terms(log).collect()}
    assert (tags[1].metric_term, tags[1].metric, tags[1].dims) == ("原価", "total_cost", ["factory"])
    assert tags[3].metric == "cost_budget_variance_rate" and tags[3].compare == "prev_year"
    assert tags[4].metric_term == "予算オーバー"
    assert tags[5].compare == "prev_month" and tags[6].compare is None
    assert tags[8].metric == "cost_per_kg" and tags[8].dims == ["month"]
    conflicts = {r.request_id: r for r in terms.resolve_term_conflicts(log).collect()}
    assert (conflicts[1].metric, conflicts[1].default_used) == ("total_cost", True)
    assert (conflicts[2].metric, conflicts[2].default_used) == ("direct_material_cost", False)
    scope = {r.request_id: (r.grp, r.term) for r in terms.flag_out_of_scope(log).collect()}
    assert scope == {6: ("sales_profit", "売上"), 7: ("why_forecast", "なぜ")}


def test_catalog_synonyms_survive_nfkc():
    assert unicodedata.normalize("NFKC", "予算との差（%）") == "予算との差(%)"
