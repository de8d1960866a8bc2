"""Reading questions from their text: periods, names and whole conditions, worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from moldcost.operators import readings

LOG = "log_id long, request_id long, ts timestamp_ntz, stage string, question string, condition_json string, outcome string"
TODAY = datetime(2026, 10, 25, 9)

# Questions made up for the test, each with its phrase and token on 25 October 2026.
PERIODS = [
    ("先月の原価はいくら", "先月", "last_month"),
    ("9月の総原価", "9月", "month(9)"),
    ("１３月の原価", "13月", "month(13)"),
    ("26年9月の総原価", "26年9月", "month(2026-09)"),
    ("今期の材料費の合計", "今期", "current_fiscal_year"),
    ("2025年度の原価予算はいくらだった", "2025年度", "fiscal_year(2025)"),
    ("上期の予算差異率を工場別に", "上期", "fiscal_half(H1)"),
    ("2025年度下半期の予算差異", "2025年度下半期", "fiscal_half(2025,H2)"),
    ("材料費は前月比でどう", None, "last_month"),
    ("当月の材料費を前年度と比べて", "当月", "this_month"),
    ("直近12か月の原価推移", "直近12か月", "last_n_months(12)"),
    ("kg当たり原価の月別推移、過去半年", "過去半年", "last_n_months(6)"),
    ("この1年の原価", "この1年", "last_n_months(12)"),
    ("2025年4月から9月の予算差異を月ごとに", "2025年4月から9月", "range(2025-04,2025-09)"),
    ("2025年10月〜3月の予算差異", "2025年10月〜3月", "range(2025-10,2026-03)"),
    ("9月から4月の原価", "9月から4月", "range(2025-09,2026-04)"),
    ("11月～12月の原価", "11月~12月", "range(2025-11,2025-12)"),
    ("10月から2026年2月の原価", "10月から2026年2月", "range(2025-10,2026-02)"),
    ("先月ではなく2026年8月と前期", "2026年8月", "month(2026-08)"),
    ("前期か今期か", "前期", "previous_fiscal_year"),
]


def log_of(spark, rows):
    return spark.createDataFrame([(i, i, TODAY, "interpret", q, None, "ok") for i, q in enumerate(rows)], LOG)


def test_period_words(spark):
    got = {r.request_id: r for r in readings.tag_period_words(log_of(spark, [q for q, _, _ in PERIODS])).collect()}
    assert [(q, got[i].phrase, got[i].token) for i, (q, _, _) in enumerate(PERIODS)] == PERIODS
    assert (got[1].start_month, got[2].error, got[4].end_month) == (date(2026, 9, 1), "invalid_period", date(2026, 9, 1))


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame(
        [("factory", "第一成形工場"), ("factory", "第二成形工場"), ("factory", "北工場"), ("product", "樹脂部品P005"),
         ("product", "樹脂部品P012"), ("customer", "得意先03株式会社")], "dim string, name string")


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame(
        [("factory", "第一成形工場", "第一工場"), ("factory", "第二成形工場", "２工場"), ("factory", "北工場", "本 社"),
         ("factory", "第一成形工場", "本社")], "dim string, canonical string, alias string")


def read(spark, names, aliases, *rows):
    got = readings.interpret_questions(log_of(spark, rows), names, aliases).orderBy("request_id").collect()
    return [(r.status, r.metric, r.default_used, r.token, r.filters, r.group_by, r.compare) for r in got]


def test_questions_become_conditions(spark, names, aliases):
    assert read(
        spark, names, aliases, "第一工場の先月の間接費", "先月の原価を工場別に", "第一成形工場とＰ５の原価を製品別に前年と比べて", "得意先3の材料費、前月比",
        "第12工場の予算", "本社の差異率", "12工場 P5 部品p012 p0999 原価", "今期の売上は", "P51の差異は去年から？", None,
    ) == [
        ("ok", "indirect_cost", False, "last_month", ["第一成形工場"], [], None),
        ("ok", "total_cost", True, "last_month", [], ["factory"], None),
        ("ok", "total_cost", True, "last_month", ["樹脂部品P005", "第一成形工場"], ["product"], "prev_year"),
        ("ok", "direct_material_cost", False, "last_month", ["得意先03株式会社"], [], "prev_month"),
        ("needs_choice", "budget_cost", True, "last_month", [], [], None),  # no such factory
        ("needs_choice", "cost_budget_variance_rate", False, "last_month", [], [], None),  # two factories share the alias
        # 12工場 holds the alias 2工場 only by splitting a number, so 工場 stays a grouping; product 999 is unknown.
        ("needs_choice", "total_cost", True, "last_month", ["樹脂部品P005", "樹脂部品P012"], ["factory"], None),
        ("unsupported", None, None, None, None, None, None),
        ("needs_choice", "total_cost", False, "last_month", [], [], "prev_year"),
        ("ok", None, False, "last_month", [], [], None),
    ]


def test_reading_is_scored_against_confirmations(spark, names, aliases):
    """Each request: the question, the logged outcome and the confirmed condition, all made up for the test."""
    requests = [
        ("先月の原価", "ok", {"metric": "total_cost", "group_by": []}),
        ("9月のP5の原価", "ok", {"metric": "cost_per_kg", "period": "month(2026-09)", "filters": [{"dim": "product", "value": "p5"}], "compare": "none"}),
        ("今期の材料費を工場別に", "ok", {"metric": "direct_material_cost", "period": "month(13)", "group_by": ["factory", "month"]}),
        ("本社の間接費", "needs_choice", {"metric": "indirect_cost", "filters": [{"dim": "factory", "value": "本社"}]}),
        ("第一工場の間接費", "ok", {"metric": "indirect_cost", "filters": [{"dim": "factory", "value": "一番"}], "compare": "prev_year"}),
        ("先月の売上", "unsupported", None),
        ("先月の予算差異", "unsupported", {"metric": "cost_budget_variance"}),
    ]
    rows = []
    for i, (question, outcome, condition) in enumerate(requests):
        rows.append((2 * i, i, TODAY, "interpret", question, "{}", outcome))
        rows.append((2 * i + 1, i, TODAY, "confirm", question, json.dumps(condition, ensure_ascii=False) if condition else None, "ok"))
    log = spark.createDataFrame(rows + rows[:4], LOG)
    choices = spark.createDataFrame([(4, "factory", "一番", "北工場", TODAY), (4, "factory", "一番", "第一成形工場", TODAY.replace(hour=10))],
                                    "request_id long, dim string, mention string, canonical string, chosen_at timestamp_ntz")
    got = {r.element: (r.compared, r.matched, r.rate) for r in readings.score_question_reading(log, choices, names, aliases).collect()}
    assert got == {"status": (7, 6, 6 / 7), "metric": (5, 4, 0.8), "period": (5, 4, 0.8), "filters": (5, 4, 0.8),
                   "group_by": (5, 4, 0.8), "compare": (5, 4, 0.8), "default_used": (2, 1, 0.5)}
    empty = readings.score_question_reading(log.limit(0), choices, names, aliases).collect()
    assert len(empty) == 7 and all(r.compared == 0 and r.rate is None for r in empty)
