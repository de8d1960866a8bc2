"""The metric catalog: metrics, dimensions, comparisons, ambiguous terms and limits.

These are the values users and report writers rely on, kept as plain data so that the
question-answering operators and the term taggers read one definition.
"""

from __future__ import annotations

from datetime import date

# Reference day of the question log and the report month used by the standard jobs.
REFERENCE_DAY = date(2026, 10, 25)
REPORT_MONTH = date(2026, 9, 1)

# Seven catalog metrics in catalog order, each with its synonyms in catalog order.
METRICS: list[tuple[str, list[str]]] = [
    ("total_cost", ["原価", "総原価", "実績原価", "製造原価", "コスト", "かかった費用", "費用"]),
    ("direct_material_cost", ["材料費", "直接材料費", "原材料費", "材料代", "樹脂代"]),
    ("indirect_cost", ["間接費", "加工費", "経費", "配賦費", "製造間接費"]),
    ("budget_cost", ["予算", "原価予算", "予算原価", "計画", "予定原価"]),
    ("cost_budget_variance", ["予算差異", "原価予算差異", "予実差", "予算との差", "予算オーバー", "予算超過額", "差異"]),
    ("cost_budget_variance_rate", ["予算差異率", "差異率", "予算比", "予算超過率", "予算との差（%）"]),
    ("cost_per_kg", ["kg当たり原価", "キロ当たり原価", "単位原価", "原単位", "kg単価", "製造単価"]),
]
METRIC_IDS = [m for m, _ in METRICS]

# Dimensions a question can group or filter by, with their synonyms.
DIMENSIONS: list[tuple[str, list[str]]] = [
    ("factory", ["工場", "部門", "部署", "拠点", "工場別", "部門別"]),
    ("product", ["製品", "品目", "部品", "アイテム", "製品別", "品目別"]),
    ("customer", ["顧客", "得意先", "取引先", "客先", "お客さん", "顧客別"]),
    ("month", ["月別", "月ごと", "推移", "月次", "毎月"]),
]
FILTER_DIMS = ["factory", "product", "customer"]
GROUP_DIMS = ["factory", "product", "customer", "month"]

# Comparisons with their synonyms.  前月 alone is a period, not a comparison.
COMPARES: list[tuple[str, list[str]]] = [
    ("prev_year", ["前年", "去年", "昨年", "前年同月", "前年比", "前年同期"]),
    ("prev_month", ["前月比", "先月と比べて", "前の月"]),
]

# Ambiguous words and the cue words that pick a metric; the last entry is the default.
# Each rule: (cue words, metric, compare).
TERM_CONFLICTS: dict[str, list[tuple[list[str], str, str | None]]] = {
    "原価": [
        (["材料"], "direct_material_cost", None),
        (["間接", "加工"], "indirect_cost", None),
        (["kg", "単価", "原単位"], "cost_per_kg", None),
        ([], "total_cost", None),
    ],
    "差異": [
        (["前年", "去年"], "total_cost", "prev_year"),
        (["率", "%"], "cost_budget_variance_rate", None),
        ([], "cost_budget_variance", None),
    ],
    "予算": [
        (["差", "オーバー", "超過"], "cost_budget_variance", None),
        ([], "budget_cost", None),
    ],
}

# Question topics the catalog cannot answer, in the order they are checked.
OUT_OF_SCOPE: list[tuple[str, list[str]]] = [
    ("sales_profit", ["売上", "売り上げ", "利益", "粗利", "採算", "販売"]),
    ("cost_item", ["電力費", "労務費", "人件費", "減価償却", "賃借料", "家賃"]),
    ("machine_worker", ["マシン", "号機", "設備", "作業員", "担当者"]),
    ("why_forecast", ["なぜ", "予測"]),
]

# Allowed top-level keys of a stored condition.
CONDITION_KEYS = ["type", "metric_term", "metric", "period", "filters", "group_by", "compare",
                  "order", "limit", "reason", "suggest"]
FILTER_KEYS = ["dim", "value"]

# Limits of one question.
MAX_GROUP_BY = 2
MAX_ROWS = 200
MAX_RANKING_LIMIT = 50
MAX_MONTHS = 36

# Report columns quoted in monthly comments.
PRODUCT_FIGURES = ["total_cost_man", "budget_cost_man", "variance_man", "variance_pct",
                   "direct_material_share_pct", "defect_rate_pct", "productivity_vs_standard",
                   "prior_year_cost_man", "cost_yoy_man", "cost_yoy_pct", "rank"]
FACTORY_FIGURES = ["product_count", "over_budget_count", "no_budget_count", "total_cost_man",
                   "budget_cost_man", "variance_man", "variance_pct"]
SIGNED_FIGURES = ["variance_man", "variance_pct", "cost_yoy_man", "cost_yoy_pct"]

# Budget status labels.
OVER_BUDGET = "OVER_BUDGET"
WITHIN_BUDGET = "WITHIN_BUDGET"
NO_BUDGET = "NO_BUDGET"
