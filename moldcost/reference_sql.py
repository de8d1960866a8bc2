"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

The SQL lives in ``.sql`` files beside the code that computes the same thing
(``sources/sql``, ``operators/sql``, ``plans/sql``).  Each file is one SELECT over the
input tables or over other fragments by name; ``query_sql`` stitches a query's
fragments into one statement of common table expressions.  The tests compare the
Spark jobs with these statements, run by DuckDB over the same Parquet tables.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_DIRS = [_ROOT / "sources" / "sql", _ROOT / "operators" / "sql", _ROOT / "plans" / "sql"]

# Fragments and the fragments they read.
DEPENDS: dict[str, list[str]] = {
    "staged_lots": [], "staged_bookings": [], "latest_pools": [], "latest_budgets": [], "quarantine": [],
    "sales_history": [], "upload_quality": [], "validate_name_aliases": [],
    "product_measures": ["staged_lots"],
    "allocate_indirect_cost": ["staged_lots", "latest_pools"],
    "allocate_budget": ["staged_lots", "latest_budgets"],
    "cost_fact_measures": ["product_measures", "latest_pools", "allocate_budget", "staged_bookings", "staged_lots"],
    "cost_fact": ["cost_fact_measures"],
    "variance_mart_measures": ["cost_fact_measures"],
    "variance_mart": ["variance_mart_measures"],
    "material_by_lot": ["staged_bookings", "staged_lots"],
    "sales_and_profit": ["cost_fact"],
    "machine_budget_coverage": ["staged_lots", "latest_budgets"],
    "material_booking_lag": ["staged_bookings", "staged_lots"],
    "worst_n_by_factory": ["variance_mart_measures"],
    "factory_summary": ["variance_mart"],
    "threshold_alerts": ["variance_mart"],
    "chronic_overruns": ["variance_mart"],
    "reconcile_views": ["variance_mart", "cost_fact"],
    "outbound_extract": ["variance_mart"],
    "product_figures": ["variance_mart_measures"],
    "factory_figures": ["variance_mart"],
    "expected_figures": ["product_figures", "factory_figures"],
    "claims": [], "dated_comments": [],
    "verify_claims": ["claims", "dated_comments", "expected_figures"],
}
for _name in ["catalog_metrics_by_month", "aggregate_period", "breakdown_by_product", "breakdown_two_dims",
              "trend_monthly", "compare_prev_year", "compare_prev_month", "ranking_top_products", "ranking_by_change",
              "filter_dimensions", "fiscal_year_summary", "customer_profitability", "new_and_lost_products",
              "dimension_values"]:
    DEPENDS[_name] = ["cost_fact"]

# Query name -> (fragment it ends with, final projection over that fragment).
QUERIES: dict[str, tuple[str, str]] = {
    "ingest_production_uploads": ("staged_lots", "SELECT * FROM staged_lots"),
    "ingest_material_bookings": ("staged_bookings", "SELECT * FROM staged_bookings"),
    "quarantine_report": ("quarantine", "SELECT * FROM quarantine"),
    "replace_month_partition": ("staged_lots", "SELECT lot_id, target_month, factory_code, product_code, hours, "
                                               "qty_kg, loaded_at FROM staged_lots"),
    "upsert_overhead_pools": ("latest_pools", "SELECT * FROM latest_pools"),
    "upsert_cost_budgets": ("latest_budgets", "SELECT * FROM latest_budgets"),
    "load_sales_figures": ("sales_history", "SELECT * FROM sales_history"),
    "upload_quality_report": ("upload_quality", "SELECT * FROM upload_quality"),
    "validate_name_aliases": ("validate_name_aliases", "SELECT * FROM validate_name_aliases"),
    "build_cost_fact": ("cost_fact", "SELECT * FROM cost_fact"),
    "cost_view": ("cost_fact", "SELECT * FROM cost_fact"),
    "build_variance_mart": ("variance_mart", "SELECT * FROM variance_mart"),
    "direct_material_by_lot": ("material_by_lot", "SELECT * FROM material_by_lot"),
    "allocate_indirect_cost": ("allocate_indirect_cost", "SELECT * FROM allocate_indirect_cost"),
    "allocate_budget": ("allocate_budget", "SELECT * FROM allocate_budget"),
    "sales_and_profit": ("sales_and_profit", "SELECT * FROM sales_and_profit"),
    "month_close_run": ("factory_summary", "SELECT * FROM factory_summary"),
}


def fragment(name: str) -> str:
    """The SQL text of one fragment."""
    for d in _DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8").strip().rstrip(";")
    raise KeyError(name)


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def query_sql(query: str) -> str:
    """One DuckDB statement for a registered query."""
    last, final = QUERIES[query]
    ctes = ",\n".join(f"{n} AS (\n{fragment(n)}\n)" for n in _order(last, []))
    return f"WITH {ctes}\n{final}"


def all_queries() -> dict[str, str]:
    return {q: query_sql(q) for q in QUERIES}
