"""Hand-built edge cases of the cost model: allocation, budgets, dating, prior year and staging."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from moldcost.operators import costing
from moldcost.plans.analyses import restatement_impact
from moldcost.sources import staging
from moldcost.sources.tables import SCHEMAS

SEP, AUG, OCT = date(2026, 9, 1), date(2026, 8, 1), date(2026, 10, 1)
SEP_LAST_YEAR = date(2025, 9, 1)


def df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def lot(lot_id, produced, product, machine, hours, qty, loaded, factory="300001", std=None, defect=None):
    return (lot_id, f"L{lot_id}", produced, factory, machine, product, None, D(hours),
            None if std is None else D(std), D(qty), None if defect is None else D(defect), "f.csv", loaded)


@pytest.fixture(scope="module")
def masters(spark):
    factories = df(spark, "factories", [("300001", "北浜第一成形工場", "東北", date(2000, 1, 1), datetime(2026, 1, 1))])
    products = df(spark, "products", [
        ("600001", "樹脂部品P001", "700001", None, "PP", None, datetime(2026, 1, 1)),
        ("600002", "樹脂部品P002", "700002", None, "PP", None, datetime(2026, 1, 1)),
        ("600003", "樹脂部品P003", "700001", None, "PP", None, datetime(2026, 1, 1))])
    customers = df(spark, "customers", [("700001", "得意先01株式会社", None, datetime(2026, 1, 1)),
                                        ("700002", "得意先02株式会社", None, datetime(2026, 1, 1))])
    return factories, products, customers


@pytest.fixture(scope="module")
def model(spark, masters):
    factories, products, customers = masters
    t0 = datetime(2026, 9, 30)
    lots = df(spark, "production_lots", [
        lot(1, date(2026, 9, 3), "600001", "M1", "3.00", "30.00", t0, std="3.00", defect="1.50"),
        lot(2, date(2026, 9, 4), "600002", "M1", "1.00", "0.00", t0),
        lot(2, date(2026, 9, 4), "600002", "M1", "1.00", "0.00", t0),                # exact repeat
        lot(3, date(2026, 9, 5), "600003", "M2", "2.00", "10.00", t0),
        lot(3, date(2026, 9, 5), "600003", "M2", "2.00", "20.00", datetime(2026, 10, 2)),  # correction wins
        lot(3, date(2026, 9, 5), "600003", "M2", "2.00", "-5.00", datetime(2026, 10, 3)),  # rejected, never wins
        lot(4, date(2026, 9, 6), "699999", "M2", "9.00", "9.00", t0),                # unknown product
        lot(5, date(2025, 9, 6), "600002", "M1", "1.00", "5.00", t0),                # only last year
    ])
    bookings = df(spark, "material_bookings", [
        (1, 1, "RZ", SEP, D("100.00"), None, t0),
        (2, 1, "RZ", OCT, D("50.00"), None, t0),          # booked a month later, dated by production
        (2, 1, "RZ", OCT, D("50.00"), None, t0),          # exact repeat
        (3, None, "RZ", SEP, D("70.00"), None, t0),       # no lot
        (4, 99, "RZ", SEP, D("70.00"), None, t0),         # unknown lot
        (5, 3, "RZ", SEP, None, None, t0),                # no amount
        (6, 3, "RZ", SEP, D("-10.00"), None, t0),         # credit note
        (7, 5, "RZ", SEP_LAST_YEAR, D("40.00"), None, t0)])
    pools = df(spark, "overhead_pools", [
        (SEP, "300001", "電力費", D("50.00"), t0),
        (SEP, "300001", "電力費", D("60.00"), datetime(2026, 10, 5)),   # restated, latest wins
        (SEP, "300001", "労務費", D("0.01"), t0)])
    budgets = df(spark, "cost_budgets", [
        (SEP, "300001", "M1", D("0.00"), "当初", t0),
        (SEP, "300001", "M2", D("100.00"), "当初", t0),
        (SEP, "300001", "M2", D("80.00"), "修正1", datetime(2026, 10, 1))])
    staged_lots = staging.stage_lots(lots, factories, products)
    staged_bookings = staging.stage_bookings(bookings, lots)
    fact = costing.build_cost_fact(staged_lots, staged_bookings, pools, budgets, factories, products, customers,
                                   with_measures=True)
    mart = costing.build_variance_mart(fact, keep_measures=True)
    rows = {(r.target_month, r.product_code): r for r in mart.collect()}
    return {"lots": lots, "bookings": bookings, "pools": pools, "budgets": budgets, "rows": rows,
            "staged_lots": staged_lots, "staged_bookings": staged_bookings, "masters": masters}


def test_staging_settles_repeats_corrections_and_rejects(model):
    lots = {r.lot_id: r for r in model["staged_lots"].collect()}
    assert set(lots) == {1, 2, 3, 5}
    assert lots[3].qty_kg == D("20.00")


def test_bookings_rejected_and_deduplicated(model):
    ids = sorted(r.booking_id for r in model["staged_bookings"].collect())
    assert ids == [1, 2, 6, 7]


def test_quarantine_lists_each_reason(spark, model):
    factories, products, _ = model["masters"]
    q = staging.quarantine(model["lots"], model["bookings"], factories, products).collect()
    got = sorted((r.source_table, r.row_id, r.reason, r.n_rows) for r in q)
    assert got == [("material_bookings", 3, "null_lot", 1), ("material_bookings", 4, "unknown_lot", 1),
                   ("material_bookings", 5, "null_amount", 1), ("production_lots", 3, "negative_qty", 1),
                   ("production_lots", 4, "unknown_product", 1)]


def test_material_dated_by_production_month(model):
    assert model["rows"][(SEP, "600001")].direct_material_cost == D("150.00")
    assert model["rows"][(SEP, "600003")].direct_material_cost == D("-10.00")


def test_indirect_allocated_by_hours_half_up(model):
    # Pool 60.01 over hours 3 : 1 : 2.
    r = model["rows"]
    assert r[(SEP, "600001")].indirect_cost == D("30.01")   # 30.005 rounds up
    assert r[(SEP, "600002")].indirect_cost == D("10.00")   # 10.0016...
    assert r[(SEP, "600003")].indirect_cost == D("20.00")   # 20.0033...


def test_allocations_add_up_to_the_pool_within_a_cent_per_product(spark, model):
    alloc = costing.allocate_indirect_cost(model["staged_lots"], model["pools"]).collect()
    total = sum(r.allocated for r in alloc)
    assert abs(total - D("60.01")) <= D("0.01") * 3


def test_zero_budget_is_no_budget_with_full_variance(model):
    r = model["rows"][(SEP, "600001")]
    assert r.budget_cost == D("0.00")
    assert r.cost_budget_status == "NO_BUDGET"
    assert r.cost_budget_variance_amount == r.total_cost
    assert r.cost_budget_variance_rate is None


def test_latest_budget_version_is_allocated(model):
    assert model["rows"][(SEP, "600003")].budget_cost == D("80.00")


def test_zero_kg_gives_null_cost_per_kg(model):
    r = model["rows"][(SEP, "600002")]
    assert r.production_qty_kg == D("0.00")
    assert r.cost_per_production_kg is None
    assert r.defect_rate is None


def test_prior_year_cost_and_rates(model):
    rows = model["rows"]
    assert rows[(SEP, "600002")].prior_year_total_cost == rows[(SEP_LAST_YEAR, "600002")].total_cost
    new = rows[(SEP, "600001")]
    assert new.prior_year_total_cost == D("0.00") and new.cost_yoy_rate is None
    assert (SEP, "600003") in rows and (SEP_LAST_YEAR, "600003") not in rows


def test_production_ratios_use_sums(model):
    r = model["rows"][(SEP, "600001")]
    assert r.defect_rate == pytest.approx(1.5 / 30.0)
    assert r.productivity_vs_standard_rate == pytest.approx(1.0)


def test_rank_within_month_and_factory(model):
    sep = sorted((r.cost_budget_variance_rank, r.cost_budget_variance_amount)
                 for (m, _), r in model["rows"].items() if m == SEP)
    assert [k for k, _ in sep] == [1, 2, 3]
    assert sep[0][1] >= sep[1][1] >= sep[2][1]


def test_closed_figures_keep_lots_that_change_month_later(spark, masters, tmp_path):
    first, second = "600001", "600002"
    tables = dict(zip(("factories", "products", "customers"), masters))
    tables["production_lots"] = df(spark, "production_lots", [
        lot(1, date(2026, 8, 20), first, "M1", "1.00", "1.00", datetime(2026, 9, 1)),
        lot(1, date(2026, 9, 2), first, "M1", "1.00", "1.00", datetime(2026, 9, 20)),     # after August closed
        lot(2, date(2026, 9, 10), second, "M1", "1.00", "1.00", datetime(2026, 9, 15)),
        lot(2, date(2026, 8, 10), second, "M1", "1.00", "1.00", datetime(2026, 10, 5)),   # before September closed
        lot(3, date(2026, 9, 10), second, "M1", "1.00", "1.00", datetime(2026, 9, 15)),
        lot(3, date(2026, 8, 10), second, "M1", "1.00", "1.00", datetime(2026, 10, 12))])  # after September closed
    tables["material_bookings"] = df(spark, "material_bookings", [
        (1, 1, "RZ", AUG, D("100.00"), None, datetime(2026, 9, 1)),
        (2, 2, "RZ", SEP, D("30.00"), None, datetime(2026, 9, 15)),
        (3, 3, "RZ", SEP, D("7.00"), None, datetime(2026, 9, 15))])
    tables |= {name: df(spark, name, []) for name in ("overhead_pools", "cost_budgets")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.target_month: (r.closed_total_cost, r.current_total_cost, r.total_change, r.rows_changed)
             for r in restatement_impact(spark, str(tmp_path)).collect()}
    assert found == {AUG: (D("100.00"), D("37.00"), D("-63.00"), 2), SEP: (D("107.00"), D("100.00"), D("-7.00"), 1)}
