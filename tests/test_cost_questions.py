"""Analyses of cost changes and of where money went, worked out by hand on small tables."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from moldcost.operators import analysis

from test_cost_edges import df, lot, masters

SEP, AUG, OCT = date(2026, 9, 1), date(2026, 8, 1), date(2026, 10, 1)
LOADED = datetime(2026, 9, 30)
FACT = "target_month date, factory_code string, product_code string, total_cost decimal(18,2), direct_material_cost decimal(18,2), production_qty_kg decimal(18,2)"


def fact(spark, *rows):
    return spark.createDataFrame([(m, "300001", p, *map(D, figures)) for m, p, *figures in rows], FACT)


def test_cost_changes_split_exactly(spark):
    last_year = date(2025, 9, 1)
    rows = fact(spark, (last_year, "1", "100.00", "60.00", "30.00"), (SEP, "1", "200.00", "90.00", "40.00"),
                (last_year, "2", "10.01", "0.01", "2.00"), (SEP, "2", "5.00", "0.00", "1.00"),
                (SEP, "3", "7.00", "7.00", "1.00"), (last_year, "4", "8.00", "1.00", "1.00"),
                (last_year, "5", "8.00", "1.00", "0.00"), (SEP, "5", "9.00", "1.00", "4.00"), (OCT, "6", "1.00", "1.00", "1.00"))
    got = {(r.target_month, r.product_code): tuple(str(x) for x in r[3:]) for r in analysis.cost_change_drivers(rows).collect()}
    assert got == {
        (SEP, "1"): ("100.00", "200.00", "100.00", "33.33", "10.00", "56.67", "0.00"),
        # Half a cent is rounded away from zero: -5.005 and -0.005.
        (SEP, "2"): ("10.01", "5.00", "-5.01", "-5.01", "-0.01", "0.01", "0.00"),
        (SEP, "3"): ("0.00", "7.00", "7.00", "0.00", "0.00", "0.00", "7.00"),
        (SEP, "4"): ("8.00", "0.00", "-8.00", "0.00", "0.00", "0.00", "-8.00"),
        (SEP, "5"): ("8.00", "9.00", "1.00", "0.00", "0.00", "0.00", "1.00"),
        (OCT, "6"): ("0.00", "1.00", "1.00", "0.00", "0.00", "0.00", "1.00")}


def test_new_and_lost_products_end_with_the_data(spark):
    rows = fact(spark, (AUG, "1", "1.00", "1.00", "1.00"), (SEP, "2", "5.00", "0.00", "1.00"))
    assert {r.target_month for r in analysis.new_and_lost_products(rows).collect()} == {AUG, SEP}


def test_cost_items_are_compared_with_the_same_months(spark):
    allocated = spark.createDataFrame(
        [(date(2025, 4, 1), "1", "power", D("10.00")), (date(2025, 12, 1), "1", "power", D("30.00")), (date(2026, 4, 1), "1", "power", D("15.00")),
         (date(2026, 4, 1), "1", "rent", D("5.00")), (OCT, "1", "power", D("99.00"))],
        "target_month date, product_code string, cost_item string, allocated decimal(18,2)")
    products = spark.createDataFrame([("1", "one")], "product_code string, product_name string")
    got = {(r.fiscal_year, r.cost_item): (str(r.amount), str(r.previous), str(r["diff"]), r.rate, r.item_share)
           for r in analysis.cost_item_breakdown(allocated, products, SEP).collect()}
    assert got == {(2025, "power"): ("40.00", "0.00", "40.00", None, 1.0), (2026, "power"): ("15.00", "10.00", "5.00", 0.5, 0.75),
                   (2026, "rent"): ("5.00", "0.00", "5.00", None, 0.25)}


def test_machine_ratios_divide_sums(spark):
    columns = "target_month date, factory_code string, machine_code string, hours decimal(18,2), standard_hours decimal(18,2), qty_kg decimal(18,2), defect_kg decimal(18,2)"
    lots = [(AUG, "M1", "2.00", "1.00", "10.00", "1.00"), (SEP, "M1", "1.00", "2.00", "10.00", None), (SEP, "M1", "3.00", "2.00", "30.00", "4.00"),
            (SEP, "M1", "4.00", None, "40.00", None), (SEP, "M2", "0.00", None, "0.00", None)]
    rows = spark.createDataFrame([(m, "300001", machine, *(f and D(f) for f in figures)) for m, machine, *figures in lots], columns)
    got = {(r.target_month, r.machine_code): tuple(r[3:]) for r in analysis.machine_productivity(rows).collect()}
    assert got == {(AUG, "M1"): (1, D("2.00"), D("10.00"), 0.5, 5.0, 0.1, None), (SEP, "M1"): (3, D("8.00"), D("80.00"), 1.0, 10.0, 0.05, 0.5),
                   (SEP, "M2"): (1, D("0.00"), D("0.00"), None, None, None, None)}


def test_every_amount_has_one_fate(spark, masters):
    factories, products, _ = masters
    later = datetime(2026, 10, 3)
    lots = df(spark, "production_lots", [
        lot(1, date(2026, 9, 3), "600001", "M1", "3.00", "30.00", LOADED),
        lot(1, date(2026, 10, 3), "600001", "M1", "3.00", "-1.00", later),  # a rejected correction
        lot(2, date(2026, 9, 3), "699999", "M1", "3.00", "30.00", LOADED), lot(2, date(2026, 8, 3), "699999", "M1", "3.00", "30.00", later),
        lot(3, date(2026, 8, 3), "600001", "M2", "0.00", "30.00", LOADED)])
    bookings = df(spark, "material_bookings", [
        (1, 1, "RZ", OCT, D("100.00"), None, LOADED), (1, 1, "RZ", OCT, D("100.00"), None, LOADED), (2, 1, "RZ", SEP, D("-5.00"), None, LOADED),
        (3, 2, "RZ", SEP, D("7.00"), None, LOADED), (4, 99, "RZ", SEP, D("8.00"), None, LOADED), (5, None, "RZ", SEP, D("9.00"), None, LOADED),
        (6, 1, "RZ", SEP, None, None, LOADED)])
    pools = df(spark, "overhead_pools", [(SEP, "300001", "rent", D("1.00"), LOADED), (SEP, "300001", "rent", D("2.00"), later),
                                         (AUG, "300001", "rent", D("4.00"), LOADED), (OCT, "300001", "rent", D("8.00"), LOADED)])
    budgets = df(spark, "cost_budgets", [(SEP, "300001", "M1", D("3.00"), "v", LOADED), (SEP, "300001", "M2", D("6.00"), "v", LOADED)])
    got = {tuple(r[:4]): (r.entries, str(r.amount)) for r in analysis.trace_money(lots, bookings, pools, budgets, factories, products).collect()}
    assert got == {
        ("material", SEP, "300001", "in_mart"): (2, "95.00"), ("material", AUG, "300001", "lot_rejected"): (1, "7.00"),
        ("material", SEP, None, "no_lot"): (2, "17.00"), ("overhead", SEP, "300001", "in_mart"): (1, "2.00"),
        ("overhead", AUG, "300001", "no_production"): (1, "4.00"), ("overhead", OCT, "300001", "no_production"): (1, "8.00"),
        ("budget", SEP, "300001", "in_mart"): (1, "3.00"), ("budget", SEP, "300001", "no_production"): (1, "6.00")}
