"""Fiscal years start in April and are named by their starting year; H1 is April to September."""

from __future__ import annotations

from datetime import date

from moldcost.functions.dates import fiscal_calendar

CASES = [(date(2026, 3, 31), 2025, "H2"), (date(2026, 4, 1), 2026, "H1"), (date(2026, 9, 30), 2026, "H1"),
         (date(2026, 10, 1), 2026, "H2"), (date(2027, 1, 15), 2026, "H2"), (date(2023, 4, 1), 2023, "H1")]


def test_fiscal_calendar(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in CASES], "d date")
    got = {r.d: (r.fiscal_year, r.fiscal_half) for r in fiscal_calendar(df, "d").collect()}
    assert got == {d: (y, h) for d, y, h in CASES}
