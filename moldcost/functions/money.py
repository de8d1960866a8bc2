"""Exact money arithmetic on decimal columns.

Amounts are decimal(18,2) yen.  Allocations and report figures round half up (away
from zero) at a fixed number of places; doing that through decimal division would
round twice (Spark keeps about six fractional digits), so ratios are rounded here
with integer arithmetic on cents, which is exact for any amount that fits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "decimal(38,0)"


def as_money(c: Column) -> Column:
    """Cast to the money type decimal(18,2)."""
    return c.cast("decimal(18,2)")


def _cents(c: Column) -> Column:
    return (c * 100).cast(INT)


def _round_div(n: Column, d: Column) -> Column:
    """Round n / d half away from zero to an integer; both integral decimals, d != 0."""
    a = F.abs(n)
    b = F.abs(d)
    top = a * 2 + b
    q = (top - F.pmod(top, b * 2)) / (b * 2)
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def round_ratio(num: Column, den: Column, places: int, factor: int = 1) -> Column:
    """``round_half_up(num * factor / den, places)`` computed exactly; null when den is 0 or null.

    ``num`` and ``den`` are decimals with at most two fractional digits.
    """
    n = _cents(num) * F.lit(factor * 10 ** places).cast(INT)
    d = _cents(den)
    q = _round_div(n, d)
    out = (q / F.lit(10 ** places).cast(INT)).cast(f"decimal(18,{places})")
    return F.when(d != 0, out)


def allocate(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` rounded half up to the cent; null when whole is 0."""
    n = _cents(amount) * _cents(part)
    d = _cents(whole)
    q = _round_div(n, d)
    return F.when(_cents(whole) != 0, (q / 100).cast("decimal(18,2)"))


def beyond_scaled(amount: Column, base: Column, part: Column, whole: Column) -> Column:
    """``amount - base * part / whole`` rounded half up to the cent; null when whole is 0."""
    d = _cents(whole)
    q = _round_div(_cents(amount) * d - _cents(base) * _cents(part), d)
    return F.when(d != 0, (q / 100).cast("decimal(18,2)"))


def ratio(num: Column, den: Column) -> Column:
    """A ratio of two sums as a double; null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def man(c: Column) -> Column:
    """Amount in units of 10,000 yen, rounded half up to one place."""
    return F.round(c / 10000, 1).cast("decimal(18,1)")
