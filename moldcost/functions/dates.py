"""Fiscal calendar columns.  Fiscal years start in April and are named by their starting year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 4


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(c.cast("date"), "month")


def fiscal_year(c: Column) -> Column:
    """Fiscal year of a date: the calendar year of the date three months earlier."""
    return F.year(F.add_months(c.cast("date"), -(FISCAL_START_MONTH - 1))).cast("int")


def fiscal_half(c: Column) -> Column:
    """H1 for April to September, H2 for October to March."""
    m = F.month(c)
    return F.when((m >= 4) & (m <= 9), F.lit("H1")).otherwise(F.lit("H2"))


def week_start(c: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", c.cast("timestamp_ntz")).cast("date")


def month_close(month: Column) -> Column:
    """When a month closes: 00:00 on the 10th day of the following month."""
    return F.date_add(F.add_months(month, 1), 9).cast("timestamp_ntz")


def lit_date(d: date) -> Column:
    return F.lit(d).cast("date")


def shift_month(d: date, months: int) -> date:
    """Calendar month arithmetic on first-of-month dates."""
    idx = d.year * 12 + (d.month - 1) + months
    return date(idx // 12, idx % 12 + 1, 1)


def fiscal_year_of(d: date) -> int:
    return d.year if d.month >= FISCAL_START_MONTH else d.year - 1


def fiscal_calendar(df, date_col: str, prefix: str = ""):
    """Add ``fiscal_year`` (named for its starting April) and ``fiscal_half`` (H1, H2) for a date column."""
    d = F.col(date_col)
    return df.withColumn(prefix + "fiscal_year", fiscal_year(d)).withColumn(prefix + "fiscal_half", fiscal_half(d))
