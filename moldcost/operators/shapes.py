"""Question shapes over the cost view: filter, aggregate, breakdown, trend, comparisons, rankings.

A question is a metric, an inclusive month range, name filters, up to two group-by
dimensions, an optional comparison and an optional ranking.  Each shape is a few
DataFrame operations that Catalyst plans: the month range is a filter on the view's
partition column (a stored view is read one partition per month), aggregation is
partial before the shuffle, and row caps become a top-k (TakeOrderedAndProject).
A comparison reads both periods in the same scan and aggregates them together with
conditional sums, so it needs no join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import catalog
from ..functions.dates import lit_date, shift_month
from ..functions.money import as_money, ratio
from .metrics import DIM_COLUMNS, MEASURES, metric_from_sums

COMPARE_SHIFT = {"prev_year": 12, "prev_month": 1}


def scan_period(view: DataFrame, start: date, end: date) -> DataFrame:
    """Rows with target_month in [start, end]; the range may cover at most 36 months."""
    n = (end.year - start.year) * 12 + end.month - start.month + 1
    if n < 1 or n > catalog.MAX_MONTHS:
        raise ValueError(f"period {start}..{end} must cover 1 to {catalog.MAX_MONTHS} months")
    return view.filter(F.col("target_month").between(lit_date(start), lit_date(end)))


def filter_dimensions(view: DataFrame, filters: dict[str, list[str]] | None) -> DataFrame:
    """Equality on canonical names: OR within one dimension, AND across dimensions."""
    for dim, values in (filters or {}).items():
        if dim not in catalog.FILTER_DIMS:
            raise ValueError(f"unknown filter dimension {dim!r}")
        view = view.filter(F.col(DIM_COLUMNS[dim]).isin(list(values)))
    return view


def _group_columns(group_by: list[str] | None) -> list[str]:
    group_by = list(group_by or [])
    if len(group_by) > catalog.MAX_GROUP_BY:
        raise ValueError(f"at most {catalog.MAX_GROUP_BY} group-by dimensions")
    for d in group_by:
        if d not in catalog.GROUP_DIMS:
            raise ValueError(f"unknown dimension {d!r}")
    return [DIM_COLUMNS[d] for d in group_by]


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias("s_" + m) for m in MEASURES])


def _order(value: str, keys: list[str], descending: bool = True) -> list[Column]:
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return [v] + [F.col(k).asc_nulls_last() for k in keys]


def with_position(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already capped result 1, 2, ... in ``order``."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def aggregate(view: DataFrame, metrics: list[str], start: date, end: date,
              filters: dict[str, list[str]] | None = None) -> DataFrame:
    """One row with each requested metric over the period."""
    rows = filter_dimensions(scan_period(view, start, end), filters)
    sums = rows.agg(*[F.sum(m).alias("s_" + m) for m in MEASURES])
    return sums.select(*[metric_from_sums(m).alias(m) for m in metrics])


def breakdown(view: DataFrame, metric: str, start: date, end: date, group_by: list[str],
              filters: dict[str, list[str]] | None = None, limit: int = catalog.MAX_ROWS,
              descending: bool = True) -> DataFrame:
    """The metric per group, largest first, ties by the group keys, capped at ``limit`` rows."""
    keys = _group_columns(group_by)
    if not keys:
        raise ValueError("a breakdown needs a dimension")
    rows = filter_dimensions(scan_period(view, start, end), filters)
    out = _sums(rows, keys).select(*keys, metric_from_sums(metric).alias(metric))
    return out.orderBy(*_order(metric, keys, descending)).limit(limit)


def trend(view: DataFrame, metrics: list[str], start: date, end: date,
          filters: dict[str, list[str]] | None = None, by: str | None = None) -> DataFrame:
    """Metrics by month, ascending, optionally split by one more dimension; gaps are not filled."""
    keys = ["target_month"] + (_group_columns([by]) if by else [])
    rows = filter_dimensions(scan_period(view, start, end), filters)
    out = _sums(rows, keys).select(*keys, *[metric_from_sums(m).alias(m) for m in metrics])
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def compare(view: DataFrame, metric: str, start: date, end: date, compare_to: str,
            group_by: list[str] | None = None, filters: dict[str, list[str]] | None = None) -> DataFrame:
    """The metric for the period and the same period shifted back, per group found in either.

    Columns: keys, value, previous, diff = value - previous, rate = diff / abs(previous).
    A missing side counts 0 for amounts and null for ratios.
    """
    shift = COMPARE_SHIFT[compare_to]
    keys = _group_columns(group_by)
    p_start, p_end = shift_month(start, -shift), shift_month(end, -shift)
    m = F.col("target_month")
    in_cur = m.between(lit_date(start), lit_date(end))
    in_prev = m.between(lit_date(p_start), lit_date(p_end))
    rows = filter_dimensions(view.filter(in_cur | in_prev), filters)
    # A row can fall in both periods when they overlap; it then counts once in each.
    sides = F.array_compact(F.array(
        F.when(in_cur, F.struct(F.lit(True).alias("cur"), m.alias("month"))),
        F.when(in_prev, F.struct(F.lit(False).alias("cur"), F.add_months(m, shift).alias("month")))))
    exploded = rows.select("*", F.explode(sides).alias("_side"))
    if "target_month" in keys:
        exploded = exploded.withColumn("target_month", F.col("_side.month"))
    cur = F.col("_side.cur")
    aggs = []
    for meas in MEASURES:
        aggs.append(F.sum(F.when(cur, F.col(meas))).alias("c_" + meas))
        aggs.append(F.sum(F.when(~cur, F.col(meas))).alias("p_" + meas))
    aggs += [F.count(F.when(cur, 1)).alias("_n_cur"), F.count(F.when(~cur, 1)).alias("_n_prev")]
    sums = exploded.groupBy(*keys).agg(*aggs)
    value = metric_from_sums(metric, "c_")
    previous = metric_from_sums(metric, "p_")
    if metric in ("cost_budget_variance_rate", "cost_per_kg"):
        value = F.when(F.col("_n_cur") > 0, value)
        previous = F.when(F.col("_n_prev") > 0, previous)
        out = sums.select(*keys, value.alias("value"), previous.alias("previous"))
        diff = F.col("value") - F.col("previous")
    else:
        out = sums.select(*keys, value.alias("value"), previous.alias("previous"))
        diff = as_money(F.col("value") - F.col("previous"))
    out = out.withColumn("diff", diff)
    return out.withColumn("rate", ratio(F.col("diff"), F.abs(F.col("previous"))))


def ranking(view: DataFrame, metric: str, start: date, end: date, group_by: list[str],
            limit: int, descending: bool = True, filters: dict[str, list[str]] | None = None) -> DataFrame:
    """Top (or bottom) ``limit`` groups by the metric, company-wide unless filtered, numbered."""
    if not 1 <= limit <= catalog.MAX_RANKING_LIMIT:
        raise ValueError(f"ranking limit must be 1 to {catalog.MAX_RANKING_LIMIT}")
    keys = _group_columns(group_by)
    top = breakdown(view, metric, start, end, group_by, filters, limit, descending)
    return with_position(top, _order(metric, keys, descending)).select("position", *keys, metric)


def ranking_by_change(view: DataFrame, metric: str, start: date, end: date, compare_to: str,
                      group_by: list[str], by: str = "diff", limit: int = 5, descending: bool = True,
                      filters: dict[str, list[str]] | None = None) -> DataFrame:
    """Top (or bottom) groups by the change against the comparison period (``diff`` or ``rate``)."""
    if by not in ("diff", "rate"):
        raise ValueError("ranking by change orders by diff or rate")
    if not 1 <= limit <= catalog.MAX_RANKING_LIMIT:
        raise ValueError(f"ranking limit must be 1 to {catalog.MAX_RANKING_LIMIT}")
    keys = _group_columns(group_by)
    changes = compare(view, metric, start, end, compare_to, group_by, filters)
    order = _order(by, keys, descending)
    top = changes.orderBy(*order).limit(limit)
    return with_position(top, order).select("position", *keys, "value", "previous", "diff", "rate")
