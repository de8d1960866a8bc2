"""The cost model of one data set: staged uploads, latest pools and budgets, fact and mart.

``CostModel`` wires the operators together lazily; nothing runs until a result is
asked for.  With ``cutoff`` it rebuilds the model as it was known at that time, from
the rows loaded by then.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import lit_date, month_close, shift_month
from ..functions.joins import bounded_broadcast, clustered, key_partitions
from ..operators import costing
from ..sources import staging
from ..sources.tables import Tables


def loaded_by(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Rows loaded at or before ``cutoff`` (all rows when no cutoff is given)."""
    if cutoff is None:
        return df
    return df.filter(F.col("loaded_at") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))


def loaded_by_close(df: DataFrame, month: Column) -> DataFrame:
    """Rows loaded by the close of their own month (00:00 on the 10th of the next month)."""
    return df.filter(F.col("loaded_at") <= month_close(month))


#: First and last month of a period, as first days.
Period = tuple[date, date]
#: Lot ids that are sent to every task at most.
MAX_SENT_LOTS = 2_000_000


def with_year_before(start: date, end: date) -> list[Period]:
    """A period and the same months a year earlier."""
    return [(start, end), (shift_month(start, -12), shift_month(end, -12))]


def in_periods(day: Column, periods: list[Period]) -> Column:
    """Whether a date lies in the months of any period."""
    return reduce(or_, [(day >= lit_date(start)) & (day < lit_date(shift_month(end, 1))) for start, end in periods])


def _of_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of the lots whose ``_lot_id`` is in ``ids``."""
    return df.join(ids, F.col("lot_id").eqNullSafe(F.col("_lot_id")), "left_semi")


class CostModel:
    """Lazily built DataFrames of the cost model over one set of input tables.

    ``cutoff`` rebuilds the model from rows loaded by that time.  ``as_closed`` rebuilds each
    month as it was known at that month's close, all months in one pass: a month's figures depend
    only on its own lots, bookings, pools and budgets.  ``lot_id`` is then a pair of lot and month,
    as a lot that changed month after a close counts in both.

    ``periods`` limits the model to the months asked for.  Of all uploads only the lots with any row in
    these months are settled, with all their rows and bookings, so that a lot corrected into or out of a
    month counts as it does in the whole model.  Prior-year figures need the months a year earlier, too.
    """

    def __init__(self, tables: Tables, cutoff: datetime | None = None, as_closed: bool = False,
                 periods: list[Period] | None = None):
        self.t = tables
        self.cutoff = cutoff
        self.as_closed = as_closed
        self.periods = periods

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str, cutoff: datetime | None = None,
           as_closed: bool = False, periods: list[Period] | None = None) -> "CostModel":
        return cls(Tables(spark, base_dir), cutoff, as_closed, periods)

    def _of_periods(self, df: DataFrame, day: str) -> DataFrame:
        return df.filter(in_periods(F.col(day), self.periods)) if self.periods else df

    @cached_property
    def _all_lots(self) -> DataFrame:
        return loaded_by(self.t.production_lots, self.cutoff)

    @cached_property
    def _lot_ids(self) -> DataFrame | None:
        """Ids of the lots with any row in the periods, to be sent to every task; None if they are too many."""
        ids = self._of_periods(self._all_lots, "produced_on").select(F.col("lot_id").alias("_lot_id")).distinct()
        return F.broadcast(ids) if ids.limit(MAX_SENT_LOTS + 1).count() <= MAX_SENT_LOTS else None

    def _lots_by_row(self) -> DataFrame:
        """All rows of the lots with any row in the periods, found without moving every row.

        Rows in the periods are taken as they are.  Other rows are looked up among the lots that have rows on both sides.
        """
        inside = F.coalesce(in_periods(F.col("produced_on"), self.periods), F.lit(False))
        both = (self._all_lots.groupBy(F.col("lot_id").alias("_lot_id"))
                .agg(F.bool_or(inside).alias("some"), F.bool_and(inside).alias("every"))
                .filter("some and not every").select("_lot_id"))
        others = _of_ids(self._all_lots.filter(~inside), bounded_broadcast(both, MAX_SENT_LOTS))
        return self._all_lots.filter(inside).unionByName(others)

    @cached_property
    def _partitions(self) -> int | None:
        return key_partitions(self.t.production_lots, self.t.material_bookings)

    @cached_property
    def raw_lots(self) -> DataFrame:
        lots = self._all_lots
        if self.periods:
            lots = self._lots_by_row() if self._lot_ids is None else _of_ids(lots, self._lot_ids)
        return clustered(lots, self._partitions, "lot_id")

    @cached_property
    def raw_bookings(self) -> DataFrame:
        bookings = loaded_by(self.t.material_bookings, self.cutoff)
        if self.periods and self._lot_ids is not None:  # otherwise the join with the lots leaves the others out
            bookings = _of_ids(bookings, self._lot_ids)
        return clustered(bookings, self._partitions, "lot_id")

    @cached_property
    def pools(self) -> DataFrame:
        pools = self._of_periods(loaded_by(self.t.overhead_pools, self.cutoff), "target_month")
        return loaded_by_close(pools, F.col("target_month")) if self.as_closed else pools

    @cached_property
    def budgets(self) -> DataFrame:
        budgets = self._of_periods(loaded_by(self.t.cost_budgets, self.cutoff), "target_month")
        return loaded_by_close(budgets, F.col("target_month")) if self.as_closed else budgets

    @cached_property
    def lots(self) -> DataFrame:
        settle = staging.lots_at_close if self.as_closed else staging.stage_lots
        return self._of_periods(settle(self.raw_lots, self.t.factories, self.t.products), "target_month")

    @cached_property
    def bookings(self) -> DataFrame:
        if self.as_closed:
            return staging.bookings_at_close(self.raw_bookings, self.lots)
        return staging.stage_bookings(self.raw_bookings, self.raw_lots)

    @cached_property
    def fact_measures(self) -> DataFrame:
        return costing.build_cost_fact(self.lots, self.bookings, self.pools, self.budgets, self.t.factories,
                                       self.t.products, self.t.customers, with_measures=True)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_measures.select(*costing.FACT_COLUMNS)

    @cached_property
    def view(self) -> DataFrame:
        return costing.cost_view(self.fact)

    @cached_property
    def mart_measures(self) -> DataFrame:
        """The mart plus the additive lot measures that exact report ratios need."""
        return costing.build_variance_mart(self.fact_measures, keep_measures=True)

    @cached_property
    def mart(self) -> DataFrame:
        return self.mart_measures.select(*costing.MART_COLUMNS)
