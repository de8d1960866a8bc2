"""Keeping the stored variance mart up to date with rows that arrive after it was built."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start, shift_month
from ..operators import costing
from ..session import work_dir
from ..sources.store import replace_partition, write_partitioned
from ..sources.tables import Tables
from .model import CostModel

CUTOFF = datetime(2026, 10, 10)
#: Figures whose change makes a row of the mart a changed one.
COMPARED = ["direct_material_cost", "indirect_cost", "budget_cost", "production_qty_kg", "prior_year_total_cost"]
SHOWN = ["total_cost", "budget_cost", "prior_year_total_cost"]


def months_reached(t: Tables, since: datetime) -> list[date]:
    """Months whose own cost may differ because of rows loaded after ``since``.

    A new row of a lot counts in every month that any row of the lot names, and so does a booking on it.
    """
    new = F.col("loaded_at") > F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    lots = t.production_lots.filter(new).select("lot_id").union(t.material_bookings.filter(new).select("lot_id")).distinct()
    months = t.production_lots.join(lots, "lot_id", "left_semi").select(month_start(F.col("produced_on")).alias("month"))
    for table in (t.overhead_pools, t.cost_budgets):
        months = months.union(table.filter(new).select("target_month"))
    return sorted(r.month for r in months.distinct().collect() if r.month)


def refresh_mart(spark: SparkSession, t: Tables, path: str, since: datetime) -> DataFrame:
    """Bring the mart stored at ``path``, built from rows loaded up to ``since``, up to date; returns its changes.

    Only months that rows loaded since then can reach are computed from the uploads.  The month 12 months later
    shows their cost as its prior year's; it and the months a year earlier are taken from the stored mart, where
    their own cost still holds.  Only months that differ are written.  What is to be written is stored elsewhere
    first, so a run that stops is simply repeated.
    """
    months = months_reached(t, since)
    month = F.col("target_month")
    checked = month.isin({*months, *(shift_month(m, 12) for m in months)})
    mart = spark.read.parquet(path).select(*costing.MART_COLUMNS)
    stored = mart.filter(checked)
    fresh = stored.limit(0)
    if months:
        kept = mart.filter(month.isin({shift_month(m, by) for m in months for by in (-12, 12)} - {*months}))
        computed = CostModel(t, periods=[(m, m) for m in months]).mart
        fresh = costing.add_prior_year(computed.unionByName(kept)).filter(checked)

    whole = F.struct(*costing.MART_COLUMNS)
    both = stored.select(*costing.KEY, whole.alias("old")).join(fresh.select(*costing.KEY, whole.alias("new")), costing.KEY, "full")
    compared = work_dir(spark, "mart-changes")
    both.write.parquet(compared)
    both = spark.read.parquet(compared)

    differs = both.groupBy("target_month").agg(F.bool_or(~F.col("old").eqNullSafe(F.col("new"))).alias("differs"), F.count("new").alias("rows"))
    differs = differs.filter("differs").collect()
    rows = both.filter(F.col("target_month").isin([r.target_month for r in differs]) & F.col("new").isNotNull()).select("new.*")
    write_partitioned(rows, path)
    for month in (r.target_month for r in differs if not r.rows):
        replace_partition(rows.limit(0), path, month.isoformat())

    old, new = F.col("old"), F.col("new")
    figures = lambda row: F.struct(*(row[c] for c in COMPARED))
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(figures(old) != figures(new), "changed")
    columns = [c for name in SHOWN for c in (old[name].alias(f"{name}_before"), new[name].alias(name))]
    return both.withColumn("change", change).filter("change is not null").select(*costing.KEY, "change", *columns)


def refresh_changed_months(spark: SparkSession, base_dir: str, cutoff: datetime = CUTOFF, store: str | None = None) -> DataFrame:
    """Store the mart as it was known at the cutoff, bring it up to date, and list the rows that changed."""
    store = store or work_dir(spark, "refreshed-mart")
    write_partitioned(CostModel.of(spark, base_dir, cutoff).mart, store, replace_all=True)
    return refresh_mart(spark, Tables(spark, base_dir), store, cutoff)
