"""Load jobs of ``(spark, base_dir)``: staging uploads, merging restatements, loading sales.

Each job writes its stored table under ``out_dir`` (by default a fresh folder under the
session's checkpoint folder) partitioned by month, and returns the stored table read
back, so what is returned is what a later job will read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.dates import lit_date
from ..operators import costing, report
from ..session import work_dir
from ..sources import cost_files, staging
from ..sources.store import merge_latest, replace_partition, write_partitioned
from ..sources.tables import SCHEMAS, Tables
from .model import CostModel


def _stored(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def stage_and_write_lots(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Stage every uploaded lot row, quarantine rejects, write lot history by month."""
    staging.production_quarantine(t.production_lots, t.factories, t.products).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine/production_lots")
    lots = staging.stage_lots(t.production_lots, t.factories, t.products)
    write_partitioned(lots, f"{out_dir}/lot_history", replace_all=True, spread_by=["lot_id"])
    return _stored(spark, f"{out_dir}/lot_history", staging.LOT_COLUMNS)


def stage_and_write_bookings(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Stage every booking row, quarantine rejects, write bookings by production month."""
    staging.booking_quarantine(t.material_bookings, t.production_lots).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine/material_bookings")
    bookings = staging.stage_bookings(t.material_bookings, t.production_lots)
    write_partitioned(bookings, f"{out_dir}/bookings", replace_all=True, spread_by=["booking_id"])
    return _stored(spark, f"{out_dir}/bookings", staging.BOOKING_COLUMNS)


def ingest_production_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staged lot history: one row per accepted lot, its latest load, dated by production month."""
    return stage_and_write_lots(spark, Tables(spark, base_dir), out_dir or work_dir(spark, "lots"))


def ingest_material_bookings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staged material bookings tied to lots, dated by the lot's production month."""
    return stage_and_write_bookings(spark, Tables(spark, base_dir), out_dir or work_dir(spark, "bookings"))


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected production or booking row with its reason."""
    t = Tables(spark, base_dir)
    return staging.quarantine(t.production_lots, t.material_bookings, t.factories, t.products)


def upload_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per production upload file: rows, repeats, corrections, late rows and rejections."""
    t = Tables(spark, base_dir)
    return staging.upload_quality(t.production_lots, t.factories, t.products)


def replace_month_partition(spark: SparkSession, base_dir: str, month: date = catalog.REPORT_MONTH,
                            out_dir: str | None = None) -> DataFrame:
    """Reload one month of lot history from the uploads; other months stay as written."""
    out_dir = out_dir or work_dir(spark, "reload")
    t = Tables(spark, base_dir)
    stage_and_write_lots(spark, t, out_dir)
    reloaded = staging.stage_lots(t.production_lots, t.factories, t.products).filter(
        F.col("target_month") == lit_date(month))
    replace_partition(reloaded, f"{out_dir}/lot_history", month.isoformat())
    return _stored(spark, f"{out_dir}/lot_history",
                   ["lot_id", "target_month", "factory_code", "product_code", "hours", "qty_kg", "loaded_at"])


def upsert_overhead_pools(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge pool uploads into the stored pool table: per month, factory and cost item the latest wins."""
    store = store or work_dir(spark, "pools")
    rows = Tables(spark, base_dir).overhead_pools.select("target_month", "factory_code", "cost_item", "amount",
                                                          "loaded_at")
    merged = merge_latest(spark, store, rows, ["target_month", "factory_code", "cost_item"], "target_month")
    return merged.select(*rows.columns)


def upsert_cost_budgets(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge budget uploads into the stored budget table: per month, factory and machine the latest wins."""
    store = store or work_dir(spark, "budgets")
    rows = Tables(spark, base_dir).cost_budgets.select("target_month", "factory_code", "machine_code", "amount",
                                                        "budget_version", "loaded_at")
    merged = merge_latest(spark, store, rows, ["target_month", "factory_code", "machine_code"], "target_month")
    return merged.select(*rows.columns)


def load_sales_figures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales actuals by product and sales budgets by customer in one history table by month."""
    out_dir = out_dir or work_dir(spark, "sales")
    t = Tables(spark, base_dir)
    actuals = t.sales_actuals
    actuals.filter(F.col("amount").isNull()).withColumn("reason", F.lit("null_amount")).write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine/sales_actuals")
    rows = (actuals.filter(F.col("amount").isNotNull())
                   .select(F.lit("actual").alias("kind"), "target_month", "factory_code", "product_code",
                           F.lit(None).cast("string").alias("customer_code"), "amount")
            .unionByName(t.sales_budgets.select(F.lit("budget").alias("kind"), "target_month", "factory_code",
                                                F.lit(None).cast("string").alias("product_code"),
                                                "customer_code", "amount")))
    write_partitioned(rows, f"{out_dir}/sales_history", replace_all=True, spread_by=["factory_code"])
    return _stored(spark, f"{out_dir}/sales_history",
                   ["kind", "target_month", "factory_code", "product_code", "customer_code", "amount"])


def ingest_cost_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the uploaded cost files line by line: figures by kind and month, bad lines with their reason."""
    return cost_files.ingest_cost_files(Tables(spark, base_dir).upload_lines, out_dir or work_dir(spark, "cost-lines"))


def build_cost_fact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly cost fact, written partitioned by month."""
    out_dir = out_dir or work_dir(spark, "cost-fact")
    write_partitioned(CostModel.of(spark, base_dir).fact, out_dir, replace_all=True)
    return _stored(spark, out_dir, costing.FACT_COLUMNS)


def build_variance_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide budget-variance mart, written partitioned by month."""
    out_dir = out_dir or work_dir(spark, "mart")
    write_partitioned(CostModel.of(spark, base_dir).mart, out_dir, replace_all=True)
    return _stored(spark, out_dir, costing.MART_COLUMNS)


def _tables_from_store(spark: SparkSession, t: Tables, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame,
                                                                               DataFrame]:
    lots = spark.read.parquet(f"{out_dir}/lot_history")
    bookings = spark.read.parquet(f"{out_dir}/bookings")
    pools = spark.read.parquet(f"{out_dir}/pools")
    budgets = spark.read.parquet(f"{out_dir}/budgets")
    return lots, bookings, pools, budgets


def month_close_run(spark: SparkSession, base_dir: str, month: date = catalog.REPORT_MONTH,
                    threshold: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """One month's close: stage, merge, rebuild the month's mart partition, write report rows and alerts.

    Every step replaces what it writes (whole staged tables, merged keys, the month's
    partitions), so a rerun after a stop, or with the same input, leaves the same outputs.
    The mart for the month is built from the stored tables, reading only the month and
    the same month a year earlier.
    """
    out_dir = out_dir or work_dir(spark, "month-close")
    t = Tables(spark, base_dir)
    stage_and_write_lots(spark, t, out_dir)
    stage_and_write_bookings(spark, t, out_dir)
    merge_latest(spark, f"{out_dir}/pools", t.overhead_pools.select(*SCHEMAS["overhead_pools"].names),
                 ["target_month", "factory_code", "cost_item"], "target_month")
    merge_latest(spark, f"{out_dir}/budgets", t.cost_budgets.select(*SCHEMAS["cost_budgets"].names),
                 ["target_month", "factory_code", "machine_code"], "target_month")
    lots, bookings, pools, budgets = _tables_from_store(spark, t, out_dir)
    months = [lit_date(month), F.add_months(lit_date(month), -12)]
    fact = costing.build_cost_fact(lots, bookings, pools, budgets, t.factories, t.products, t.customers,
                                   with_measures=True).filter(F.col("target_month").isin(*months))
    mart = costing.build_variance_mart(fact, keep_measures=True).filter(F.col("target_month") == lit_date(month))
    stored = replace_partition(mart, f"{out_dir}/mart_measures", month.isoformat()).withColumn("target_month", lit_date(month))
    replace_partition(report.worst_n_by_factory(stored, month, 10), f"{out_dir}/worst_rows", month.isoformat())
    replace_partition(report.threshold_alerts(stored, month, threshold), f"{out_dir}/alerts", month.isoformat())
    return report.factory_summary(stored, month)
