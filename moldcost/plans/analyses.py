"""Cost-model and analysis jobs of ``(spark, base_dir)``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from .. import catalog
from ..operators import analysis, costing
from ..operators.resolve import master_names
from ..sources.tables import Tables
from .model import CostModel

AS_OF_CUTOFF = datetime(2026, 10, 10, 0, 0, 0)


def direct_material_by_lot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material cost per lot dated by production month, with the part booked in other months."""
    m = CostModel.of(spark, base_dir)
    return costing.direct_material_by_lot(m.lots, m.bookings)


def allocate_indirect_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each factory-month indirect pool per cost item spread over products by hours."""
    m = CostModel.of(spark, base_dir)
    return costing.allocate_indirect_cost(m.lots, m.pools)


def allocate_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each machine-month budget spread over the products made on the machine."""
    m = CostModel.of(spark, base_dir)
    return costing.allocate_budget(m.lots, m.budgets)


def cost_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrow exploration view."""
    return CostModel.of(spark, base_dir).view


def sales_and_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, profit and the customer's sales budget on each fact row."""
    m = CostModel.of(spark, base_dir)
    return costing.sales_and_profit(m.fact, m.t.sales_actuals, m.t.sales_budgets, m.t.products)


def mart_as_of(spark: SparkSession, base_dir: str, cutoff: datetime = AS_OF_CUTOFF) -> DataFrame:
    """The cost fact as known at ``cutoff``, from rows loaded by then."""
    fact = CostModel.of(spark, base_dir, cutoff=cutoff).fact
    return fact.select("target_month", "factory_code", "product_code", "direct_material_cost", "indirect_cost",
                       "total_cost", "budget_cost", "production_qty_kg")


def restatement_impact(spark: SparkSession, base_dir: str, today: date = catalog.REFERENCE_DAY) -> DataFrame:
    """How late and corrected rows changed each closed month's figures per factory."""
    closed = CostModel.of(spark, base_dir, as_closed=True).fact
    current = CostModel.of(spark, base_dir).fact
    return analysis.restatement_impact(closed, current, today)


def chronic_overruns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products over budget three or more consecutive months at a factory."""
    return analysis.chronic_overruns(CostModel.of(spark, base_dir).mart)


def new_and_lost_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products started or stopped against the same month a year earlier, per month and factory."""
    return analysis.new_and_lost_products(CostModel.of(spark, base_dir).fact)


def machine_budget_coverage(spark: SparkSession, base_dir: str, last_month: date = date(2026, 10, 1)) -> DataFrame:
    """Machine-months with budget but no lots, lots but no budget, or a zero budget."""
    m = CostModel.of(spark, base_dir)
    return analysis.machine_budget_coverage(m.lots, costing.latest_budgets(m.budgets), last_month)


def material_booking_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material cost booked in later accounting months than its production, per month and factory."""
    m = CostModel.of(spark, base_dir)
    return analysis.material_booking_lag(m.lots, m.bookings)


def lot_cost_per_kg_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of lot material cost per kg."""
    m = CostModel.of(spark, base_dir)
    return analysis.lot_cost_per_kg_quantiles(m.lots, m.bookings)


def validate_name_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the alias dictionary: conflicts, unknown canonical names, repeated rows."""
    t = Tables(spark, base_dir)
    return analysis.validate_name_aliases(t.name_aliases, master_names(t.factories, t.products, t.customers))


def cost_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's change of cost against the year before, split by volume, material, indirect cost and range."""
    return analysis.cost_change_drivers(CostModel.of(spark, base_dir).fact)


def cost_item_breakdown(spark: SparkSession, base_dir: str, last_month: date = catalog.REPORT_MONTH) -> DataFrame:
    """Indirect cost by cost item and product per fiscal year."""
    m = CostModel.of(spark, base_dir)
    return analysis.cost_item_breakdown(costing.allocate_indirect_cost(m.lots, m.pools), m.t.products, last_month)


def machine_productivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each machine's productivity against standard per month."""
    return analysis.machine_productivity(CostModel.of(spark, base_dir).lots)


def trace_money_to_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every amount of material, overhead and budget that was loaded."""
    t = Tables(spark, base_dir)
    return analysis.trace_money(t.production_lots, t.material_bookings, t.overhead_pools, t.cost_budgets, t.factories, t.products)
