"""Standard cost questions over the exploration view, as jobs of ``(spark, base_dir)``.

Each answers one question a cost controller asks regularly, with the period expressed
on the April fiscal calendar relative to ``today``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.dates import fiscal_half, fiscal_year, fiscal_year_of, lit_date, shift_month
from ..functions.money import as_money, ratio
from ..operators import metrics, shapes
from .model import CostModel, Period, with_year_before


def last_month(today: date) -> date:
    return shift_month(date(today.year, today.month, 1), -1)


def _view(spark: SparkSession, base_dir: str, periods: list[Period]) -> DataFrame:
    return CostModel.of(spark, base_dir, periods=periods).view


def catalog_metrics_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven catalog metrics per month and factory over the whole history."""
    view = CostModel.of(spark, base_dir).view
    return metrics.catalog_metrics_by(view, ["target_month", "factory_code"])


def aggregate_period(spark: SparkSession, base_dir: str, today: date = catalog.REFERENCE_DAY) -> DataFrame:
    """'How much this fiscal year so far': every metric from April to last month, company-wide."""
    this = date(today.year, today.month, 1)
    fy_start = date(fiscal_year_of(this), 4, 1)
    if this == fy_start:
        start, end, provisional = this, this, True
    else:
        start, end, provisional = fy_start, shift_month(this, -1), False
    view = _view(spark, base_dir, [(start, end)])
    out = shapes.aggregate(view, metrics.ALL_METRICS, start, end)
    return out.select(lit_date(start).alias("start_month"), lit_date(end).alias("end_month"),
                      F.lit(provisional).alias("provisional"), *metrics.ALL_METRICS)


def breakdown_by_product(spark: SparkSession, base_dir: str, today: date = catalog.REFERENCE_DAY,
                         factory_name: str = "北浜第一成形工場") -> DataFrame:
    """Last month's total cost for one factory, by product, largest first (at most 200 rows)."""
    month = last_month(today)
    view = _view(spark, base_dir, [(month, month)])
    top = shapes.breakdown(view, "total_cost", month, month, ["product"], {"factory": [factory_name]})
    return shapes.with_position(top, [F.col("total_cost").desc_nulls_last(), F.col("product_name").asc_nulls_last()]
                                ).select("position", "product_name", "total_cost")


def breakdown_two_dims(spark: SparkSession, base_dir: str, fiscal_year: int = 2025) -> DataFrame:
    """Budget variance of one fiscal year by factory and customer, largest overrun first."""
    start, end = date(fiscal_year, 4, 1), date(fiscal_year + 1, 3, 1)
    view = _view(spark, base_dir, [(start, end)])
    return shapes.breakdown(view, "cost_budget_variance", start, end, ["factory", "customer"])


def trend_monthly(spark: SparkSession, base_dir: str, today: date = catalog.REFERENCE_DAY,
                  product_name: str = "樹脂部品P017", months: int = 12) -> DataFrame:
    """Monthly total cost and cost per kg of one product over the last closed months."""
    end = last_month(today)
    start = shift_month(end, -(months - 1))
    view = _view(spark, base_dir, [(start, end)])
    return shapes.trend(view, ["total_cost", "cost_per_kg"], start, end, {"product": [product_name]})


def compare_prev_year(spark: SparkSession, base_dir: str, fiscal_year: int = 2026, half: str = "H1") -> DataFrame:
    """Total cost by customer for a fiscal half against the same months a year earlier."""
    start = date(fiscal_year, 4, 1) if half == "H1" else date(fiscal_year, 10, 1)
    end = shift_month(start, 5)
    view = _view(spark, base_dir, with_year_before(start, end))
    out = shapes.compare(view, "total_cost", start, end, "prev_year", ["customer"])
    return (out.orderBy(F.col("value").desc_nulls_last(), F.col("customer_name").asc_nulls_last())
               .limit(catalog.MAX_ROWS))


def compare_prev_month(spark: SparkSession, base_dir: str, today: date = catalog.REFERENCE_DAY,
                       customer_name: str = "得意先03株式会社") -> DataFrame:
    """Last month's budget variance by product against the month before, for one customer."""
    month = last_month(today)
    view = _view(spark, base_dir, [(shift_month(month, -1), month)])
    out = shapes.compare(view, "cost_budget_variance", month, month, "prev_month", ["product"],
                         {"customer": [customer_name]})
    return (out.orderBy(F.col("value").desc_nulls_last(), F.col("product_name").asc_nulls_last())
               .limit(catalog.MAX_ROWS))


def ranking_top_products(spark: SparkSession, base_dir: str, fiscal_year: int = 2025, n: int = 10) -> DataFrame:
    """Company-wide top products by total cost in one fiscal year."""
    start, end = date(fiscal_year, 4, 1), date(fiscal_year + 1, 3, 1)
    view = _view(spark, base_dir, [(start, end)])
    return shapes.ranking(view, "total_cost", start, end, ["product"], n)


def ranking_by_change(spark: SparkSession, base_dir: str, month: date = catalog.REPORT_MONTH,
                      n: int = 5) -> DataFrame:
    """Products whose total cost rose most against the same month a year earlier."""
    view = _view(spark, base_dir, with_year_before(month, month))
    return shapes.ranking_by_change(view, "total_cost", month, month, "prev_year", ["product"], "diff", n)


def filter_dimensions(spark: SparkSession, base_dir: str, start: date = date(2026, 4, 1),
                      end: date = date(2026, 9, 1), filters: dict | None = None) -> DataFrame:
    """Cost, budget and variance by product under name filters (OR within, AND across dimensions)."""
    filters = filters or {"customer": ["得意先01株式会社", "得意先02株式会社"], "factory": ["北浜第一成形工場"]}
    view = _view(spark, base_dir, [(start, end)])
    rows = shapes.filter_dimensions(shapes.scan_period(view, start, end), filters)
    out = (rows.groupBy("product_name")
               .agg(as_money(F.sum("total_cost")).alias("total_cost"),
                    as_money(F.sum("budget_cost")).alias("budget_cost"))
               .withColumn("cost_budget_variance", as_money(F.col("total_cost") - F.col("budget_cost"))))
    return (out.orderBy(F.col("total_cost").desc_nulls_last(), F.col("product_name").asc_nulls_last())
               .limit(catalog.MAX_ROWS))


def fiscal_year_summary(spark: SparkSession, base_dir: str, today: date = catalog.REFERENCE_DAY) -> DataFrame:
    """Cost, budget and variance per fiscal half and factory, flagging the half in progress."""
    view = CostModel.of(spark, base_dir).view
    this = date(today.year, today.month, 1)
    fy, fh = fiscal_year(F.col("target_month")), fiscal_half(F.col("target_month"))
    out = (view.groupBy(fy.alias("fiscal_year"), fh.alias("fiscal_half"), "factory_code")
               .agg(as_money(F.sum("total_cost")).alias("total_cost"),
                    as_money(F.sum("budget_cost")).alias("budget_cost"),
                    F.countDistinct("target_month").alias("months")))
    this_fy = fiscal_year_of(this)
    this_half = "H1" if 4 <= this.month <= 9 else "H2"
    return out.select("fiscal_year", "fiscal_half", "factory_code", "total_cost", "budget_cost",
                      as_money(F.col("total_cost") - F.col("budget_cost")).alias("variance"),
                      ratio(F.col("total_cost") - F.col("budget_cost"), F.col("budget_cost")).alias("variance_rate"),
                      F.col("months").cast("bigint"),
                      ((F.col("fiscal_year") == this_fy) & (F.col("fiscal_half") == this_half)).alias("provisional"))


def customer_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and fiscal year: sales, cost, profit, margin and attainment of the sales budget."""
    model = CostModel.of(spark, base_dir)
    t = model.t
    pc = t.products.select("product_code", "customer_code")
    cost = (model.fact.join(pc, "product_code", "left")
                 .groupBy("customer_code", fiscal_year(F.col("target_month")).alias("fiscal_year"))
                 .agg(F.sum("total_cost").alias("total_cost")))
    sales = (t.sales_actuals.filter(F.col("amount").isNotNull()).join(pc, "product_code", "inner")
              .groupBy("customer_code", fiscal_year(F.col("target_month")).alias("fiscal_year"))
              .agg(F.sum("amount").alias("sales")))
    budget = (t.sales_budgets.groupBy("customer_code", fiscal_year(F.col("target_month")).alias("fiscal_year"))
               .agg(F.sum("amount").alias("sales_budget")))
    keys = ["customer_code", "fiscal_year"]
    zero = F.lit(0).cast("decimal(28,2)")
    out = (cost.join(sales, keys, "full_outer").join(budget, keys, "full_outer")
               .join(t.customers.select("customer_code", "customer_name"), "customer_code", "left"))
    s, c, b = (F.coalesce(F.col(x), zero) for x in ("sales", "total_cost", "sales_budget"))
    return out.select("customer_code", "customer_name", F.col("fiscal_year").cast("int"),
                      as_money(s).alias("sales"), as_money(c).alias("total_cost"),
                      as_money(s - c).alias("profit"), ratio(s - c, s).alias("margin"),
                      as_money(b).alias("sales_budget"), ratio(s, b).alias("budget_attainment"))
