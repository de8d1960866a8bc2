"""Monthly report inputs: worst overruns per factory, factory totals, quotable figures, alerts.

Display figures are in units of 10,000 yen (``_man``) and percent, computed exactly from
the decimal columns and rounded half up.  The rank filter per factory is a window rank
over one month of the mart, so it reads one partition of a stored mart.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import catalog
from ..functions.dates import lit_date
from ..functions.joins import bounded_broadcast
from ..functions.money import as_money, man, ratio, round_ratio

WORST_COLUMNS = ["factory_code", "factory_name", "rank", "product_code", "product_name", "customer_name",
                 "cost_budget_status", "total_cost_man", "budget_cost_man", "variance_man", "variance_pct",
                 "direct_material_share_pct", "defect_rate_pct", "productivity_vs_standard",
                 "prior_year_cost_man", "cost_yoy_man", "cost_yoy_pct"]
SUMMARY_COLUMNS = ["factory_code", "factory_name", "product_count", "over_budget_count", "no_budget_count",
                   "total_cost_man", "budget_cost_man", "variance_man", "variance_pct"]


def month_rows(mart: DataFrame, month: date) -> DataFrame:
    return mart.filter(F.col("target_month") == lit_date(month))


def pct(num: Column, den: Column) -> Column:
    """``num / den`` in percent to one place, exact and half up; null on a zero denominator."""
    return round_ratio(num, den, 1, factor=100)


def worst_n_by_factory(mart_measures: DataFrame, month: date, n: int = 10) -> DataFrame:
    """Each factory's rows ranked at most ``n`` by variance in one month, in display units.

    Ties can give more than ``n`` rows; within-budget rows appear when a factory has fewer
    than ``n`` overruns.  ``mart_measures`` is the mart with its additive lot measures.
    """
    rows = month_rows(mart_measures, month).filter(F.col("cost_budget_variance_rank") <= n)
    return rows.select(
        "factory_code", "factory_name", F.col("cost_budget_variance_rank").alias("rank"), "product_code",
        "product_name", "customer_name", "cost_budget_status",
        man(F.col("total_cost")).alias("total_cost_man"),
        man(F.col("budget_cost")).alias("budget_cost_man"),
        man(F.col("cost_budget_variance_amount")).alias("variance_man"),
        pct(F.col("cost_budget_variance_amount"), F.col("budget_cost")).alias("variance_pct"),
        pct(F.col("direct_material_cost"), F.col("total_cost")).alias("direct_material_share_pct"),
        pct(F.col("defect_kg"), F.col("production_qty_kg")).alias("defect_rate_pct"),
        round_ratio(F.col("std_hours"), F.col("hours_with_std"), 2).alias("productivity_vs_standard"),
        man(F.col("prior_year_total_cost")).alias("prior_year_cost_man"),
        man(F.col("cost_yoy_amount")).alias("cost_yoy_man"),
        pct(F.col("cost_yoy_amount"), F.abs(F.col("prior_year_total_cost"))).alias("cost_yoy_pct"))


def factory_totals(mart: DataFrame, month: date) -> DataFrame:
    """Raw per-factory sums and status counts of one month."""
    status = F.col("cost_budget_status")
    return (month_rows(mart, month).groupBy("factory_code", "factory_name")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.count_if(status == catalog.OVER_BUDGET).alias("over_budget_count"),
                 F.count_if(status == catalog.NO_BUDGET).alias("no_budget_count"),
                 F.sum("total_cost").alias("total_cost"),
                 F.sum("budget_cost").alias("budget_cost"),
                 F.sum("cost_budget_variance_amount").alias("variance")))


def factory_summary(mart: DataFrame, month: date) -> DataFrame:
    """Per factory: product, over-budget and no-budget counts and totals in report units."""
    t = factory_totals(mart, month)
    return t.select("factory_code", "factory_name",
                    *[F.col(c).cast("bigint") for c in ("product_count", "over_budget_count", "no_budget_count")],
                    man(F.col("total_cost")).alias("total_cost_man"),
                    man(F.col("budget_cost")).alias("budget_cost_man"),
                    man(F.col("variance")).alias("variance_man"),
                    pct(F.col("variance"), F.col("budget_cost")).alias("variance_pct"))


def _figures(df: DataFrame, product_code: Column, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])
    return df.select("factory_code", product_code.alias("product_code"), F.inline(pairs))


def format_report_figures(worst: DataFrame, summary: DataFrame) -> DataFrame:
    """Every quotable figure wrapped in its cell marker ``[[value|factory|product|column]]``.

    Signed columns carry ``+`` when positive; a null variance rate reads 予算なし; year-on-year
    figures are left out when the prior-year cost is 0.
    """
    has_prior = F.col("prior_year_cost_man") != 0
    product = _figures(worst.withColumn("cost_yoy_man", F.when(has_prior, F.col("cost_yoy_man")))
                            .withColumn("cost_yoy_pct", F.when(has_prior, F.col("cost_yoy_pct"))),
                       F.col("product_code"), catalog.PRODUCT_FIGURES)
    factory = _figures(summary, F.lit("*"), catalog.FACTORY_FIGURES)
    figures = product.unionByName(factory)
    signed = F.col("column_name").isin(*catalog.SIGNED_FIGURES)
    positive = F.col("v").cast("decimal(38,2)") > 0
    value = F.when(signed & positive, F.concat(F.lit("+"), F.col("v"))).otherwise(F.col("v"))
    marker = F.concat(F.lit("[["), value, F.lit("|"), F.col("factory_code"), F.lit("|"), F.col("product_code"),
                      F.lit("|"), F.col("column_name"), F.lit("]]"))
    display = (F.when(F.col("v").isNotNull(), marker)
                .when(F.col("column_name") == "variance_pct", F.lit("予算なし")))
    return (figures.select("factory_code", "product_code", "column_name", display.alias("display"))
                   .filter(F.col("display").isNotNull()))


def threshold_alerts(mart: DataFrame, month: date, threshold: float, n: int = 3) -> DataFrame:
    """Factories whose variance rate for the month exceeds ``threshold``, with their worst products."""
    rows = month_rows(mart, month)
    rates = (rows.groupBy("factory_code")
                 .agg(ratio(F.sum("cost_budget_variance_amount"), F.sum("budget_cost")).alias("factory_rate"))
                 .filter(F.col("factory_rate") > threshold))
    worst = rows.filter(F.col("cost_budget_variance_rank") <= n)
    return (worst.join(rates, "factory_code", "inner")
                 .select("factory_code", "factory_name", "factory_rate",
                         F.col("cost_budget_variance_rank").alias("rank"), "product_code",
                         F.col("cost_budget_variance_amount").alias("variance_amount")))


def outbound_extract(mart: DataFrame, worst: DataFrame, products: DataFrame, customers: DataFrame,
                     month: date) -> DataFrame:
    """The only rows allowed to leave for report drafting; personal names become SHA-256 codes."""
    staff = bounded_broadcast(
        products.select("product_code", "customer_code")
                .join(bounded_broadcast(customers.select("customer_code", "sales_staff_name")), "customer_code", "left")
                .select("product_code", F.sha2(F.col("sales_staff_name"), 256).alias("sales_staff_code")))
    rows = month_rows(mart, month)
    product = (worst.select("factory_code", "product_code")
               .join(rows, ["factory_code", "product_code"], "inner")
               .join(staff, "product_code", "left")
               .select(F.lit("product").alias("kind"), "factory_code", "product_code", "customer_name",
                       "sales_staff_code", "total_cost", "cost_budget_variance_amount",
                       F.col("cost_budget_variance_rate").alias("variance_rate"),
                       F.col("cost_budget_variance_rank").alias("rank")))
    factory = (rows.groupBy("factory_code")
               .agg(F.sum("total_cost").alias("t"), F.sum("cost_budget_variance_amount").alias("v"),
                    F.sum("budget_cost").alias("b"))
               .select(F.lit("factory").alias("kind"), "factory_code", F.lit(None).cast("string").alias("product_code"),
                       F.lit(None).cast("string").alias("customer_name"),
                       F.lit(None).cast("string").alias("sales_staff_code"),
                       as_money(F.col("t")).alias("total_cost"),
                       as_money(F.col("v")).alias("cost_budget_variance_amount"),
                       ratio(F.col("v"), F.col("b")).alias("variance_rate"),
                       F.lit(None).cast("bigint").alias("rank")))
    return product.unionByName(factory)
