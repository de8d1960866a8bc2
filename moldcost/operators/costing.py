"""The cost model: material by lot, allocations, the monthly cost fact and the variance mart.

Grain of the fact is month x factory x product.  Material cost is tied to products
through lots and dated by the production month; indirect cost pools (per factory and
month) and machine budgets (per machine and month) are spread over products by their
share of production hours, rounding each allocation half up to the cent.

Scale notes: the only large inputs are lots and bookings.  Lots are settled with one
shuffle on lot_id; bookings are shuffled once on lot_id, summed per lot and joined to the
settled lots on the same partitioning.  The lots are then aggregated once, and everything
after that works on per-month aggregates whose size is months x factories x machines x
products, independent of the number of lots.  That aggregation is partial (map-side) so a
product holding a large share of the lots costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import catalog
from ..functions.joins import bounded_broadcast
from ..functions.money import allocate, as_money, ratio
from ..sources.store import latest_per_key

KEY = ["target_month", "factory_code", "product_code"]

FACT_COLUMNS = ["target_month", "factory_code", "factory_name", "product_code", "product_name",
                "customer_name", "direct_material_cost", "indirect_cost", "total_cost", "budget_cost",
                "production_qty_kg"]
# Additive lot measures carried beside the fact for ratios that must be exact.
MEASURE_COLUMNS = ["hours", "defect_kg", "std_hours", "hours_with_std"]

MART_COLUMNS = FACT_COLUMNS + ["cost_budget_variance_amount", "cost_budget_variance_rate", "cost_budget_status",
                               "prior_year_total_cost", "cost_yoy_amount", "cost_yoy_rate",
                               "cost_budget_variance_rank", "defect_rate", "productivity_vs_standard_rate",
                               "cost_per_production_kg"]

COST_VIEW_COLUMNS = FACT_COLUMNS


def latest_pools(pools: DataFrame) -> DataFrame:
    """Latest amount per month, factory and cost item."""
    return latest_per_key(pools.select("target_month", "factory_code", "cost_item", "amount", "loaded_at"),
                          ["target_month", "factory_code", "cost_item"])


def latest_budgets(budgets: DataFrame) -> DataFrame:
    """Latest amount and version per month, factory and machine."""
    return latest_per_key(budgets.select("target_month", "factory_code", "machine_code", "amount",
                                         "budget_version", "loaded_at"),
                          ["target_month", "factory_code", "machine_code"])


MACHINE_KEY = ["target_month", "factory_code", "machine_code", "product_code"]


def machine_product_measures(lots: DataFrame, *more: Column) -> DataFrame:
    """Additive lot measures per month, factory, machine and product: the one aggregation of lots.

    Everything the allocations need is derived from this small table.  ``more`` are further aggregates.
    """
    has_std = F.col("standard_hours").isNotNull()
    return (lots.groupBy(*MACHINE_KEY)
                .agg(F.sum("hours").alias("hours"),
                     F.sum("qty_kg").alias("production_qty_kg"),
                     F.sum(F.coalesce(F.col("defect_kg"), F.lit(0))).alias("defect_kg"),
                     F.sum(F.when(has_std, F.col("standard_hours")).otherwise(0)).alias("std_hours"),
                     F.sum(F.when(has_std, F.col("hours")).otherwise(0)).alias("hours_with_std"), *more))


def product_hours(measures: DataFrame, *more: str) -> DataFrame:
    """Additive lot measures per month, factory and product, from the machine-level measures."""
    return measures.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in
                                        ["hours", "production_qty_kg", "defect_kg", "std_hours", "hours_with_std", *more]])


def _with_pools(ph: DataFrame, pools: DataFrame, by_item: bool, how: str = "inner") -> DataFrame:
    """Product measures beside the ``amount`` of their factory's pools and its hours, ``fm_hours``."""
    fm = Window.partitionBy("target_month", "factory_code")
    keys = ["target_month", "factory_code"] + (["cost_item"] if by_item else [])
    pool = latest_pools(pools).groupBy(*keys).agg(F.sum("amount").alias("amount"))
    return ph.withColumn("fm_hours", F.sum("hours").over(fm)).join(pool, ["target_month", "factory_code"], how)


def allocate_indirect_cost(lots: DataFrame, pools: DataFrame) -> DataFrame:
    """Each pool (month, factory, cost item) spread over the products with hours there."""
    j = _with_pools(product_hours(machine_product_measures(lots)), pools, by_item=True)
    return j.select("target_month", "factory_code", "cost_item", "product_code",
                    ratio(F.col("hours"), F.col("fm_hours")).alias("share"),
                    allocate(F.col("amount"), F.col("hours"), F.col("fm_hours")).alias("allocated"))


def _with_budget(measures: DataFrame, budgets: DataFrame, how: str = "inner") -> DataFrame:
    """Machine measures beside their machine's budget, ``amount``, and its hours, ``machine_hours``."""
    mkey = ["target_month", "factory_code", "machine_code"]
    hours = measures.withColumn("machine_hours", F.sum("hours").over(Window.partitionBy(*mkey)))
    return hours.join(latest_budgets(budgets).select(*mkey, "amount"), mkey, how)


def allocate_budget(lots: DataFrame, budgets: DataFrame) -> DataFrame:
    """Each machine-month budget spread over the products made on that machine that month."""
    return (_with_budget(machine_product_measures(lots), budgets)
            .select(*MACHINE_KEY, ratio(F.col("hours"), F.col("machine_hours")).alias("share"),
                    allocate(F.col("amount"), F.col("hours"), F.col("machine_hours")).alias("allocated")))


def direct_material_by_lot(lots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Material cost per lot, dated by the lot's production month.

    ``other_month_cost`` is the part booked in another accounting month.  ``bookings`` holds each booking once.
    """
    lot_keys = lots.select("lot_id", "target_month", "factory_code", "product_code")
    b = bookings.select("lot_id", "booking_id", "booked_month", "amount")
    return (b.join(lot_keys, "lot_id", "inner")
             .groupBy("lot_id", "target_month", "factory_code", "product_code")
             .agg(as_money(F.sum("amount")).alias("material_cost"),
                  as_money(F.sum(F.when(F.col("booked_month") != F.col("target_month"), F.col("amount"))
                                 .otherwise(0))).alias("other_month_cost"),
                  F.count("booking_id").alias("n_bookings")))


def lot_material(bookings: DataFrame) -> DataFrame:
    """Material cost per booked lot."""
    return bookings.groupBy("lot_id").agg(F.sum("amount").alias("material"))


def attach_names(df: DataFrame, factories: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Factory, product and customer names from the masters; the customer is the product's."""
    f = bounded_broadcast(factories.select("factory_code", "factory_name"))
    c = customers.select("customer_code", "customer_name")
    p = bounded_broadcast(products.select("product_code", "product_name", "customer_code")
                          .join(bounded_broadcast(c), "customer_code", "left")
                          .select("product_code", "product_name", "customer_name"))
    return df.join(f, "factory_code", "left").join(p, "product_code", "left")


def build_cost_fact(lots: DataFrame, bookings: DataFrame, pools: DataFrame, budgets: DataFrame,
                    factories: DataFrame, products: DataFrame, customers: DataFrame,
                    with_measures: bool = False) -> DataFrame:
    """The monthly cost fact from staged lots and bookings and the raw pool and budget uploads.

    One row per month, factory and product with at least one lot.  With ``with_measures``
    the additive lot measures used by exact report ratios are kept as extra columns.
    """
    made = lots.join(lot_material(bookings), "lot_id", "left")
    measures = machine_product_measures(made, F.sum("material").alias("direct_material_cost"))
    budgeted = _with_budget(measures, budgets, "left").withColumn(
        "budget_cost", allocate(F.col("amount"), F.col("hours"), F.col("machine_hours")))
    ph = product_hours(budgeted, "direct_material_cost", "budget_cost")
    zero = F.lit(0).cast("decimal(18,2)")
    fact = (_with_pools(ph, pools, by_item=False, how="left")
              .withColumn("indirect_cost", allocate(F.col("amount"), F.col("hours"), F.col("fm_hours")))
              .withColumn("direct_material_cost", as_money(F.coalesce("direct_material_cost", zero)))
              .withColumn("indirect_cost", as_money(F.coalesce("indirect_cost", zero)))
              .withColumn("budget_cost", as_money(F.coalesce("budget_cost", zero)))
              .withColumn("total_cost", as_money(F.col("direct_material_cost") + F.col("indirect_cost")))
              .withColumn("production_qty_kg", as_money(F.col("production_qty_kg"))))
    fact = attach_names(fact, factories, products, customers)
    cols = FACT_COLUMNS + (MEASURE_COLUMNS if with_measures else [])
    return fact.select(*cols)


def cost_view(fact: DataFrame) -> DataFrame:
    """The narrow exploration view: keys, names and the five additive measures only."""
    return fact.select(*COST_VIEW_COLUMNS)


def add_variance(fact: DataFrame) -> DataFrame:
    """Budget variance amount, rate and status per row."""
    amount = as_money(F.col("total_cost") - F.col("budget_cost"))
    status = (F.when(F.col("budget_cost") == 0, F.lit(catalog.NO_BUDGET))
               .when(F.col("cost_budget_variance_amount") > 0, F.lit(catalog.OVER_BUDGET))
               .otherwise(F.lit(catalog.WITHIN_BUDGET)))
    return (fact.withColumn("cost_budget_variance_amount", amount)
                .withColumn("cost_budget_variance_rate", ratio(F.col("cost_budget_variance_amount"),
                                                               F.col("budget_cost")))
                .withColumn("cost_budget_status", status))


def add_prior_year(fact: DataFrame) -> DataFrame:
    """Cost of the same factory and product exactly twelve months earlier (0 when absent).

    A window over the month twelve back, not a lag, as months can be missing.  Unlike a join
    of the fact with itself it computes the fact once.
    """
    month = F.year("target_month") * 12 + F.month("target_month")
    year_back = Window.partitionBy("factory_code", "product_code").orderBy(month).rangeBetween(-12, -12)
    out = fact.withColumn("prior_year_total_cost", F.when(F.col("target_month").isNotNull(), F.first("total_cost").over(year_back)))
    prior_cost = as_money(F.coalesce(F.col("prior_year_total_cost"), F.lit(0)))
    yoy = as_money(F.col("total_cost") - F.col("prior_year_total_cost"))
    return (out.withColumn("prior_year_total_cost", prior_cost)
               .withColumn("cost_yoy_amount", yoy)
               .withColumn("cost_yoy_rate", ratio(F.col("cost_yoy_amount"), F.abs(F.col("prior_year_total_cost")))))


def add_rank(fact: DataFrame) -> DataFrame:
    """Rank by variance amount, largest first, within month and factory; ties share a rank."""
    w = Window.partitionBy("target_month", "factory_code").orderBy(F.col("cost_budget_variance_amount").desc())
    return fact.withColumn("cost_budget_variance_rank", F.rank().over(w).cast("bigint"))


def add_production_ratios(fact: DataFrame) -> DataFrame:
    """Defect rate, productivity against standard and cost per kg, each a ratio of sums."""
    return (fact.withColumn("defect_rate", ratio(F.col("defect_kg"), F.col("production_qty_kg")))
                .withColumn("productivity_vs_standard_rate", ratio(F.col("std_hours"), F.col("hours_with_std")))
                .withColumn("cost_per_production_kg", ratio(F.col("total_cost"), F.col("production_qty_kg"))))


def build_variance_mart(fact_with_measures: DataFrame, keep_measures: bool = False) -> DataFrame:
    """The wide mart: fact plus variance, status, prior year, rank and production ratios."""
    mart = add_production_ratios(add_rank(add_prior_year(add_variance(fact_with_measures))))
    return mart.select(*MART_COLUMNS, *(MEASURE_COLUMNS if keep_measures else []))


def sales_and_profit(fact: DataFrame, sales: DataFrame, sales_budgets: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Sales, profit and the customer's (non-additive) sales budget on each fact row."""
    s = (sales.filter(F.col("amount").isNotNull())
              .groupBy(*KEY).agg(F.sum("amount").alias("sales_amount")))
    sb = (sales_budgets.groupBy("target_month", "factory_code", "customer_code")
                       .agg(F.sum("amount").alias("customer_sales_budget")))
    pc = bounded_broadcast(products.select("product_code", "customer_code"))
    out = (fact.join(pc, "product_code", "left").join(s, KEY, "left")
               .join(sb, ["target_month", "factory_code", "customer_code"], "left"))
    sales_amount = as_money(F.coalesce(F.col("sales_amount"), F.lit(0)))
    return out.select("target_month", "factory_code", "product_code", "customer_name", "total_cost",
                      sales_amount.alias("sales_amount"),
                      as_money(sales_amount - F.col("total_cost")).alias("profit"),
                      as_money(F.col("customer_sales_budget")).alias("customer_sales_budget"))
