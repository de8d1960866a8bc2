"""Cost analyses over the mart, the fact and the staged uploads.

Each is a handful of aggregations and windows.  Windows are partitioned by a product
at a factory (a few dozen months) or by a month and factory (at most the product
master), never by anything that grows with the number of lots.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import catalog
from ..functions.dates import fiscal_year, lit_date, month_start
from ..functions.money import allocate, as_money, beyond_scaled, ratio
from ..sources.staging import check_production_rows, stage_lots
from .costing import latest_budgets, latest_pools, lot_material

KEY = ["target_month", "factory_code", "product_code"]


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def chronic_overruns(mart: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` consecutive over-budget months per factory and product."""
    over = mart.filter(F.col("cost_budget_status") == catalog.OVER_BUDGET).select(
        "factory_code", "product_code", "target_month", "cost_budget_variance_amount")
    w = Window.partitionBy("factory_code", "product_code").orderBy("target_month")
    islands = over.withColumn("_run", _month_index("target_month") - F.row_number().over(w))
    runs = (islands.groupBy("factory_code", "product_code", "_run")
                   .agg(F.min("target_month").alias("start_month"), F.max("target_month").alias("end_month"),
                        F.count(F.lit(1)).cast("int").alias("months"),
                        as_money(F.sum("cost_budget_variance_amount")).alias("total_overrun")))
    return runs.filter(F.col("months") >= min_months).drop("_run")


def _up_to_last_month(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows up to the last month of ``fact``; a year-on-year join also gives months after it."""
    last = fact.agg(F.max("target_month").alias("_last"))
    return rows.join(F.broadcast(last), F.col("target_month") <= F.col("_last")).drop("_last")


def new_and_lost_products(fact: DataFrame, first_month: date = date(2024, 4, 1)) -> DataFrame:
    """Per month and factory: products that started or stopped against the same month a year earlier."""
    now = fact.select(*KEY, F.col("total_cost").alias("now_cost"))
    before = fact.select(F.add_months("target_month", 12).alias("target_month"), "factory_code", "product_code",
                         F.col("total_cost").alias("before_cost"))
    both = _up_to_last_month(now.join(before, KEY, "full_outer").filter(F.col("target_month") >= lit_date(first_month)), fact)
    is_new = F.col("before_cost").isNull()
    is_lost = F.col("now_cost").isNull()
    zero = F.lit(0).cast("decimal(18,2)")
    return (both.groupBy("target_month", "factory_code")
                .agg(F.count_if(is_new).alias("new_products"),
                     as_money(F.coalesce(F.sum(F.when(is_new, F.col("now_cost"))), zero)).alias("new_cost"),
                     F.count_if(is_lost).alias("lost_products"),
                     as_money(F.coalesce(F.sum(F.when(is_lost, F.col("before_cost"))), zero)).alias("lost_cost")))


def machine_budget_coverage(lots: DataFrame, budgets_latest: DataFrame, last_month: date) -> DataFrame:
    """Machine-months where budgets and production fail to meet."""
    mkey = ["target_month", "factory_code", "machine_code"]
    hours = lots.groupBy(*mkey).agg(F.sum("hours").alias("hours"))
    b = budgets_latest.select(*mkey, F.col("amount").alias("budget"), F.lit(True).alias("_has_budget"))
    both = (hours.withColumn("_has_lots", F.lit(True)).join(b, mkey, "full_outer")
                 .filter(F.col("target_month") <= lit_date(last_month)))
    gap = (F.when(F.col("_has_budget") & F.col("_has_lots").isNull(), F.lit("budget_without_production"))
            .when(F.col("_has_lots") & F.col("_has_budget").isNull(), F.lit("production_without_budget"))
            .when(F.col("_has_lots") & (F.col("budget") == 0), F.lit("zero_budget")))
    return (both.select(*mkey, gap.alias("gap"), as_money(F.col("budget")).alias("budget"),
                        as_money(F.coalesce(F.col("hours"), F.lit(0))).alias("hours"))
                .filter(F.col("gap").isNotNull()))


def material_booking_lag(lots: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per lot month and factory: material booked in the same, next, later or an earlier month."""
    j = (bookings.select("lot_id", "booked_month", "amount")
                 .join(lots.select("lot_id", "target_month", "factory_code"), "lot_id", "inner"))
    lag = _month_index("booked_month") - _month_index("target_month")
    zero = F.lit(0).cast("decimal(18,2)")

    def part(cond: F.Column) -> F.Column:
        return as_money(F.coalesce(F.sum(F.when(cond, F.col("amount"))), zero))

    out = (j.groupBy("target_month", "factory_code")
            .agg(part(lag == 0).alias("same_month"), part(lag == 1).alias("next_month"),
                 part(lag >= 2).alias("later"), part(lag < 0).alias("earlier")))
    total = F.col("same_month") + F.col("next_month") + F.col("later") + F.col("earlier")
    return out.withColumn("lag_share", ratio(F.col("next_month") + F.col("later"), total))


def lot_cost_per_kg_quantiles(lots: DataFrame, bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lot material cost per kg, per product and fiscal year.

    ``percentile_approx`` keeps a mergeable sketch per group, so a product holding a large
    share of the lots is aggregated partially on every executor before the shuffle.
    """
    per_lot = (lots.filter(F.col("qty_kg") > 0).select("lot_id", "product_code", "target_month", "qty_kg")
                   .join(lot_material(bookings), "lot_id", "inner")
                   .withColumn("value", F.col("material").cast("double") / F.col("qty_kg").cast("double")))
    return (per_lot.groupBy("product_code", fiscal_year(F.col("target_month")).alias("fiscal_year"))
                   .agg(F.count(F.lit(1)).alias("lots"),
                        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"))
                   .select("product_code", "fiscal_year", "lots", F.col("_q")[0].alias("p50"),
                           F.col("_q")[1].alias("p90")))


def validate_name_aliases(aliases: DataFrame, names: DataFrame) -> DataFrame:
    """Dictionary problems per (dim, alias): conflicting canonicals, unknown canonicals, repeated rows."""
    known = names.select("dim", F.col("name").alias("canonical"), F.lit(True).alias("_known")).distinct()
    rows = aliases.join(known, ["dim", "canonical"], "left")
    copies = (aliases.groupBy(*aliases.columns).agg(F.count(F.lit(1)).alias("_copies"))
                     .groupBy("dim", "alias").agg(F.max("_copies").alias("_max_copies")))
    g = (rows.groupBy("dim", "alias")
             .agg(F.array_sort(F.collect_set("canonical")).alias("canonicals"),
                  F.count(F.lit(1)).alias("n_rows"),
                  F.max(F.col("_known").isNull()).alias("_unknown"))
             .join(copies, ["dim", "alias"]))
    problems = F.array_compact(F.array(
        F.when(F.size("canonicals") >= 2, F.lit("conflict")),
        F.when(F.col("_unknown"), F.lit("unknown_canonical")),
        F.when(F.col("_max_copies") > 1, F.lit("repeated"))))
    return (g.select("dim", "alias", F.explode(problems).alias("problem"), "canonicals", "n_rows"))


def restatement_impact(closed: DataFrame, current: DataFrame, last_close: date) -> DataFrame:
    """Per month and factory: closing against current cost and budget, and products that changed."""
    c = closed.select(*KEY, F.col("total_cost").alias("c_total"), F.col("budget_cost").alias("c_budget"))
    n = current.select(*KEY, F.col("total_cost").alias("n_total"), F.col("budget_cost").alias("n_budget"))
    # Months close at 00:00 on the 10th of the following month; only closed months count.
    closed_by = F.date_add(F.add_months("target_month", 1), 9) <= lit_date(last_close)
    both = c.join(n, KEY, "full_outer").filter(closed_by)
    zero = F.lit(0).cast("decimal(18,2)")
    changed = ~F.col("c_total").eqNullSafe(F.col("n_total"))
    out = (both.groupBy("target_month", "factory_code")
               .agg(as_money(F.coalesce(F.sum("c_total"), zero)).alias("closed_total_cost"),
                    as_money(F.coalesce(F.sum("n_total"), zero)).alias("current_total_cost"),
                    as_money(F.coalesce(F.sum("c_budget"), zero)).alias("closed_budget_cost"),
                    as_money(F.coalesce(F.sum("n_budget"), zero)).alias("current_budget_cost"),
                    F.count_if(changed).alias("rows_changed")))
    return out.select("target_month", "factory_code", "closed_total_cost", "current_total_cost",
                      as_money(F.col("current_total_cost") - F.col("closed_total_cost")).alias("total_change"),
                      "closed_budget_cost", "current_budget_cost", "rows_changed")


def cost_change_drivers(fact: DataFrame) -> DataFrame:
    """Why each product's cost differs from the same month a year earlier, as effects that add up to the change.

    A product made in both months costs more through volume, material cost per kg and indirect cost per kg.  The
    change of one made in only one of them, or without weight, is the effect of the product range.
    """
    measures = ["total_cost", "direct_material_cost", "production_qty_kg"]
    now = fact.select(*KEY, F.struct(*measures).alias("now"))
    then = fact.select(F.add_months("target_month", 12).alias("target_month"), *KEY[1:], F.struct(*measures).alias("then"))
    first = fact.agg(F.add_months(F.min("target_month"), 12).alias("_first"))
    both = _up_to_last_month(now.join(then, KEY, "full_outer"), fact).join(F.broadcast(first), F.col("target_month") >= F.col("_first"))
    zero = F.lit(0).cast("decimal(18,2)")
    kg, kg_then = F.col("now.production_qty_kg"), F.col("then.production_qty_kg")
    made = F.coalesce((kg > 0) & (kg_then > 0), F.lit(False))
    both = both.select(*KEY, "now", "then", made.alias("made"), F.coalesce("then.total_cost", zero).alias("previous"),
                       F.coalesce("now.total_cost", zero).alias("cost")).withColumn("change", as_money(F.col("cost") - F.col("previous")))
    effect = lambda c: as_money(F.when(F.col("made"), c).otherwise(0))
    both = both.select("*", effect(allocate(F.col("previous"), kg - kg_then, kg_then)).alias("volume_effect"),
                       effect(beyond_scaled(F.col("now.direct_material_cost"), F.col("then.direct_material_cost"), kg, kg_then)).alias("material_effect"))
    return both.select(*KEY, "previous", "cost", "change", "volume_effect", "material_effect",
                       effect(F.col("change") - F.col("volume_effect") - F.col("material_effect")).alias("indirect_effect"),
                       as_money(F.when(F.col("made"), 0).otherwise(F.col("change"))).alias("range_effect"))


def cost_item_breakdown(allocated: DataFrame, products: DataFrame, last_month: date) -> DataFrame:
    """Indirect cost by fiscal year, product and cost item, against the same months a year earlier.

    ``last_month`` is the last closed month; the year it lies in is compared with as many months of the year before.
    """
    closed = allocated.filter(F.col("target_month") <= lit_date(last_month)).select("product_code", "cost_item", "target_month", "allocated")
    later = F.add_months("target_month", 12)
    sides = closed.withColumn("now", F.col("allocated")).unionByName(
        closed.filter(later <= lit_date(last_month)).withColumn("target_month", later).withColumnRenamed("allocated", "then"), allowMissingColumns=True)
    key = ["fiscal_year", "product_code", "cost_item"]
    zero = F.lit(0).cast("decimal(18,2)")
    sums = sides.groupBy(fiscal_year(F.col("target_month")).alias("fiscal_year"), *key[1:]).agg(
        as_money(F.coalesce(F.sum("now"), zero)).alias("amount"), as_money(F.coalesce(F.sum("then"), zero)).alias("previous"))
    whole = F.sum("amount").over(Window.partitionBy("fiscal_year", "product_code"))
    diff = as_money(F.col("amount") - F.col("previous"))
    return sums.withColumn("item_share", ratio(F.col("amount"), whole)).join(products.select("product_code", "product_name"), "product_code", "left").select(
        "fiscal_year", "product_code", "product_name", "cost_item", "amount", "previous", diff.alias("diff"),
        ratio(diff, F.abs("previous")).alias("rate"), "item_share")


def machine_productivity(lots: DataFrame) -> DataFrame:
    """Each machine's hours against standard, output per hour and defect rate per month, with the month before."""
    key = ["target_month", "factory_code", "machine_code"]
    timed = F.col("standard_hours").isNotNull()
    months = lots.groupBy(*key).agg(
        F.count(F.lit(1)).alias("lots"), as_money(F.sum("hours")).alias("hours"), as_money(F.sum("qty_kg")).alias("qty_kg"),
        ratio(F.sum("standard_hours"), F.sum(F.when(timed, F.col("hours")))).alias("productivity_vs_standard_rate"),
        ratio(F.sum("qty_kg"), F.sum("hours")).alias("kg_per_hour"),
        ratio(F.sum(F.coalesce("defect_kg", F.lit(0))), F.sum("qty_kg")).alias("defect_rate"))
    before = months.select(F.add_months("target_month", 1).alias("target_month"), *key[1:], F.col("productivity_vs_standard_rate").alias("previous_rate"))
    return months.join(before, key, "left")


def trace_money(lots: DataFrame, bookings: DataFrame, pools: DataFrame, budgets: DataFrame, factories: DataFrame,
                products: DataFrame) -> DataFrame:
    """What became of every amount loaded: entries and sum per source, month, factory and fate.

    Material reaches the mart through its lot; it is left out without a known lot, or when staging rejects all rows
    of the lot.  Overhead and budgets are left out where there were no production hours to spread them by.
    """
    place = F.struct(month_start(F.col("produced_on")).alias("month"), "factory_code")
    accepted = F.when(F.size("reasons") == 0, F.col("loaded_at"))
    by_lot = check_production_rows(lots, factories, products).groupBy("lot_id").agg(
        F.max_by(place, "loaded_at").alias("latest"), F.max_by(place, accepted).alias("staged"))
    # Copies of a booking go first; then one row per lot and month is enough.
    booked = bookings.filter("amount is not null").dropDuplicates(["booking_id"]).groupBy("lot_id", "booked_month").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount"))
    tied = booked.join(by_lot, "lot_id", "left")
    found = F.coalesce("staged", "latest")
    fate = F.when(F.col("latest").isNull(), "no_lot").when(F.col("staged").isNull(), "lot_rejected").otherwise("in_mart")
    material = tied.select(F.lit("material").alias("source"), F.coalesce(found["month"], "booked_month").alias("target_month"),
                           found["factory_code"].alias("factory_code"), fate.alias("fate"), "entries", "amount")

    hours = stage_lots(lots, factories, products).groupBy("target_month", "factory_code", "machine_code").agg(F.sum("hours").alias("hours"))

    def spread(source: str, latest: DataFrame, key: list[str]) -> DataFrame:
        worked = hours.groupBy(*key).agg(F.sum("hours").alias("hours"))
        fate = F.when(F.coalesce("hours", F.lit(0)) == 0, "no_production").otherwise("in_mart")
        return latest.join(worked, key, "left").select(F.lit(source).alias("source"), "target_month", "factory_code", fate.alias("fate"),
                                                       F.lit(1).cast("long").alias("entries"), "amount")

    both = ["target_month", "factory_code"]
    rows = material.unionByName(spread("overhead", latest_pools(pools), both)).unionByName(spread("budget", latest_budgets(budgets), [*both, "machine_code"]))
    return rows.groupBy("source", *both, "fate").agg(F.sum("entries").alias("entries"), as_money(F.sum("amount")).alias("amount"))
