"""Staging of uploaded production lots and material bookings.

Uploads arrive as monthly files and are loaded as they come: files are sometimes
loaded twice, lots are corrected by a later load, and some rows name unknown codes.
Staging applies the fixed acceptance rules, settles repeats and corrections, and
keeps every rejected row with its reason so the owners of the source files can fix it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_close, month_start
from ..functions.joins import bounded_broadcast
from .store import latest_per_key

LOT_COLUMNS = ["lot_id", "target_month", "produced_on", "factory_code", "machine_code", "product_code",
               "worker_name", "hours", "standard_hours", "qty_kg", "defect_kg", "source_file", "loaded_at"]
BOOKING_COLUMNS = ["booking_id", "lot_id", "material_code", "booked_month", "target_month", "amount",
                   "loaded_at"]

PRODUCTION_REASONS = ["unknown_factory", "unknown_product", "negative_qty"]
BOOKING_REASONS = ["null_lot", "unknown_lot", "null_amount"]


def _code_flag(master: DataFrame, col: str, flag: str) -> DataFrame:
    return bounded_broadcast(master.select(col).distinct().withColumn(flag, F.lit(True)))


def check_production_rows(lots: DataFrame, factories: DataFrame, products: DataFrame) -> DataFrame:
    """Each production row with an array ``reasons`` of the staging rules it breaks."""
    flagged = (lots
               .join(_code_flag(factories, "factory_code", "_known_factory"), "factory_code", "left")
               .join(_code_flag(products, "product_code", "_known_product"), "product_code", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("_known_factory").isNull(), F.lit("unknown_factory")),
        F.when(F.col("_known_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("qty_kg") < 0, F.lit("negative_qty")),
    ))
    return flagged.withColumn("reasons", reasons).drop("_known_factory", "_known_product")


def stage_lots(lots: DataFrame, factories: DataFrame, products: DataFrame) -> DataFrame:
    """One row per accepted lot_id: its latest-loaded accepted row, dated by production month.

    Rejected rows are removed before the latest row is chosen, so a rejected correction
    never replaces an accepted load.
    """
    accepted = check_production_rows(lots, factories, products).filter(F.size("reasons") == 0)
    cols = [c for c in LOT_COLUMNS if c != "target_month"]
    latest = latest_per_key(accepted.select(*cols), ["lot_id"])
    return latest.withColumn("target_month", month_start(F.col("produced_on"))).select(*LOT_COLUMNS)


def lot_months(lots: DataFrame) -> DataFrame:
    """Production month of each uploaded lot_id, from its latest-loaded row."""
    return (lots.groupBy("lot_id")
                .agg(F.max_by("produced_on", "loaded_at").alias("produced_on"))
                .select("lot_id", month_start(F.col("produced_on")).alias("target_month")))


def stage_bookings(bookings: DataFrame, lots: DataFrame) -> DataFrame:
    """One row per accepted booking: tied to an uploaded lot and dated by its production month.

    Bookings without a lot, with an unknown lot or without an amount are rejected; repeated
    rows count once.  Credit notes (negative amounts) are accepted.  The result is clustered
    by lot_id, ready to join the staged lots without another shuffle.
    """
    valid = bookings.filter(F.col("lot_id").isNotNull() & F.col("amount").isNotNull())
    tied = valid.join(lot_months(lots), "lot_id", "inner")
    return tied.dropDuplicates(["lot_id", "booking_id"]).select(*BOOKING_COLUMNS)


def lots_at_close(lots: DataFrame, factories: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted lots as each month knew them when it closed.

    A row counts for its month if it was the lot's latest row at that month's close, so a lot that is
    corrected into another month later stands in both.  ``lot_id`` becomes the pair of lot and month.
    """
    accepted = check_production_rows(lots, factories, products).filter(F.size("reasons") == 0)
    dated = accepted.withColumn("target_month", month_start(F.col("produced_on")))
    later = F.lead("loaded_at").over(Window.partitionBy("lot_id").orderBy("loaded_at"))
    close = month_close(F.col("target_month"))
    known = dated.withColumn("_later", later).filter(
        (F.col("loaded_at") <= close) & (F.col("_later").isNull() | (F.col("_later") > close)))
    return known.withColumn("lot_id", F.struct("lot_id", "target_month")).select(*LOT_COLUMNS)


def bookings_at_close(bookings: DataFrame, lots: DataFrame) -> DataFrame:
    """Accepted bookings of ``lots_at_close`` that were loaded by the close of the lot's month."""
    valid = bookings.filter(F.col("lot_id").isNotNull() & F.col("amount").isNotNull())
    keys = lots.select(F.col("lot_id").alias("_lot"), F.col("lot_id.lot_id").alias("lot_id"), "target_month")
    tied = valid.join(keys, "lot_id").filter(F.col("loaded_at") <= month_close(F.col("target_month")))
    return tied.dropDuplicates(["_lot", "booking_id"]).withColumn("lot_id", F.col("_lot")).select(*BOOKING_COLUMNS)


def production_quarantine(lots: DataFrame, factories: DataFrame, products: DataFrame) -> DataFrame:
    """Rejected production rows, one row per reason, identical rows counted in ``n_rows``."""
    rows = (check_production_rows(lots, factories, products)
            .filter(F.size("reasons") > 0)
            .select(F.lit("production_lots").alias("source_table"), F.col("lot_id").alias("row_id"),
                    F.explode("reasons").alias("reason"), "source_file", "loaded_at"))
    return _count_rows(rows)


def booking_quarantine(bookings: DataFrame, lots: DataFrame) -> DataFrame:
    """Rejected booking rows, one row per reason, identical rows counted in ``n_rows``."""
    known = lots.select("lot_id").distinct().withColumn("_known_lot", F.lit(True))
    # Bookings without a lot stay out of the join, where one task would get them all.
    checked = bookings.filter(F.col("lot_id").isNotNull()).join(known, "lot_id", "left").unionByName(
        bookings.filter(F.col("lot_id").isNull()).withColumn("_known_lot", F.lit(None).cast("boolean")))
    rows = (checked
            .withColumn("reasons", F.array_compact(F.array(
                F.when(F.col("lot_id").isNull(), F.lit("null_lot")),
                F.when(F.col("lot_id").isNotNull() & F.col("_known_lot").isNull(), F.lit("unknown_lot")),
                F.when(F.col("amount").isNull(), F.lit("null_amount")))))
            .filter(F.size("reasons") > 0)
            .select(F.lit("material_bookings").alias("source_table"), F.col("booking_id").alias("row_id"),
                    F.explode("reasons").alias("reason"), F.lit(None).cast("string").alias("source_file"),
                    "loaded_at"))
    return _count_rows(rows)


def _count_rows(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("source_table", "row_id", "reason", "loaded_at", "source_file")
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select("source_table", "row_id", "reason", "source_file", "loaded_at", "n_rows"))


def quarantine(lots: DataFrame, bookings: DataFrame, factories: DataFrame, products: DataFrame) -> DataFrame:
    """Every rejected upload row and reason; identical rows are counted in ``n_rows``."""
    return production_quarantine(lots, factories, products).unionByName(booking_quarantine(bookings, lots))


def upload_quality(lots: DataFrame, factories: DataFrame, products: DataFrame) -> DataFrame:
    """Per uploaded production file: rows, repeats, corrections, late rows and rejections."""
    checked = check_production_rows(lots, factories, products)
    # A lot is corrected when it has two or more distinct rows anywhere in the uploads.
    corrected = (lots.select("lot_id", "loaded_at").distinct()
                     .groupBy("lot_id").agg(F.count(F.lit(1)).alias("_versions"))
                     .filter("_versions >= 2").select("lot_id", F.lit(True).alias("_corrected")))
    close = F.date_add(F.add_months(month_start(F.col("produced_on")), 1), 9).cast("timestamp_ntz")
    per_row = (checked.groupBy(*lots.columns)
               .agg(F.count(F.lit(1)).alias("_copies"), F.first("reasons").alias("reasons")))
    per_row = per_row.join(corrected, "lot_id", "left")
    return (per_row.groupBy("source_file")
            .agg(F.sum("_copies").alias("rows"),
                 F.sum(F.col("_copies") - 1).alias("repeated_rows"),
                 F.countDistinct("lot_id").alias("lots"),
                 F.countDistinct(F.when(F.col("_corrected"), F.col("lot_id"))).alias("corrected_lots"),
                 F.sum(F.when(F.col("loaded_at") > close, F.col("_copies")).otherwise(0)).alias("late_rows"),
                 F.sum(F.when(F.size("reasons") > 0, F.col("_copies")).otherwise(0)).alias("rejected_rows"))
            .select("source_file", *[F.col(c).cast("bigint") for c in
                                     ["rows", "repeated_rows", "lots", "corrected_lots", "late_rows",
                                      "rejected_rows"]]))
