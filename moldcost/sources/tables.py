"""Explicit schemas of the input tables and a loader that applies them.

Reading with a fixed schema means a malformed upload fails loudly instead of silently
changing column types, and the scan only reads the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "factories": _schema(("factory_code", T.StringType()), ("factory_name", T.StringType()),
                         ("region", T.StringType()), ("opened_on", T.DateType()), ("updated_at", TS)),
    "products": _schema(("product_code", T.StringType()), ("product_name", T.StringType()),
                        ("customer_code", T.StringType()), ("product_group", T.StringType()),
                        ("resin_grade", T.StringType()), ("discontinued_on", T.DateType()),
                        ("updated_at", TS)),
    "customers": _schema(("customer_code", T.StringType()), ("customer_name", T.StringType()),
                         ("sales_staff_name", T.StringType()), ("updated_at", TS)),
    "name_aliases": _schema(("dim", T.StringType()), ("canonical", T.StringType()), ("alias", T.StringType()),
                            ("source", T.StringType()), ("updated_at", T.DateType())),
    "production_lots": _schema(("lot_id", T.LongType()), ("lot_no", T.StringType()), ("produced_on", T.DateType()),
                               ("factory_code", T.StringType()), ("machine_code", T.StringType()),
                               ("product_code", T.StringType()), ("worker_name", T.StringType()),
                               ("hours", MONEY), ("standard_hours", MONEY), ("qty_kg", MONEY),
                               ("defect_kg", MONEY), ("source_file", T.StringType()), ("loaded_at", TS)),
    "material_bookings": _schema(("booking_id", T.LongType()), ("lot_id", T.LongType()),
                                 ("material_code", T.StringType()), ("booked_month", T.DateType()),
                                 ("amount", MONEY), ("voucher_text", T.StringType()), ("loaded_at", TS)),
    "overhead_pools": _schema(("target_month", T.DateType()), ("factory_code", T.StringType()),
                              ("cost_item", T.StringType()), ("amount", MONEY), ("loaded_at", TS)),
    "cost_budgets": _schema(("target_month", T.DateType()), ("factory_code", T.StringType()),
                            ("machine_code", T.StringType()), ("amount", MONEY),
                            ("budget_version", T.StringType()), ("loaded_at", TS)),
    "sales_actuals": _schema(("target_month", T.DateType()), ("factory_code", T.StringType()),
                             ("product_code", T.StringType()), ("amount", MONEY), ("loaded_at", TS)),
    "sales_budgets": _schema(("target_month", T.DateType()), ("factory_code", T.StringType()),
                             ("customer_code", T.StringType()), ("amount", MONEY), ("loaded_at", TS)),
    "search_log": _schema(("log_id", T.LongType()), ("request_id", T.LongType()), ("ts", TS),
                          ("user_email", T.StringType()), ("stage", T.StringType()), ("question", T.StringType()),
                          ("condition_json", T.StringType()), ("outcome", T.StringType()),
                          ("message", T.StringType())),
    "report_comments": _schema(("comment_id", T.LongType()), ("file_name", T.StringType()),
                               ("factory_code", T.StringType()), ("revision", T.IntegerType()),
                               ("written_at", TS), ("text", T.StringType())),
    "search_choices": _schema(("request_id", T.LongType()), ("dim", T.StringType()), ("mention", T.StringType()),
                              ("canonical", T.StringType()), ("chosen_at", TS)),
    "upload_lines": _schema(("line_id", T.LongType()), ("file_name", T.StringType()), ("received_at", TS),
                            ("line_no", T.IntegerType()), ("line", T.StringType())),
}

COST_INPUTS = ["production_lots", "material_bookings", "overhead_pools", "cost_budgets",
               "factories", "products", "customers"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base_dir>/<name>.parquet`` under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data set folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
