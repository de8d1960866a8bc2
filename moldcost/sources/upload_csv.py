"""Reading uploaded production files as they arrive: CSV with the plant's own column headings.

Upload files carry Japanese headings (the factory appears as 部門CD, the department code).
They are read under an explicit schema whose fields are those headings, so a file with
missing or misplaced columns fails instead of shifting values, and then renamed to the
canonical column names used by staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .tables import SCHEMAS

# Upload heading of each production-lot column, in file order.
PRODUCTION_HEADINGS = {
    "lot_id": "ロットID",
    "lot_no": "ロット番号",
    "produced_on": "生産日",
    "factory_code": "部門CD",
    "machine_code": "マシンCD",
    "product_code": "製品CD",
    "worker_name": "作業者名",
    "hours": "稼働時間",
    "standard_hours": "標準時間",
    "qty_kg": "生産量kg",
    "defect_kg": "不良kg",
    "source_file": "取込ファイル",
    "loaded_at": "取込日時",
}


def upload_schema(table: str, headings: dict[str, str]) -> T.StructType:
    """The table's schema with each field named by its upload heading."""
    return T.StructType([T.StructField(headings[f.name], f.dataType, True) for f in SCHEMAS[table].fields])


def read_upload_csv(spark: SparkSession, path: str, table: str = "production_lots",
                    headings: dict[str, str] | None = None) -> DataFrame:
    """Uploaded CSV files of ``table`` under ``path``, with canonical column names and types."""
    headings = headings or PRODUCTION_HEADINGS
    schema = upload_schema(table, headings)
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
               .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))
    return df.withColumnsRenamed({v: k for k, v in headings.items()})
