"""Reading text tables and staging intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that outlive a lost executor, and an expensive
    pass over the texts runs once however often its result is used.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
