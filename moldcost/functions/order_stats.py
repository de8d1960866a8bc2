"""Exact order statistics per group without gathering a group into one task.

Rows are counted per group and bucket of values.  The counts, one small row per bucket, tell which
bucket holds the wanted place, and only that bucket's rows are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, keys: list[str], value: str, out: str = "median", width: float = 1.0) -> DataFrame:
    """Per group of ``keys``: the lower middle of the sorted non-null ``value`` (index (n+1)//2).

    ``width`` is the size of a bucket, in units of ``value``.
    """
    rows = df.select(*keys, value).filter(F.col(value).isNotNull()).withColumn("_bucket", F.floor(F.col(value) / width))
    group = Window.partitionBy(*keys)
    buckets = (rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_middle", F.floor((F.sum("_n").over(group) + 1) / 2))
               .withColumn("_before", F.sum("_n").over(group.orderBy("_bucket")) - F.col("_n")))
    holding = buckets.filter((F.col("_before") < F.col("_middle")) & (F.col("_middle") <= F.col("_before") + F.col("_n")))
    ranked = rows.join(holding, [*keys, "_bucket"]).withColumn("_place", F.row_number().over(group.orderBy(value)))
    return ranked.filter(F.col("_place") + F.col("_before") == F.col("_middle")).select(*keys, F.col(value).alias(out))
