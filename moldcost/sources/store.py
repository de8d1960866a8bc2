"""Writing and merging stored tables partitioned by month.

Tables are Parquet folders partitioned by a date column.  Writes replace only the
partitions present in the new data (dynamic partition overwrite), so reloading one
month leaves every other month untouched.  A keyed merge rewrites only the partitions
its incoming rows touch: it materialises the merged partitions first and then swaps
them in, so the stored table is never read and overwritten by the same job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import clustered, key_partitions
from ..session import work_dir


def write_partitioned(df: DataFrame, path: str, partition_col: str = "target_month",
                      replace_all: bool = False, spread_by: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col``.

    With ``replace_all`` the whole table is replaced; otherwise only the partitions present
    in ``df`` are.  Rows are clustered by the partition column first so each task writes
    one or two partitions instead of a small file in every one.  Large tables pass
    ``spread_by`` (a well-spread key such as an id): Spark then splits a month over as many
    tasks as its size needs, so that each can sort its rows in memory.
    """
    mode = "static" if replace_all else "dynamic"
    by_month = df.hint("rebalance", partition_col) if spread_by else df.repartition(partition_col)
    (by_month.write.mode("overwrite").option("partitionOverwriteMode", mode)
              .partitionBy(partition_col).parquet(path))


def replace_partition(df: DataFrame, path: str, value: str, partition_col: str = "target_month") -> DataFrame:
    """Replace one partition of a stored table by ``df``, also when that leaves it empty; returns its rows."""
    rows = df.drop(partition_col)
    folder = f"{path.rstrip('/')}/{partition_col}={value}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return df.sparkSession.read.schema(rows.schema).parquet(folder)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a stored table, or None when it does not exist yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "loaded_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows that tie on key and ``order_col`` are copies of one record, so any of them serves.
    A first-row filter over a window lets Spark keep only each key's newest row on the map
    side (a partial group limit) before the one shuffle on the key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_latest(spark: SparkSession, path: str, incoming: DataFrame, keys: list[str],
                 partition_col: str, order_col: str = "loaded_at", spread_by: list[str] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Merge ``incoming`` into the stored table at ``path``: per key the latest row wins.

    Keys are looked up in every partition, as a corrected row may belong to another one.  Only partitions
    that lose, gain or change rows are rewritten.  Returns the stored table.

    ``incoming`` may hold several rows of a key.  ``partitions`` is the number that its rows need
    (``key_partitions``); a stored table that needs more gets more.
    """
    schema = incoming.schema
    existing = read_stored(spark, path, schema)
    if existing is None:  # nothing is read from the table, so its rows need no staging
        newest = latest_per_key(clustered(incoming, partitions, *keys), keys, order_col)
        write_partitioned(newest.select(*schema.names), path, partition_col, spread_by=spread_by)
        return spark.read.schema(schema).parquet(path)

    needed = max(partitions or 0, key_partitions(existing) or 0)
    # Few incoming keys are sent to the stored rows as they lie; many are met in partitions of bounded size.
    held = clustered(existing.select(*dict.fromkeys([*keys, partition_col])), partitions and needed, *keys)
    arrived = clustered(incoming.select(*keys), partitions and needed, *keys).distinct()
    moved = held.join(arrived, keys, "left_semi").select(partition_col)
    touched = [row[0] for row in incoming.select(partition_col).union(moved).distinct().collect()]
    current = existing.filter(F.col(partition_col).isin(touched))
    merged = latest_per_key(clustered(current.unionByName(incoming), needed, *keys), keys, order_col)
    staging = work_dir(spark, "merge-staging")
    merged.select(*schema.names).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(merged.select(*schema.names).schema).parquet(staging)
    write_partitioned(staged, path, partition_col, spread_by=spread_by)
    filled = {row[0] for row in staged.select(partition_col).distinct().collect()}
    for value in touched:
        if value not in filled and value is not None:  # all its rows moved elsewhere
            replace_partition(staged.limit(0), path, str(value), partition_col)
    return spark.read.schema(schema).parquet(path)
