"""Join helpers.

Masters and catalog tables are small, but "small" is checked rather than assumed:
a side is broadcast only when it has at most ``max_rows`` rows; beyond that the join
falls back to an ordinary shuffle join.

Large tables are joined on a key in as many partitions as their rows need.  Spark sizes
partitions by their compressed bytes, of which narrow columns of ids and amounts have so few
that one task would get millions of rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000
#: Rows of the larger table that a task gets on average when tables are clustered by a key.
ROWS_PER_TASK = 400_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only when it holds at most ``max_rows`` rows."""
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def key_partitions(*tables: DataFrame) -> int | None:
    """Partitions in which to join ``tables`` on a key; None where Spark's own choice will do."""
    needed = ceil(max(t.count() for t in tables) / ROWS_PER_TASK)
    return max(needed, tables[0].sparkSession.sparkContext.defaultParallelism) if needed > 1 else None


def clustered(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """``df`` clustered by ``keys`` into ``partitions``, or as it is without a number."""
    return df.repartition(partitions, *keys) if partitions else df
