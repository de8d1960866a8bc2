"""Stable shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, with no ring table to
keep.  Going from n to n + 1 shards moves about one row in n + 1, all into the new shard.
Rows with equal keys, null keys among them, share a shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots are numbered in this many independent parts of each shard.
SLOT_PARTS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard in [0, shards) of each 64-bit key (Lamping and Veach, 2014)."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    jump = np.zeros(len(keys), np.int64)
    while len(active):
        shard[active] = jump
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        jump = ((jump + 1) * (float(1 << 31) / ((keys >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        more = jump < shards
        active, keys, jump = active[more], keys[more], jump[more]
    return shard.astype(np.int32)


def shard_of(shards: int, *keys: str | Column) -> Column:
    """Column with the shard of each row, by the values of ``keys``."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards))

    return jump(F.xxhash64(*keys))


def with_slots(df: DataFrame, shard: str, *order: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    Each shard is cut into ``SLOT_PARTS`` parts by a hash of the ``order`` columns; parts are
    numbered side by side and shifted by the sizes of the parts before them, so no task holds
    a whole shard.  ``df`` is read twice: pass a stored table.  Rows equal in every ``order``
    column take consecutive slots in any order.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(SLOT_PARTS)).cast("int")
    parts = df.withColumn("_part", part)
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (parts.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    within = Window.partitionBy(shard, "_part").orderBy(*order)
    return (parts.withColumn("_place", F.row_number().over(within) - 1)
            .join(shifts, [shard, "_part"])
            .withColumn("slot", (F.col("_place") + F.col("_shift")).cast("long"))
            .drop("_part", "_place", "_shift"))


def lay_out(df: DataFrame, shards: int, *keys: str) -> DataFrame:
    """Add each row's ``shard`` and bring the rows of a shard together, ready to be written.

    Range partitioning on (shard, key hash) lets one shard span several files when it is large.
    """
    placed = df.withColumn("shard", shard_of(shards, *keys))
    return placed.repartitionByRange("shard", F.xxhash64(*keys))
