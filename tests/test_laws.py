"""Idempotence and order laws of the load jobs: reruns, reloads, merges and appends."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from moldcost.plans import loads, questions_log
from moldcost.sources.store import merge_latest
from moldcost.sources.tables import Tables


def _same(a, b) -> bool:
    cols = sorted(a.columns)
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def _sorted(df):
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def test_month_close_rerun_leaves_outputs_unchanged(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="moldcost-close-")
    names = ["lot_history", "bookings", "pools", "budgets", "mart_measures", "worst_rows", "alerts"]
    first_summary = loads.month_close_run(spark, odd_dir, out_dir=root).toPandas()
    first = {n: spark.read.parquet(f"{root}/{n}").toPandas() for n in names}
    second_summary = loads.month_close_run(spark, odd_dir, out_dir=root).toPandas()
    second = {n: spark.read.parquet(f"{root}/{n}").toPandas() for n in names}
    assert _sorted(first_summary.astype(str)).equals(_sorted(second_summary.astype(str)))
    for n in names:
        a, b = first[n].astype(str), second[n].astype(str)
        assert _sorted(a).equals(_sorted(b)), n


def test_reloading_a_month_twice_changes_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="moldcost-reload-")
    once = loads.replace_month_partition(spark, odd_dir, out_dir=root).toPandas()
    counts_once = once.groupby("target_month").size()
    twice = loads.replace_month_partition(spark, odd_dir, out_dir=root).toPandas()
    assert counts_once.equals(twice.groupby("target_month").size())
    assert once["lot_id"].is_unique and twice["lot_id"].is_unique
    fresh = loads.ingest_production_uploads(spark, odd_dir)
    assert _same(spark.createDataFrame(twice), fresh.select(*twice.columns))


def test_merging_restatements_in_any_order_gives_the_same_table(spark, odd_dir):
    pools = Tables(spark, odd_dir).overhead_pools.select("target_month", "factory_code", "cost_item", "amount",
                                                           "loaded_at")
    keys = ["target_month", "factory_code", "cost_item"]
    early = pools.filter(F.dayofmonth("loaded_at") % 2 == 0)
    late = pools.filter(F.dayofmonth("loaded_at") % 2 == 1)
    results = []
    for batches in ([early, late], [late, early], [pools]):
        store = tempfile.mkdtemp(prefix="moldcost-merge-") + "/pools"
        out = None
        for b in batches:
            out = merge_latest(spark, store, b, keys, "target_month")
        results.append(out.select(*pools.columns))
    assert _same(results[0], results[1]) and _same(results[0], results[2])
    assert results[2].count() == pools.select(*keys).distinct().count()


def test_appending_the_log_twice_changes_nothing(spark, odd_dir):
    store = tempfile.mkdtemp(prefix="moldcost-log-") + "/log"
    once = questions_log.append_search_log(spark, odd_dir, store=store).toPandas()
    twice = questions_log.append_search_log(spark, odd_dir, store=store).toPandas()
    assert len(once) == len(twice) == once["log_id"].nunique()
