"""Answers of logged questions, month replacement and the comment audit on small made-up cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from moldcost.plans import reports
from moldcost.sources.store import replace_partition


def test_a_quiet_month_clears_earlier_alerts(spark, small_dir, tmp_path):
    out = str(tmp_path / "alerts")
    assert reports.threshold_alerts(spark, small_dir, threshold=-1.0, out_dir=out).count() > 0
    assert reports.threshold_alerts(spark, small_dir, threshold=50.0, out_dir=out).count() == 0


def test_replacing_a_month_leaves_the_others(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.createDataFrame([(1,), (2,)], "x int")
    for month in ("2026-08-01", "2026-09-01"):
        replace_partition(rows, path, month)
    replace_partition(rows.limit(0), path, "2026-09-01")
    assert [str(r.target_month) for r in spark.read.parquet(path).collect()] == ["2026-08-01"] * 2


def test_a_corrected_lot_moves_between_months(spark, tmp_path):
    from moldcost.sources.store import merge_latest

    path, kind = str(tmp_path / "lots"), "lot_id long, qty int, target_month date, loaded_at int"
    august, september = date(2026, 8, 1), date(2026, 9, 1)
    steps = [([(1, 10, august, 1), (2, 20, september, 1)], {(1, 10, august), (2, 20, september)}),
             ([(1, 11, september, 2)], {(1, 11, september), (2, 20, september)}),
             ([(2, 21, august, 3), (1, 9, august, 1)], {(1, 11, september), (2, 21, august)})]
    for rows, want in steps:
        stored = merge_latest(spark, path, spark.createDataFrame(rows, kind), ["lot_id"], "target_month")
        assert {(r.lot_id, r.qty, r.target_month) for r in stored.collect()} == want


def test_a_first_load_is_written_once_and_settles_its_repeats(spark, tmp_path, monkeypatch):
    from moldcost.functions import joins
    from moldcost.sources import store

    path, kind = str(tmp_path / "lots"), "lot_id long, qty int, target_month date, loaded_at int"
    august, september = date(2026, 8, 1), date(2026, 9, 1)
    rows = lambda df: sorted((r.lot_id, r.qty, r.target_month) for r in df.collect())
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    merge = lambda new: store.merge_latest(spark, path, spark.createDataFrame(new, kind), ["lot_id"], "target_month", spread_by=["lot_id"], partitions=3)
    with monkeypatch.context() as first:
        first.setattr(store, "work_dir", None)  # nothing is staged
        assert rows(merge([(1, 10, august, 1), (1, 11, september, 2), (2, 20, august, 1)])) == [(1, 11, september), (2, 20, august)]
    assert rows(merge([(2, 21, august, 2), (2, 22, september, 3), (3, 30, august, 1)])) == [(1, 11, september), (2, 22, september), (3, 30, august)]
