"""Upkeep of the stored mart: after a refresh it equals a full rebuild, and other months' files stay as they were."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from moldcost.functions.dates import month_start
from moldcost.operators import costing
from moldcost.plans import model, upkeep
from moldcost.plans.model import CostModel
from moldcost.plans.upkeep import CUTOFF, SHOWN, refresh_mart
from moldcost.session import work_dir
from moldcost.sources.store import write_partitioned
from moldcost.sources.tables import Tables

from compare import diff_rows, rows_of_spark


def files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path.removeprefix("file:")).rglob("*.parquet")}


def test_refreshed_mart_equals_a_rebuild(spark, odd_dir):
    path = work_dir(spark, "mart-test")
    write_partitioned(CostModel.of(spark, odd_dir, CUTOFF).mart, path, replace_all=True)
    before = {tuple(r[k] for k in costing.KEY): r for r in spark.read.parquet(path).collect()}
    written = files(path)
    changes = refresh_mart(spark, Tables(spark, odd_dir), path, CUTOFF).collect()

    rebuilt = CostModel.of(spark, odd_dir).mart
    assert diff_rows(rows_of_spark(spark.read.parquet(path), rebuilt.columns), rows_of_spark(rebuilt, rebuilt.columns)) == []
    after = {tuple(r[k] for k in costing.KEY): r for r in rebuilt.collect()}
    assert {r.change for r in changes} >= {"changed"}
    for row in changes:
        key = tuple(row[k] for k in costing.KEY)
        assert [row[c] for c in SHOWN] == [after[key][c] if key in after else None for c in SHOWN]
        assert [row[f"{c}_before"] for c in SHOWN] == [before[key][c] if key in before else None for c in SHOWN]
        assert row.change == ("added" if key not in before else "removed" if key not in after else "changed")
    kept = {f for f, t in files(path).items() if written.get(f) == t}
    changed_months = {r.target_month.isoformat() for r in changes}
    assert kept and all(f in kept for f in written if f.split("target_month=")[1][:10] < min(changed_months))
    assert refresh_mart(spark, Tables(spark, odd_dir), path, CUTOFF).count() == 0


def test_refresh_computes_only_months_with_new_rows(spark, odd_dir, monkeypatch):
    """Also with more lots in these months than are sent to every task."""
    monkeypatch.setattr(model, "MAX_SENT_LOTS", 0)
    computed = []

    class Watched(CostModel):
        def __init__(self, *args, periods=None, **kwargs):
            computed.extend(periods or [])
            super().__init__(*args, periods=periods, **kwargs)

    tables = Tables(spark, odd_dir)
    path = work_dir(spark, "mart-test")
    write_partitioned(CostModel.of(spark, odd_dir, CUTOFF).mart, path, replace_all=True)
    monkeypatch.setattr(upkeep, "CostModel", Watched)
    refresh_mart(spark, tables, path, CUTOFF)

    new = F.col("loaded_at") > F.lit(str(CUTOFF)).cast("timestamp_ntz")
    lots = {r.lot_id for t in (tables.production_lots, tables.material_bookings) for r in t.filter(new).select("lot_id").collect()}
    rows = tables.production_lots.select("lot_id", month_start(F.col("produced_on")).alias("month")).collect()
    reached = {r.month for r in rows if r.lot_id in lots}
    reached |= {r.target_month for t in (tables.overhead_pools, tables.cost_budgets) for r in t.filter(new).collect()}
    assert {month for period in computed for month in period} == reached - {None}
    rebuilt = CostModel.of(spark, odd_dir).mart
    assert diff_rows(rows_of_spark(spark.read.parquet(path), rebuilt.columns), rows_of_spark(rebuilt, rebuilt.columns)) == []
