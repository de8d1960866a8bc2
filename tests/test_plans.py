"""Plan shape: month filters prune stored partitions and scans read only the needed columns."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from moldcost.functions import joins
from moldcost.operators import shapes
from moldcost.plans import analyses, loads, model
from moldcost.plans.model import CostModel, with_year_before
from moldcost.sources.tables import Tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _stored_view(spark, base_dir):
    out = tempfile.mkdtemp(prefix="moldcost-plan-")
    loads.build_cost_fact(spark, base_dir, out_dir=f"{out}/fact")
    return spark.read.parquet(f"{out}/fact")


def test_one_month_breakdown_reads_one_partition_and_few_columns(spark, small_dir):
    view = _stored_view(spark, small_dir)
    month = date(2026, 9, 1)
    df = shapes.breakdown(view, "total_cost", month, month, ["product"], {"factory": ["北浜第一成形工場"]})
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[.*target_month.*2026-09-01", plan)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "direct_material_cost" not in read_schema and "budget_cost" not in read_schema
    assert "factory_name" in read_schema and "total_cost" in read_schema
    assert "PushedFilters: [IsNotNull(factory_name), EqualTo(factory_name," in plan


def test_comparison_reads_both_months_in_one_scan(spark, small_dir):
    view = _stored_view(spark, small_dir)
    month = date(2026, 9, 1)
    df = shapes.compare(view, "total_cost", month, month, "prev_year", ["product"])
    plan = _plan(df)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "Join" not in plan
    assert re.search(r"PartitionFilters: \[.*2026-09-01.*2025-09-01|PartitionFilters: \[.*2025-09-01.*2026-09-01",
                     plan)


def test_cost_fact_aggregates_lots_partially_before_shuffle(spark, small_dir):
    plan = _plan(CostModel.of(spark, small_dir).fact)
    assert "HashAggregate" in plan and "partial_sum" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_periods_change_no_figure_and_cut_uploads_before_the_shuffle(spark, small_dir, tmp_path):
    """One lot is corrected into the month and one out of it; the month's figures stay those of the whole model."""
    tables = Tables(spark, small_dir)
    month = date(2026, 9, 1)
    lots = tables.production_lots
    moved = lots.filter("produced_on >= '2026-08-01' and produced_on < '2026-10-01'").withColumns({
        "produced_on": F.when(F.month("produced_on") == 8, F.lit(date(2026, 9, 15))).otherwise(F.lit(date(2026, 8, 15))),
        "loaded_at": F.lit("2027-01-01 00:00:00").cast("timestamp_ntz")}).filter("lot_id % 5 = 0")
    assert moved.select("produced_on").distinct().count() == 2
    lots.unionByName(moved).write.parquet(f"{tmp_path}/production_lots.parquet")
    for name in ("material_bookings", "overhead_pools", "cost_budgets", "factories", "products", "customers"):
        getattr(tables, name).write.parquet(f"{tmp_path}/{name}.parquet")
    part = CostModel.of(spark, str(tmp_path), periods=with_year_before(month, month))
    rows = lambda model: sorted(map(str, model.mart.filter(F.col("target_month") == month).collect()))
    assert rows(part) == rows(CostModel.of(spark, str(tmp_path))) != []
    plan = _plan(part.raw_lots) + _plan(part.raw_bookings)
    assert plan.count("BroadcastHashJoin LeftSemi") >= 2 and "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(produced_on,2026-09-01)" in plan


def test_lots_of_a_long_period_are_not_all_moved_to_be_found(spark, small_dir, monkeypatch):
    """With too many lots to send to every task, only those with rows on both sides of the period's edge are looked up."""
    tables = Tables(spark, small_dir)
    september = [(date(2026, 9, 1), date(2026, 9, 1))]
    want = CostModel(tables, periods=september)
    rows = lambda m: (sorted(map(str, m.lots.collect())), sorted(map(str, m.bookings.collect())))
    expected = rows(want)
    monkeypatch.setattr(model, "MAX_SENT_LOTS", len(expected[0]) // 2)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        part = CostModel(tables, periods=september)
        plan = _plan(part.raw_lots) + _plan(part.raw_bookings)
        assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan
        assert rows(part) == expected and expected[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("job", [analyses.direct_material_by_lot, analyses.lot_cost_per_kg_quantiles])
def test_lots_and_bookings_meet_in_as_many_partitions_as_their_rows_need(spark, small_dir, monkeypatch, job):
    want = job(spark, small_dir).drop("p50", "p90")
    tables = Tables(spark, small_dir)
    rows = max(tables.production_lots.count(), tables.material_bookings.count())
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows // 40)
    got = job(spark, small_dir)
    dealt = re.findall(r"hashpartitioning\(lot_id#\d+L, (\d+)\), REPARTITION_BY_NUM", _plan(got))
    assert len(dealt) >= 3 and {int(n) for n in dealt} <= {40, 41}
    assert sorted(map(str, got.drop("p50", "p90").collect())) == sorted(map(str, want.collect())) != []


def test_the_mart_reads_lots_for_their_figures_and_for_their_months_only(spark, small_dir):
    plan = _plan(CostModel.of(spark, small_dir).mart)
    assert len(re.findall(r"Location: .*production_lots\.parquet", plan)) == 2
