"""Streaming jobs end where the batch jobs are, across a restart between two waves of files."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from moldcost.sources import staging
from moldcost.sources.tables import Tables
from moldcost.streaming import uploads


@pytest.fixture(scope="module")
def t(spark, odd_dir):
    return Tables(spark, odd_dir)


def _waves(df, order_col, inbox):
    """Two writes of ``df`` into ``inbox``, split at the median of ``order_col``."""
    us = F.unix_micros(F.col(order_col).cast("timestamp"))
    mid = df.select(us.alias("u")).approxQuantile("u", [0.5], 0.01)[0]
    first, second = df.filter(us <= mid), df.filter(us > mid)
    return [lambda: first.repartition(4).write.mode("append").parquet(inbox),
            lambda: second.repartition(4).write.mode("append").parquet(inbox)]


def test_ingest_stream_equals_batch_staging(spark, t):
    root = tempfile.mkdtemp(prefix="moldcost-test-")
    inbox = f"{root}/inbox"
    out = None
    for write in _waves(t.production_lots, "loaded_at", inbox):
        write()
        out = uploads.ingest_new_files(spark, inbox, f"{root}/out", t.factories, t.products, max_files=3)
    batch = staging.stage_lots(t.production_lots, t.factories, t.products)
    cols = staging.LOT_COLUMNS
    assert out.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(out.select(*cols)).count() == 0


def test_provisional_month_equals_batch(spark, t):
    root = tempfile.mkdtemp(prefix="moldcost-test-")
    inbox = f"{root}/inbox"
    month = date(2026, 10, 1)
    out = None
    for write in _waves(t.production_lots, "loaded_at", inbox):
        write()
        out = uploads.provisional_month(spark, inbox, f"{root}/out", t.factories, t.products, month, max_files=3)
    lots = staging.stage_lots(t.production_lots, t.factories, t.products).filter(F.col("target_month") == F.lit(month))
    want = {(r.factory_code, r.product_code): (r.lots, r.hours, r.qty_kg) for r in
            lots.groupBy("factory_code", "product_code").agg(F.count("*").alias("lots"), F.sum("hours").alias("hours"),
                                                             F.sum("qty_kg").alias("qty_kg")).collect()}
    got = {(r.factory_code, r.product_code): (r.lots, r.hours, r.qty_kg) for r in out.collect()}
    assert got == want
    kept = set(spark.read.parquet(f"{root}/out/open_lots").columns)
    assert kept == {"lot_id", "target_month", "loaded_at", "factory_code", "product_code", "hours", "qty_kg"}


def test_late_rows_and_daily_production_match_batch(spark, t):
    root = tempfile.mkdtemp(prefix="moldcost-test-")
    inbox = f"{root}/inbox"
    late = daily = None
    for write in _waves(t.production_lots, "loaded_at", inbox):
        write()
        late = uploads.late_rows(spark, inbox, f"{root}/late", max_files=3)
        daily = uploads.daily_production(spark, inbox, f"{root}/daily", max_files=3)
    rows = t.production_lots.collect()
    want_late = {}
    for r in rows:
        m = r.produced_on.replace(day=1)
        close = date(m.year + (m.month == 12), m.month % 12 + 1, 10)
        if r.loaded_at.date() >= close:
            k = (r.loaded_at.date(), r.factory_code)
            n, months = want_late.get(k, (0, set()))
            want_late[k] = (n + 1, months | {m})
    got_late = {(r.arrival_date, r.factory_code): (r.late_rows, r.months, r.oldest_month) for r in late.collect()}
    assert got_late == {k: (n, len(ms), min(ms)) for k, (n, ms) in want_late.items()}
    distinct = {(r.lot_id, r.loaded_at): r for r in rows}.values()
    accepted, dropped = {}, {}
    for r in distinct:
        deadline = datetime.combine(r.produced_on + timedelta(days=8), datetime.min.time())
        if r.loaded_at < deadline:
            if r.lot_id not in accepted or accepted[r.lot_id].loaded_at < r.loaded_at:
                accepted[r.lot_id] = r
        else:
            k = (r.produced_on, r.factory_code)
            dropped[k] = dropped.get(k, 0) + 1
    want = {}
    for r in accepted.values():
        k = (r.produced_on, r.factory_code)
        n, q = want.get(k, (0, 0))
        want[k] = (n + 1, q + r.qty_kg)
    got = {(r.produced_on, r.factory_code): (r.lots, r.qty_kg, r.dropped_rows) for r in daily.collect()}
    assert got == {k: (n, q, dropped.get(k, 0)) for k, (n, q) in want.items()}


def test_search_activity_counts_each_log_once(spark, t):
    root = tempfile.mkdtemp(prefix="moldcost-test-")
    inbox = f"{root}/inbox"
    out = None
    log = t.search_log
    for write in _waves(log, "ts", inbox):
        write()
        out = uploads.search_activity(spark, inbox, f"{root}/out", max_files=3)
    want = {}
    for r in {r.log_id: r for r in log.collect()}.values():
        k = (r.ts.date(), r.stage, r.outcome)
        ids, users = want.get(k, (set(), set()))
        want[k] = (ids | {r.log_id}, users | {r.user_email})
    got = {(r.log_date, r.stage, r.outcome): (r.rows, r.users) for r in out.collect()}
    assert got == {k: (len(i), len(u)) for k, (i, u) in want.items()}


def _daily_lots(spark, inbox, rows):
    """Write one file of invented lots: lot_id, produced_on, loaded_at, qty_kg."""
    made = [(lot, date.fromisoformat(day), "F1", datetime.fromisoformat(at), qty) for lot, day, at, qty in rows]
    df = spark.createDataFrame(made, "lot_id long, produced_on date, factory_code string, loaded_at timestamp_ntz, qty_kg int")
    given = {f.name: f.dataType for f in uploads.LOT_SCHEMA.fields}
    df.select(*((F.col(n) if n in df.columns else F.lit(None)).cast(kind).alias(n) for n, kind in given.items())).coalesce(
        1).write.mode("append").parquet(inbox)


def _figures(df):
    return sorted((str(r.produced_on), r.lots, int(r.qty_kg), r.dropped_rows) for r in df.collect())


def test_daily_production_follows_lots_to_another_month(spark):
    root = tempfile.mkdtemp(prefix="moldcost-test-")
    _daily_lots(spark, f"{root}/inbox", [(1, "2026-08-31", "2026-08-31 10:00:00", 5)])
    first = uploads.daily_production(spark, f"{root}/inbox", f"{root}/out")
    assert _figures(first) == [("2026-08-31", 1, 5, 0)]
    _daily_lots(spark, f"{root}/inbox", [(1, "2026-09-01", "2026-09-02 10:00:00", 6)])
    second = uploads.daily_production(spark, f"{root}/inbox", f"{root}/out")
    assert _figures(second) == [("2026-09-01", 1, 6, 0)]


def test_days_are_emitted_once_and_complete(spark):
    root = tempfile.mkdtemp(prefix="moldcost-test-")
    inbox, out = f"{root}/inbox", f"{root}/out"
    # The newest load lies in the first file; the second still holds a row in time for the first day.
    _daily_lots(spark, inbox, [(1, "2026-08-03", "2026-08-03 10:00:00", 5), (2, "2026-08-12", "2026-08-12 10:00:00", 7)])
    _daily_lots(spark, inbox, [(3, "2026-08-03", "2026-08-10 23:59:59", 1), (4, "2026-08-03", "2026-08-11 00:00:00", 1)])
    uploads.daily_production(spark, inbox, out, max_files=1)
    assert _figures(spark.read.parquet(f"{out}/emitted")) == [("2026-08-03", 2, 6, 1)]
    _daily_lots(spark, inbox, [(5, "2026-08-20", "2026-08-20 00:00:00", 2)])
    for _ in range(2):
        final = uploads.daily_production(spark, inbox, out, max_files=1)
    closed = [("2026-08-03", 2, 6, 1), ("2026-08-12", 1, 7, 0)]
    assert _figures(spark.read.parquet(f"{out}/emitted")) == closed
    assert _figures(final) == [*closed, ("2026-08-20", 1, 2, 0)]
