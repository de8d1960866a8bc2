"""Upload CSV files with the plant's headings read back under the canonical schema."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from moldcost.sources.tables import SCHEMAS
from moldcost.sources.upload_csv import PRODUCTION_HEADINGS, read_upload_csv


def test_headings_are_renamed_and_types_kept(spark):
    folder = tempfile.mkdtemp(prefix="moldcost-csv-")
    header = ",".join(PRODUCTION_HEADINGS[f.name] for f in SCHEMAS["production_lots"].fields)
    # Made-up upload rows for the test; the second has empty optional fields.
    lines = [header,
             "7,L7,2026-09-03,300001,M300001-01,600017,ヤマダ タロウ,3.50,3.20,120.25,1.05,生産実績_300001_202609.csv,"
             "2026-09-04 10:11:12.123456",
             "8,L8,2026-09-04,300002,M300002-01,600001,,1.00,,0.00,,生産実績_300002_202609.csv,2026-09-05 00:00:00"]
    with open(f"{folder}/upload.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r.lot_id: r for r in read_upload_csv(spark, folder).collect()}
    assert list(read_upload_csv(spark, folder).columns) == SCHEMAS["production_lots"].names
    assert rows[7].factory_code == "300001" and rows[7].hours == D("3.50")
    assert rows[7].produced_on == date(2026, 9, 3)
    assert rows[7].loaded_at == datetime(2026, 9, 4, 10, 11, 12, 123456)
    assert rows[8].worker_name is None and rows[8].standard_hours is None and rows[8].qty_kg == D("0.00")


def test_wrong_headings_fail(spark):
    folder = tempfile.mkdtemp(prefix="moldcost-csv-")
    with open(f"{folder}/bad.csv", "w", encoding="utf-8") as fh:
        fh.write("a,b,c\n1,2,3\n")
    with pytest.raises(Exception):
        read_upload_csv(spark, folder).collect()
