"""Cost files as raw lines: quoting, headings in any order, quarantine, and files sent again."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from moldcost.session import work_dir
from moldcost.sources.cost_files import LINE_COLUMNS, fields_of, ingest_cost_files

LINES = "line_id long, file_name string, received_at timestamp_ntz, line_no int, line string"
SEPTEMBER = date(2026, 9, 1)


def upload(first_id, name, day, *lines):
    """One upload, made up for the test."""
    return [(first_id + i, name, datetime(2026, 10, day), i + 1, line) for i, line in enumerate(lines)]


def taken(df):
    return {r.line_id: tuple(r[c] for c in LINE_COLUMNS[3:]) for r in df.collect()}


def test_fields(spark):
    rows = ['a,b', ',a,,"b, c"', '"say ""hi""", "x" ,"open', '', '"a"b,c', ' １２,　 ,ｶﾅ', '"",""""', 'a,']
    got = spark.createDataFrame([(r,) for r in rows], "line string").select(fields_of(F.col("line")).alias("f")).collect()
    assert [r.f for r in got] == [["a", "b"], [None, "a", None, "b, c"], ['say "hi"', "x", '"open'], [None], ['"a"b', "c"],
                                  ["12", None, "カナ"], [None, '"'], ["a", None]]


def test_lines_are_staged_or_quarantined(spark):
    lines = [
        *upload(0, "material", 1, '金額,部門CD,材料ＣＤ,備考,年月', '"1,200.5",300001,RZ-1,"a, b",2026-9', '▲３０,300001,RZ-1,,2026年09月', "  ", "　",
                '1.234,300001,RZ-1,,2026/9', '12,300001,RZ-1,,2026/13', 'x,300001,RZ-1,2026/9', ',,,,', '5,,,,2026/9', None),
        *upload(20, "two kinds", 1, "年月,部門CD,金額,費目,製品CD", "2026/9,300001,5,電力費,600001"),
        *upload(30, "no heading", 1, "", "2026/9,300001,5"),
        *upload(40, "too large", 1, "年月,部門CD,金額,費目", "2026/9,300001," + "9" * 30 + ",電力費"),
    ]
    got = taken(ingest_cost_files(spark.createDataFrame(lines, LINES), work_dir(spark, "lines-test")))
    bad = lambda reason: (None,) * 5 + (reason,)
    assert got == {
        1: ("材料CD", SEPTEMBER, "300001", "RZ-1", Decimal("1200.50"), None), 2: ("材料CD", SEPTEMBER, "300001", "RZ-1", Decimal("-30.00"), None),
        5: bad("bad_amount"), 6: bad("bad_month"), 7: bad("field_count"), 8: bad("bad_month"), 9: ("材料CD", SEPTEMBER, None, None, Decimal("5.00"), None),
        21: bad("bad_heading"), 31: bad("bad_heading"), 41: bad("bad_amount")}


def test_a_file_sent_again_replaces_its_lines(spark):
    out = work_dir(spark, "lines-test")
    head, send = "年月,部門CD,金額,費目", lambda *uploads: taken(ingest_cost_files(spark.createDataFrame(sum(uploads, []), LINES), out))
    first = upload(0, "a", 1, head, "2026/8,300001,1,電力費", "2026/9,300001,2,電力費", "bad")
    other = upload(10, "b", 1, head, "2026/7,300001,9,電力費")
    assert set(send(first, other)) == {1, 2, 3, 11}
    untouched = {str(p): p.stat().st_mtime_ns for p in Path(f"{out}/lines/kind=費目/target_month=2026-07-01").glob("*.parquet")}
    second = upload(20, "a", 3, head, "2026/9,300001,7,電力費")
    got = send(first, second)
    assert set(got) == {11, 21} and got[21][4] == Decimal("7.00")
    assert set(send(first)) == {11, 21}  # an older upload that comes late
    assert set(send(second)) == {11, 21}  # the same upload once more
    assert set(send(upload(30, "a", 4, head))) == {11}  # sent again without any line
    assert untouched == {str(p): p.stat().st_mtime_ns for p in Path(f"{out}/lines/kind=費目/target_month=2026-07-01").glob("*.parquet")}
