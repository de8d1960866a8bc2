"""Uploaded cost files: material, overhead, budget and sales figures as lines of CSV text.

Every file has its own order of Japanese headings, and some are sent again with new figures.  Each data line ends
up in the stored lines or, with its text and the reason, in the quarantine.  A file sent again takes the place of
all that it brought before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import nfkc, strip_ws
from ..session import work_dir
from .store import read_stored, replace_partition

MONTH, FACTORY, AMOUNT = "年月", "部門CD", "金額"
#: Headings that tell what kind of figures a file holds: material, cost item, machine, product or customer.
KINDS = ["材料CD", "費目", "マシンCD", "製品CD", "顧客CD"]
LINE_COLUMNS = ["line_id", "file_name", "line_no", "kind", "target_month", "factory_code", "item", "amount", "reason"]

# A field is quoted only if its closing quote ends it.
_FIELD = r',(\s*"(?:[^"]|"")*"\s*(?=,|$)|[^,]*)'
_QUOTED = r'^\s*"((?:[^"]|"")*)"\s*$'
_SEPARATOR = "\x1f"


def fields_of(line: Column) -> Column:
    """The fields of a CSV line: unquoted, after NFKC, trimmed, and null when empty."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    plain = F.transform(raw, lambda f: F.when(f.rlike(_QUOTED), F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"'))).otherwise(f))
    normal = F.split(nfkc(F.array_join(plain, _SEPARATOR)), _SEPARATOR, -1)
    return F.transform(normal, lambda f: F.nullif(strip_ws(f), F.lit("")))


def month_of(text: Column) -> Column:
    """First day of a month written as 2026-9, 2026/09 or 2026年9月; null for anything else."""
    pattern = r"^([0-9]{4})(?:[-/]([0-9]{1,2})|年([0-9]{1,2})月)$"
    month = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3))
    return F.when(text.rlike(pattern), F.try_to_date(F.concat_ws("-", F.regexp_extract(text, pattern, 1), F.lpad(month, 2, "0"), F.lit("01"))))


def amount_of(text: Column) -> Column:
    """An amount with at most two decimals, commas ignored and - or ▲ for minus; null for anything else."""
    plain = F.regexp_replace(F.replace(text, F.lit(","), F.lit("")), "^▲", "-")
    return F.when(plain.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), plain.try_cast("decimal(18,2)"))


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Every data line that isn't blank, read by the headings of its upload, or with the first reason against it.

    ``lines`` has file_name, received_at, line_no, line_id and line; equal names and times make one upload.
    """
    upload = ["file_name", "received_at"]
    text = F.coalesce("line", F.lit(""))
    read = lines.withColumn("fields", fields_of(text))
    headings = read.filter("line_no = 1").groupBy(*upload).agg(F.min_by("fields", "line_id").alias("headings"))
    data = read.filter((F.col("line_no") > 1) & (strip_ws(text) != "")).join(headings, upload, "left")

    fields, head = F.col("fields"), F.coalesce("headings", F.array().cast("array<string>"))
    times = lambda *names: F.size(F.filter(head, lambda h: F.coalesce(h.isin(*names), F.lit(False))))
    value = lambda name: F.get(fields, F.array_position(head, name) - 1)
    kind = F.filter(head, lambda h: h.isin(*KINDS))[0]
    good_head = (times(MONTH) == 1) & (times(FACTORY) == 1) & (times(AMOUNT) == 1) & (times(*KINDS) == 1)
    # Without good headings there may be no kind to look up, so columns are read only behind this check.
    parsed = data.withColumn("good_head", good_head).withColumn("kind", F.when(F.col("good_head"), kind)).select(
        "*", *(F.when(F.col("good_head"), c).alias(n) for n, c in {
            "target_month": month_of(value(MONTH)), "factory_code": value(FACTORY), "item": value(F.col("kind")),
            "amount": amount_of(value(AMOUNT))}.items()))
    reason = (F.when(~F.col("good_head"), "bad_heading").when(F.size(fields) != F.size(head), "field_count")
              .when(F.col("target_month").isNull(), "bad_month").when(F.col("amount").isNull(), "bad_amount"))
    parsed = parsed.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return parsed.select("line_id", *upload, "line_no", *(F.when(good, F.col(c)).alias(c) for c in LINE_COLUMNS[3:-1]), "reason", "line")


def _staged(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "cost-files")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_files(path: str, rows: DataFrame, files: DataFrame, partition: list[str]) -> None:
    """Put ``rows`` in the place of all stored rows of ``files``; only partitions with either are written again."""
    stored = read_stored(rows.sparkSession, path, rows.schema)
    emptied = []
    if stored is not None:
        old = stored.join(files, "file_name", "left_semi").select(*partition).distinct()
        touched = _staged(old.union(rows.select(*partition).distinct()).distinct())
        others = stored.join(F.broadcast(touched), partition, "left_semi").join(files, "file_name", "left_anti")
        rows = _staged(others.unionByName(rows))
        emptied = touched.join(rows, partition, "left_anti").collect()
    (rows.repartition(*partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path))
    for values in emptied:
        *folders, last = partition
        folder = "/".join([path, *(f"{name}={values[name]}" for name in folders)])
        replace_partition(rows.limit(0).drop(*folders), folder, str(values[last]), last)


def ingest_cost_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Store the latest upload of each file and return all stored and quarantined lines.

    ``out_dir`` gets ``lines`` by kind and month, ``quarantine`` by reason, and ``uploads``, which names what has
    been taken in.  An upload older than one of the same file taken in before is left out.  The list of uploads is
    written last, so a run that stops is simply repeated.
    """
    spark: SparkSession = lines.sparkSession
    latest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    taken = read_stored(spark, f"{out_dir}/uploads", latest.schema)
    if taken is not None:
        known = taken.groupBy("file_name").agg(F.max("received_at").alias("known"))
        latest = latest.join(known, "file_name", "left").filter("known is null or received_at >= known").drop("known")
    latest = _staged(latest)
    parsed = _staged(parse_uploads(lines.join(latest, latest.columns, "left_semi")))
    files = latest.select("file_name")
    replace_files(f"{out_dir}/lines", parsed.filter("reason is null").drop("reason", "line"), files, ["kind", "target_month"])
    replace_files(f"{out_dir}/quarantine", parsed.filter("reason is not null").select("line_id", "file_name", "received_at", "line_no", "line", "reason"), files, ["reason"])
    latest.write.mode("append").parquet(f"{out_dir}/uploads")
    return stored_lines(spark, out_dir)


def stored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lines taken in so far: figures, and quarantined lines with their reasons."""
    good = "line_id long, file_name string, line_no int, factory_code string, item string, amount decimal(18,2), kind string, target_month date"
    bad = "line_id long, file_name string, line_no int, reason string"
    return (spark.read.schema(good).parquet(f"{out_dir}/lines")
            .unionByName(spark.read.schema(bad).parquet(f"{out_dir}/quarantine"), allowMissingColumns=True).select(*LINE_COLUMNS))
