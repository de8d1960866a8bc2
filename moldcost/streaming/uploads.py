"""Streaming jobs over arriving upload files and question-log files.

Each job reads a folder of arriving Parquet files with Structured Streaming, under a
fixed schema, and keeps a checkpoint so a restart resumes without reading a file twice.
Sinks go through ``foreachBatch`` into stored tables with writes that are idempotent
per batch (keyed merges, partition overwrites, anti-joined appends), so a batch that is
replayed after a failure leaves the same result.  Arrival order does not matter: where
a later load corrects an earlier one, the newer ``loaded_at`` wins in the merge.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import lit_date, month_close, month_start
from ..functions.joins import key_partitions
from ..sources import staging
from ..sources.search_log import append_search_log
from ..sources.store import merge_latest, read_stored, replace_partition, write_partitioned
from ..sources.tables import SCHEMAS

LOT_SCHEMA = SCHEMAS["production_lots"]
LOG_SCHEMA = SCHEMAS["search_log"]
#: What the running figures of the open month need of each lot.
RUNNING_COLUMNS = ["lot_id", "target_month", "factory_code", "product_code", "hours", "qty_kg", "loaded_at"]


def read_arrivals(spark: SparkSession, inbox: str, schema, max_files: int = 16) -> DataFrame:
    """A stream of the Parquet files arriving in ``inbox``, at most ``max_files`` per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(inbox)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything that has arrived, in batches, then stop (a scheduled run)."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _staged_batch(batch: DataFrame, factories: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted lot rows and rejected rows of one batch; merging the lots settles repeats and corrections."""
    checked = staging.check_production_rows(batch, factories, products)
    rejected = checked.filter(F.size("reasons") > 0).select("*", F.explode("reasons").alias("reason")).drop("reasons")
    accepted = checked.filter(F.size("reasons") == 0).drop("reasons")
    cols = [c for c in staging.LOT_COLUMNS if c != "target_month"]
    lots = accepted.select(*cols).withColumn("target_month", month_start(F.col("produced_on"))).select(*staging.LOT_COLUMNS)
    return lots, rejected


def ingest_new_files(spark: SparkSession, inbox: str, out_dir: str, factories: DataFrame,
                     products: DataFrame, max_files: int = 16) -> DataFrame:
    """Stage each newly arrived upload file once and upsert its lots into history by lot_id.

    Layout under ``out_dir``: ``lot_history`` (by month), ``quarantine`` (by batch),
    ``_checkpoint``.  Returns the history.
    """
    history = f"{out_dir}/lot_history"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lots, rejected = _staged_batch(batch, factories, products)
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        merge_latest(spark, history, lots, ["lot_id"], "target_month", spread_by=["lot_id"], partitions=key_partitions(batch))

    _run(read_arrivals(spark, inbox, LOT_SCHEMA, max_files), handle, f"{out_dir}/_checkpoint")
    return spark.read.parquet(history).select(*staging.LOT_COLUMNS)


def provisional_month(spark: SparkSession, inbox: str, out_dir: str, factories: DataFrame, products: DataFrame,
                      open_month: date, max_files: int = 16) -> DataFrame:
    """Running production figures of the open month per factory and product as lots arrive.

    Lots are merged by lot_id (a correction replaces its earlier row, also when it moves the lot to or
    from another month), and the month's figures are recomputed from its own partition after each batch.
    """
    lots_path, result = f"{out_dir}/open_lots", f"{out_dir}/provisional"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lots, _ = _staged_batch(batch, factories, products)
        stored = merge_latest(spark, lots_path, lots.select(*RUNNING_COLUMNS), ["lot_id"], "target_month",
                              spread_by=["lot_id"], partitions=key_partitions(batch))
        figures = (stored.filter(F.col("target_month") == lit_date(open_month))
                   .groupBy("factory_code", "product_code")
                   .agg(F.count_distinct("lot_id").alias("lots"), F.sum("hours").cast("decimal(18,2)").alias("hours"),
                        F.sum("qty_kg").cast("decimal(18,2)").alias("qty_kg"))
                   .withColumn("provisional", F.lit(True)))
        figures.write.mode("overwrite").parquet(result)

    _run(read_arrivals(spark, inbox, LOT_SCHEMA, max_files), handle, f"{out_dir}/_checkpoint")
    stored = read_stored(spark, result)
    if stored is None:
        return spark.createDataFrame([], "factory_code string, product_code string, lots bigint, "
                                         "hours decimal(18,2), qty_kg decimal(18,2), provisional boolean")
    return stored


def daily_production(spark: SparkSession, inbox: str, out_dir: str, lateness_days: int = 7,
                     max_files: int = 16) -> DataFrame:
    """Daily production per factory by production date, accepting rows up to ``lateness_days`` late.

    A row counts when it is loaded before 00:00 of production day + lateness + 1; later rows
    are dropped for good and only counted.  After each batch the months that gained rows, or that a
    corrected lot left, are recomputed.  The complete figures are in ``daily``.

    Once all arrived files are read, days whose lateness window has closed are appended to ``emitted``, each
    once.  Files of one run may come in any order, but those of a later run must hold later loads.  A lot that
    a correction moves out of a closed day leaves ``daily``, not the figures already emitted.
    """
    accepted_path, dropped_path = f"{out_dir}/accepted", f"{out_dir}/dropped"
    daily_path, emitted_path, progress_path = f"{out_dir}/daily", f"{out_dir}/emitted", f"{out_dir}/progress"
    deadline = F.date_add(F.col("produced_on"), lateness_days + 1).cast("timestamp_ntz")
    day = ["day_month", "produced_on", "factory_code"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.dropDuplicates(["lot_id", "loaded_at"]).withColumn("day_month", month_start(F.col("produced_on")))
                .filter(F.col("day_month").isNotNull()))
        on_time = rows.filter(F.col("loaded_at") < deadline).select(
            "lot_id", "produced_on", "factory_code", "qty_kg", "loaded_at", "day_month")
        late = rows.filter(F.col("loaded_at") >= deadline).select(
            "lot_id", "loaded_at", "produced_on", "factory_code", "day_month")
        # Noted before the merge: a batch repeated after a failure no longer finds the months its lots were in.
        touched = rows.groupBy("day_month").agg(F.max("loaded_at").alias("seen"))
        before = read_stored(spark, accepted_path, on_time.schema)
        if before is not None:
            held = before.join(on_time.select("lot_id").distinct(), "lot_id", "left_semi")
            touched = touched.unionByName(held.select("day_month").distinct(), allowMissingColumns=True)
        noted = f"{progress_path}/batch={batch_id}"
        touched.write.mode("append").parquet(noted)
        months = [row[0] for row in spark.read.schema(touched.schema).parquet(noted).select("day_month").distinct().collect()]

        acc = merge_latest(spark, accepted_path, on_time, ["lot_id"], "day_month", spread_by=["lot_id"])
        drp = merge_latest(spark, dropped_path, late, ["lot_id", "loaded_at"], "day_month", spread_by=["lot_id"])
        acc, drp = (df.filter(F.col("day_month").isin(months)) for df in (acc, drp))
        lots = acc.groupBy(*day).agg(F.count_distinct("lot_id").alias("lots"),
                                     F.sum("qty_kg").cast("decimal(18,2)").alias("qty_kg"))
        dropped = drp.groupBy(*day).agg(F.count(F.lit(1)).alias("dropped_rows"))
        daily = lots.join(dropped, day, "left").withColumn(
            "dropped_rows", F.coalesce(F.col("dropped_rows"), F.lit(0)).cast("bigint"))
        write_partitioned(daily, daily_path, "day_month")
        filled = {row[0] for row in acc.select("day_month").distinct().collect()}
        for month in months:
            if month not in filled:
                replace_partition(daily.limit(0), daily_path, str(month), "day_month")

    _run(read_arrivals(spark, inbox, LOT_SCHEMA, max_files), handle, f"{out_dir}/_checkpoint")
    columns = ["produced_on", "factory_code", "lots", "qty_kg", "dropped_rows"]
    current = read_stored(spark, daily_path)
    if current is None:
        return spark.createDataFrame([], "produced_on date, factory_code string, lots bigint, "
                                         "qty_kg decimal(18,2), dropped_rows bigint")
    newest = spark.read.parquet(progress_path).agg(F.max("seen").alias("seen"))
    closed = current.join(F.broadcast(newest), deadline <= F.col("seen")).select(*columns)
    emitted = read_stored(spark, emitted_path)
    if emitted is not None:
        closed = closed.join(emitted.select("produced_on").distinct(), "produced_on", "left_anti")
    closed.write.mode("append").parquet(emitted_path)
    return current.select(*columns)


def search_activity(spark: SparkSession, inbox: str, out_dir: str, max_files: int = 16) -> DataFrame:
    """Question-log activity per day, stage and outcome, each log_id counted once across batches."""
    log_path, result = f"{out_dir}/log", f"{out_dir}/activity"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = append_search_log(spark, batch, log_path)
        days = batch.select(F.col("ts").cast("date").alias("log_date")).distinct()
        counts = (stored.join(days, "log_date", "left_semi")
                  .groupBy("log_date", "stage", "outcome")
                  .agg(F.count_distinct("log_id").alias("rows"), F.count_distinct("user_email").alias("users")))
        write_partitioned(counts, result, "log_date")

    _run(read_arrivals(spark, inbox, LOG_SCHEMA, max_files), handle, f"{out_dir}/_checkpoint")
    return spark.read.parquet(result).select("log_date", "stage", "outcome", "rows", "users")


def late_rows(spark: SparkSession, inbox: str, out_dir: str, max_files: int = 16) -> DataFrame:
    """Rows arriving after their production month closed, per arrival day and factory.

    A streaming aggregation: Spark keeps the per-day state in the checkpoint; each batch
    replaces the stored result with the complete aggregate.
    """
    result = f"{out_dir}/late_rows"
    rows = read_arrivals(spark, inbox, LOT_SCHEMA, max_files)
    month = month_start(F.col("produced_on"))
    late = rows.filter(F.col("loaded_at") >= month_close(month)).withColumn("month", month)
    agg = (late.groupBy(F.col("loaded_at").cast("date").alias("arrival_date"), "factory_code")
               .agg(F.count(F.lit(1)).alias("late_rows"), F.size(F.collect_set("month")).cast("bigint").alias("months"),
                    F.min("month").alias("oldest_month")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(agg, handle, f"{out_dir}/_checkpoint", mode="complete")
    stored = read_stored(spark, result)
    if stored is None:
        return spark.createDataFrame([], "arrival_date date, factory_code string, late_rows bigint, months bigint, "
                                         "oldest_month date")
    return stored
