"""Continuous ingestion of export files as they land in a folder.

Each landed file holds the lines of one export, and the file source takes files in
order of modification time, which is the order in which they landed. Progress is kept
in a checkpoint folder, so a query stopped at any point resumes where it left off:
files of a batch that did not commit are read again, and every sink below counts one
finished attempt per batch, so no line is lost or counted twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftwise.operators.merge import merge_exports
from liftwise.operators.prepare import derive_columns, is_valid_line, with_parsed_times
from liftwise.sources.tables import SET_LOG_SCHEMA
from liftwise.sources.versioned import VersionedTables

K = "athlete_id"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Raw export lines of the files landing in `landing_dir`, as a stream."""
    return (
        spark.readStream.schema(SET_LOG_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's output. Every attempt has a folder of its own and counts once its row
    in the commit log is written, so what an interrupted attempt left behind is never read."""
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    df.write.parquet(os.path.join(out_dir, "rows", f"batch_id={batch_id}", f"attempt={attempt}"))
    done = df.sparkSession.range(0, 1, 1, 1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
    done.write.mode("append").parquet(os.path.join(out_dir, "commits"))


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all micro-batches, each from one finished attempt, with their `batch_id`."""
    finished = spark.read.parquet(os.path.join(out_dir, "commits")).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.parquet(os.path.join(out_dir, "rows"))
    return rows.join(finished, ["batch_id", "attempt"], "left_semi").drop("attempt")


def _run(writer, checkpoint_dir: str) -> None:
    q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def run_daily_volume(spark: SparkSession, landing_dir: str, rules: list, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 8) -> None:
    """Keep each athlete's daily volume current. The running sums live in the state
    store with no watermark, so history that lands months late still updates its day;
    each batch writes the days it changed."""
    lines = landing_stream(spark, landing_dir, max_files_per_trigger)
    valid = derive_columns(with_parsed_times(lines).where(is_valid_line()), rules)
    daily = valid.groupBy(K, "date").agg(F.sum("volume").alias("volume"))

    write = lambda df, batch_id: write_batch(df, out_dir, batch_id)
    _run(daily.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)


def read_daily_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily volume: the latest written value of each (athlete, date)."""
    return read_batches(spark, out_dir).groupBy(K, "date").agg(F.max_by("volume", "batch_id").alias("volume"))


def run_load_exports(spark: SparkSession, landing_dir: str, export_files: DataFrame, rules: list, table_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int = 8) -> None:
    """Upsert all landed lines into the session-keyed table at `table_dir`; invalid
    lines go to its quarantine. Batches only keep their lines. Once no file is waiting, these are
    merged together, so that an athlete's stored sets are rewritten once and not for every batch."""
    landed = os.path.join(table_dir, "landed")
    write = lambda df, batch_id: write_batch(df, landed, batch_id)
    _run(landing_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write), checkpoint_dir)
    merge_landed(VersionedTables(spark, table_dir), landed, export_files, rules)


def _last_batch(spark: SparkSession, log_dir: str) -> int:
    """Number of the last batch in a log, -1 without one."""
    try:
        last = spark.read.parquet(log_dir).agg(F.max("batch_id")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return -1 if last is None else last


def merge_landed(table: VersionedTables, landed: str, export_files: DataFrame, rules: list) -> None:
    """Merge the lines of all finished batches that the table lacks. Merging is idempotent, so
    batches whose merge was cut short before it was noted are merged again without harm."""
    spark, merged = table.spark, os.path.join(landed, "merged")
    last, done = _last_batch(spark, os.path.join(landed, "commits")), _last_batch(spark, merged)
    if last > done:
        lines = read_batches(spark, landed).where(F.col("batch_id") > done).drop("batch_id")
        merge_exports(table, lines, export_files, rules)
        spark.range(0, 1, 1, 1).select(F.lit(last).alias("batch_id")).write.mode("append").parquet(merged)


STREAM_TABLE_COLUMNS = (
    "athlete_id", "file_id", "line_no", "row_ord", "title", "start_time", "end_time", "exercise_title", "set_index",
    "set_type", "weight_lbs", "reps", "date", "volume", "category", "estimated_1rm",
)


def read_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return VersionedTables(spark, table_dir).read("sets").select(*STREAM_TABLE_COLUMNS)


ALERT_COLUMNS = ("athlete_id", "exercise_title", "file_id", "line_no", "landed_at", "weight_lbs", "previous_best")


def new_records(lines: DataFrame, bests: DataFrame | None) -> DataFrame:
    """The lines that beat every earlier one of their athlete and exercise and the `best` weight
    before them, with the weight they beat. Lines count in order of arrival."""
    key = [K, "exercise_title"]
    before = Window.partitionBy(*key).orderBy("landed_at", "file_id", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    rising = lines.withColumn("previous_best", F.max("weight_lbs").over(before)).where("previous_best is null or weight_lbs > previous_best")
    if bests is not None:
        rising = rising.join(bests, key, "left").where("best is null or weight_lbs > best").withColumn("previous_best", F.greatest("previous_best", "best"))
    return rising.select(*ALERT_COLUMNS)


def run_record_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 8) -> None:
    """Alert whenever an arriving working set beats the heaviest weight seen so far for
    its athlete and exercise. Every new best is an alert, so the alerts of finished batches are the
    state that later batches and restarts go on from; a batch that is read again after a stop
    adds no second copy of its alerts."""
    lines = with_parsed_times(landing_stream(spark, landing_dir, max_files_per_trigger))
    working = lines.where(
        is_valid_line()
        & F.coalesce(F.col("set_type") == "normal", F.lit(False))
        & (F.col("weight_lbs") > 0)
        & ~F.isnan("weight_lbs")
    ).select(K, "exercise_title", "file_id", "line_no", "landed_at", "weight_lbs")

    def write(df: DataFrame, batch_id: int) -> None:
        bests = None
        if batch_id > 0:
            earlier = read_batches(df.sparkSession, out_dir).where(F.col("batch_id") < batch_id)
            bests = earlier.groupBy(K, "exercise_title").agg(F.max("weight_lbs").alias("best"))
        write_batch(new_records(df, bests), out_dir, batch_id)

    _run(working.writeStream.foreachBatch(write), checkpoint_dir)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir).select(*ALERT_COLUMNS)
