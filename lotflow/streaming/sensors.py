"""Draining the sensor-reading buffer into the archive, once or continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import sensors as ops
from lotflow.sources.dayfiles import FILES_SCHEMA, read_day_files, write_day_files, written_files
from lotflow.sources.sinks import path_exists
from lotflow.sources.tables import SCHEMAS
from lotflow.streaming.state import committed, read_state

def archive_parallelism(spark: SparkSession) -> int:
    """Write tasks for the archive shuffle.

    The count is fixed explicitly so adaptive execution does not merge the
    shuffle into a few tasks: the archive writes one file per feed, device
    and day, and that file count, not the data size, sets the cost.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def start_archive(readings: DataFrame, folder: str, available_now: bool = True):
    """Starts the archive stream and the quarantine stream over ``readings``.

    Valid readings go to ``archive/FEED/DEVICE/yyyyMM/yyyyMMdd.csv``. The files
    of a micro-batch become visible together when it commits, and the source
    offsets advance only after that, so readings are consumed only once their
    files are in place, and a repeated batch adds nothing twice. Later readings
    of an archived day get a file of their own beside the first.

    Readings without a valid time go to ``quarantine`` through Spark's
    exactly-once file sink. Returns the two streaming queries.
    """
    tasks = archive_parallelism(readings.sparkSession)

    def archive(batch: DataFrame, batch_id: int) -> None:
        laid_out = ops.archive_layout(ops.with_reading_time(batch))
        write_day_files(laid_out, ops.ARCHIVE_PARTITIONS, f"{folder}/archive", f"{folder}/archive_log", batch_id, tasks)

    writers = [
        readings.writeStream.foreachBatch(archive).option("checkpointLocation", f"{folder}/_checkpoints/archive"),
        ops.unparseable(readings).writeStream.format("parquet").option("path", f"{folder}/quarantine")
        .option("checkpointLocation", f"{folder}/_checkpoints/quarantine"),
    ]
    if available_now:
        writers = [w.trigger(availableNow=True) for w in writers]
    return [w.start() for w in writers]


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Readings set aside for an invalid time, as read."""
    return spark.read.schema(SCHEMAS["readings"]).parquet(f"{folder}/quarantine")


def archived_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the archive with their feed, device, month and day."""
    if not path_exists(spark, f"{folder}/archive_log/files"):
        return spark.createDataFrame([], f"{FILES_SCHEMA}, feed string, device string, month string, day string")
    keys = {name: F.col("keys")[k] for k, name in enumerate(("feed", "device", "month", "day"))}
    return written_files(spark, f"{folder}/archive_log").withColumns(keys)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings archived per feed, device and day."""
    return archived_files(spark, folder).groupBy("feed", "device", "month", "day").agg(F.sum("rows").alias("readings"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all archived files as text, with the device, month and day that they lie under.

    The archive's log names the files, so no folders are listed, and each task
    reads a share of the many small files.
    """
    rows = read_day_files(archived_files(spark, folder), f"{folder}/archive", ["device", "value", "time"], archive_parallelism(spark))
    keys = {name: F.col("keys")[k] for k, name in enumerate(ops.ARCHIVE_PARTITIONS)}
    return rows.withColumns(keys).drop("keys")


def start_daily_stats(readings: DataFrame, checkpoint: str, available_now: bool = True):
    """Starts a stream keeping daily statistics per device in Spark's state store.

    The state has one row per device and day; late readings join their day.
    """
    writer = ops.daily_partials(ops.with_reading_time(readings)).writeStream.outputMode("update").format("noop")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_stats_view(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Daily statistics of all readings seen so far."""
    key, sums = "device: string, day: date", "readings: bigint, usable: bigint, min_value: double, max_value: double, sum_value: double"
    if not committed(spark, checkpoint):
        return ops.merge_daily_partials(spark.createDataFrame([], f"{key}, {sums}"))
    named = read_state(spark, checkpoint).select(F.col("key").cast(f"struct<{key}>"), F.col("value").cast(f"struct<{sums}>"))
    return ops.merge_daily_partials(named.select("key.*", "value.*"))
