"""Sensor readings: validation, statistics, gaps, anomalies and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.columns import day_text, is_finite, seconds_between, truncate_ntz
from lotflow.functions.timeparse import strict_timestamp

ARCHIVE_PARTITIONS = ["feed", "device_dir", "month", "day"]


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Adds ``ts``: the reading time when its text is valid, else null."""
    return readings.withColumn("ts", strict_timestamp(F.col("time")))


def unparseable(readings: DataFrame) -> DataFrame:
    """Readings whose time text is null or invalid, as read."""
    return with_reading_time(readings).filter(F.col("ts").isNull()).drop("ts")


def daily_partials(timed: DataFrame) -> DataFrame:
    """Mergeable per-device, per-day summaries of valid readings.

    Counts, finite-value count, min, max and sum combine across slices of the
    data (micro-batches) by adding, taking min and max, so a stream can keep
    them without holding the readings.
    """
    finite = is_finite(F.col("value"))
    usable = F.when(finite, F.col("value"))
    return timed.filter(F.col("ts").isNotNull()).groupBy("device", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(finite).alias("usable"),
        F.min(usable).alias("min_value"),
        F.max(usable).alias("max_value"),
        F.sum(usable).alias("sum_value"),
    )


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Combines partial summaries into the final daily statistics."""
    merged = partials.groupBy("device", "day").agg(
        F.sum("readings").alias("readings"),
        F.sum("usable").alias("usable"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
    )
    avg = F.when(F.col("usable") > 0, F.col("sum_value") / F.col("usable"))
    return merged.select(
        "device", "day", F.col("readings").cast("bigint"), F.col("usable").cast("bigint"), "min_value", "max_value", avg.alias("avg_value")
    )


def daily_stats(readings: DataFrame) -> DataFrame:
    """Per device and day: readings, usable values, min, max and mean."""
    finite = is_finite(F.col("value"))
    usable = F.when(finite, F.col("value"))
    timed = with_reading_time(readings).filter(F.col("ts").isNotNull())
    return timed.groupBy("device", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(finite).alias("usable"),
        F.min(usable).alias("min_value"),
        F.max(usable).alias("max_value"),
        F.avg(usable).alias("avg_value"),
    )


def hourly_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per device and hour.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a device with a third of all readings does not gather
    its values in one place. Rank error is at most 1/accuracy of the group.
    """
    timed = with_reading_time(readings).filter(F.col("ts").isNotNull() & is_finite(F.col("value")))
    hour = truncate_ntz(F.col("ts"), "hour")
    grouped = timed.groupBy("device", hour.alias("hour")).agg(F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"))
    return grouped.select("device", "hour", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Silences longer than an hour between consecutive readings of a device.

    Readings are first reduced to the first and last time of each device-hour;
    two times of one hour are less than an hour apart, so every longer gap
    runs from one hour's last reading to the next active hour's first. The
    window then runs over one row per active hour instead of one per reading.
    """
    timed = with_reading_time(readings).filter(F.col("ts").isNotNull())
    hours = timed.groupBy("device", truncate_ntz(F.col("ts"), "hour").alias("_hour")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    ordered = Window.partitionBy("device").orderBy("_hour")
    spans = hours.withColumn("gap_start", F.lag("_last").over(ordered)).filter(F.col("gap_start").isNotNull())
    spans = spans.select("device", "gap_start", F.col("_first").alias("gap_end"))
    spans = spans.withColumn("gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end")))
    return spans.filter(F.col("gap_seconds") > 3600.0)


def anomalies(readings: DataFrame, sigmas: float = 4.0, min_readings: int = 20) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from the day mean."""
    timed = with_reading_time(readings).filter(F.col("ts").isNotNull() & is_finite(F.col("value")))
    timed = timed.withColumn("_day", F.to_date("ts"))
    stats = timed.groupBy("device", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("day_mean"), F.stddev_pop("value").alias("day_std")
    ).filter((F.col("_n") >= min_readings) & (F.col("day_std") > 0))
    joined = timed.join(stats, ["device", "_day"], "inner")
    outliers = joined.filter(F.abs(F.col("value") - F.col("day_mean")) > F.lit(sigmas) * F.col("day_std"))
    return outliers.select("device", "time", "value", "day_mean", "day_std")


def latest_value(readings: DataFrame) -> DataFrame:
    """Each device's latest valid reading; among equal times the greatest value."""
    timed = with_reading_time(readings).filter(F.col("ts").isNotNull())
    latest = timed.groupBy("device").agg(F.max(F.struct("ts", "value")).alias("_top"))
    return latest.select("device", F.col("_top.ts").alias("latest_time"), F.col("_top.value").alias("value"))


def archive_layout(timed: DataFrame) -> DataFrame:
    """Valid readings with their archive partition columns.

    Files lie at ``FEED/DEVICE/yyyyMM/yyyyMMdd.csv``; each holds the columns
    device, value and time exactly as read.
    """
    valid = timed.filter(F.col("ts").isNotNull())
    return valid.select(
        "device", "value", "time", "feed", F.col("device").alias("device_dir"),
        day_text(F.col("ts"), "yyyyMM").alias("month"), day_text(F.col("ts")).alias("day"),
    )
