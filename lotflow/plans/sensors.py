"""Sensor-reading jobs: archive, statistics and monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.functions.timeparse import strict_compact_date, strict_timestamp
from lotflow.operators import sensors as ops
from lotflow.session import run_folder
from lotflow.sources.sinks import materialize
from lotflow.sources.tables import load, load_stream
from lotflow.streaming import sensors as streams


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "readings")


def drain_readings(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archives everything buffered in ``readings`` under ``folder``; returns the report.

    Runs the archive stream until the buffer is drained (``availableNow``),
    so the batch and continuous jobs share one code path and one
    exactly-once commit protocol. Rerunning with the same ``folder`` only
    archives readings not archived before, appending to existing days.
    """
    source = load_stream(spark, root, "readings", max_files_per_trigger)
    for query in streams.start_archive(source, folder):
        query.awaitTermination()
    return streams.archive_report(spark, folder)


def sensor_archive(spark: SparkSession, root: str) -> DataFrame:
    """One headed CSV per feed, device and day; reports readings archived per file."""
    return drain_readings(spark, root, run_folder(spark, "sensor_archive"))


def sensor_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """The continuous archive; reports the files written so far."""
    return drain_readings(spark, root, run_folder(spark, "sensor_archive_stream"))


def device_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Readings, usable values, min, max and mean per device and day."""
    return ops.daily_stats(_readings(spark, root))


def device_daily_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics kept by a stream over the reading buffer."""
    folder = run_folder(spark, "device_daily_stats_stream")
    query = streams.start_daily_stats(load_stream(spark, root, "readings"), folder)
    query.awaitTermination()
    return streams.daily_stats_view(spark, folder)


def device_hourly_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly median and 95th percentile per device."""
    return ops.hourly_percentiles(_readings(spark, root))


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences of more than an hour per device."""
    return ops.reading_gaps(_readings(spark, root))


def sensor_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than four standard deviations from their device-day mean."""
    return ops.anomalies(_readings(spark, root))


def unparseable_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose time cannot be read."""
    return ops.unparseable(_readings(spark, root))


def device_latest_value(spark: SparkSession, root: str) -> DataFrame:
    """Most recent reading of every device."""
    return ops.latest_value(_readings(spark, root))


_VALID = """
timed AS (
  SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                 THEN try_cast(time AS TIMESTAMP) END AS ts
  FROM readings
)"""
_FINITE = "value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)"

SENSOR_ARCHIVE_SQL = f"""
WITH {_VALID}
SELECT feed, device, strftime(ts, '%Y%m') AS month, strftime(ts, '%Y%m%d') AS day, count(*) AS readings
FROM timed WHERE ts IS NOT NULL GROUP BY ALL
"""
SENSOR_ARCHIVE_STREAM_SQL = SENSOR_ARCHIVE_SQL

DEVICE_DAILY_STATS_SQL = f"""
WITH {_VALID}
SELECT device, CAST(ts AS DATE) AS day, count(*) AS readings, count(*) FILTER (WHERE {_FINITE}) AS usable,
       min(value) FILTER (WHERE {_FINITE}) AS min_value, max(value) FILTER (WHERE {_FINITE}) AS max_value,
       avg(value) FILTER (WHERE {_FINITE}) AS avg_value
FROM timed WHERE ts IS NOT NULL GROUP BY ALL
"""
DEVICE_DAILY_STATS_STREAM_SQL = DEVICE_DAILY_STATS_SQL

DEVICE_HOURLY_PERCENTILES_SQL = f"""
WITH {_VALID}
SELECT device, date_trunc('hour', ts) AS hour, quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.95) AS p95
FROM timed WHERE ts IS NOT NULL AND {_FINITE} GROUP BY ALL
"""

READING_GAPS_SQL = f"""
WITH {_VALID},
times AS (SELECT DISTINCT device, ts FROM timed WHERE ts IS NOT NULL),
pairs AS (SELECT device, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS gap_start, ts AS gap_end FROM times)
SELECT device, gap_start, gap_end, epoch_us(gap_end - gap_start) / 1000000.0 AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) > 3600000000
"""

SENSOR_ANOMALIES_SQL = f"""
WITH {_VALID},
usable AS (SELECT device, time, value, CAST(ts AS DATE) AS day FROM timed WHERE ts IS NOT NULL AND {_FINITE}),
stats AS (
  SELECT device, day, avg(value) AS day_mean, stddev_pop(value) AS day_std FROM usable
  GROUP BY ALL HAVING count(*) >= 20 AND stddev_pop(value) > 0
)
SELECT u.device, u.time, u.value, s.day_mean, s.day_std
FROM usable u JOIN stats s ON s.device = u.device AND s.day = u.day
WHERE abs(u.value - s.day_mean) > 4 * s.day_std
"""

UNPARSEABLE_READINGS_SQL = f"WITH {_VALID} SELECT device, value, time, feed FROM timed WHERE ts IS NULL"

DEVICE_LATEST_VALUE_SQL = f"""
WITH {_VALID},
latest AS (SELECT device, max(ts) AS latest_time FROM timed WHERE ts IS NOT NULL GROUP BY device)
SELECT l.device, l.latest_time,
       (SELECT t.value FROM timed t WHERE t.device = l.device AND t.ts = l.latest_time
        ORDER BY isnan(t.value) DESC NULLS LAST, t.value DESC NULLS LAST LIMIT 1) AS value
FROM latest l
"""


def restored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings of the archive below ``folder``, typed again."""
    rows = streams.read_archive(spark, folder)
    return rows.select(
        "feed", F.col("device_dir").alias("device"), strict_timestamp(F.col("time")).alias("reading_ts"), F.col("value").cast("double").alias("value")
    ).distinct()


def restore_sensor_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archives the reading buffer, then reads the files back as one time series."""
    folder = run_folder(spark, "restore_sensor_archive")
    drain_readings(spark, root, folder)
    return restored_readings(spark, folder)


def feed_coverage(readings: DataFrame) -> DataFrame:
    """Devices that reported or stayed silent, and readings quarantined, per feed and day.

    A quarantined reading counts on the day that the first eight digits of its
    time text name, if they name one. Every feed has a row for every day that
    any feed has readings of. The list of those days, which the calendar
    bounds, is a scalar subquery of the plan.
    """
    digits = F.substring(F.regexp_replace("time", "[^0-9]", ""), 1, 8)
    timed = ops.with_reading_time(readings).withColumn("day", F.coalesce(F.to_date("ts"), strict_compact_date(digits)))
    per_device = materialize(timed.groupBy("feed", "day", "device").agg(F.count("*").alias("n"), F.count("ts").alias("valid")))
    counted = per_device.groupBy(F.col("feed").alias("_feed"), F.col("day").alias("_day")).agg(
        F.sum("n").alias("readings"), F.sum(F.col("n") - F.col("valid")).alias("quarantined"),
        F.count(F.when(F.col("valid") > 0, F.col("device"))).alias("reported"),
    )
    feeds = per_device.groupBy("feed").agg(F.count_distinct("device").alias("devices"), F.bool_or(F.col("day").isNull()).alias("_undated"))
    dated = per_device.agg(F.collect_set("day").alias("days")).scalar()
    spine = feeds.select("feed", "devices", F.explode(F.when(F.col("_undated"), F.array_append(dated, F.lit(None).cast("date"))).otherwise(dated)).alias("day"))
    joined = spine.join(counted, F.col("feed").eqNullSafe(F.col("_feed")) & F.col("day").eqNullSafe(F.col("_day")), "left")
    reported = F.when(F.col("day").isNotNull(), F.coalesce("reported", F.lit(0)))
    total, bad = F.coalesce("readings", F.lit(0)), F.coalesce("quarantined", F.lit(0))
    return joined.select(
        "feed", "day", reported.alias("devices_reported"), (F.col("devices") - reported).alias("devices_silent"),
        total.alias("readings"), bad.alias("quarantined"), F.when(total > 0, bad / total).alias("quarantined_share"),
    )


def reading_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every feed and day of the reading buffer."""
    return feed_coverage(_readings(spark, root))


RESTORE_SENSOR_ARCHIVE_SQL = f"""
WITH {_VALID}
SELECT DISTINCT feed, device, ts AS reading_ts, value FROM timed WHERE ts IS NOT NULL
"""

READING_FEED_COVERAGE_SQL = f"""
WITH {_VALID},
dated AS (
  SELECT feed, device, ts, CASE WHEN ts IS NOT NULL THEN CAST(ts AS DATE)
    WHEN length(d) = 8 THEN try_cast(d[1:4] || '-' || d[5:6] || '-' || d[7:8] AS DATE) END AS day
  FROM (SELECT *, substr(regexp_replace(time, '[^0-9]', '', 'g'), 1, 8) AS d FROM timed)
),
feeds AS (SELECT feed, count(DISTINCT device) AS devices FROM dated GROUP BY feed),
spine AS (
  SELECT feed, devices, day FROM feeds, (SELECT DISTINCT day FROM dated WHERE day IS NOT NULL)
  UNION ALL SELECT feed, devices, NULL FROM feeds WHERE feed IN (SELECT feed FROM dated WHERE day IS NULL)
),
counted AS (
  SELECT feed, day, count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS q, count(DISTINCT device) FILTER (WHERE ts IS NOT NULL) AS r
  FROM dated GROUP BY ALL
)
SELECT s.feed, s.day, CASE WHEN s.day IS NOT NULL THEN coalesce(r, 0) END, CASE WHEN s.day IS NOT NULL THEN devices - coalesce(r, 0) END,
       coalesce(n, 0), coalesce(q, 0), q / n
FROM spine s LEFT JOIN counted c ON c.feed = s.feed AND c.day IS NOT DISTINCT FROM s.day
"""
