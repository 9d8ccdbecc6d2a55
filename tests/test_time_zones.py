"""Results do not depend on the session time zone, even inside a daylight-saving gap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotflow.operators import sensors
from lotflow.operators.watermarks import high_watermarks


@pytest.fixture
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_watermark_inside_daylight_saving_gap(pacific):
    log = pacific.createDataFrame(
        [("1", "B", dt.datetime(2024, 3, 10, 2, 30, 15, 500000), "SUCCESS", "IN")],
        "order_no string, box_no string, event_ts timestamp_ntz, status string, direction string")
    assert high_watermarks(log).first()["in_watermark"] == dt.datetime(2024, 3, 10, 2, 30, 15)


def test_reading_hours_and_archive_days_inside_gap(pacific):
    readings = pacific.createDataFrame(
        [("D", 1.0, "2024-03-10 02:30:00", "ADS"), ("D", 3.0, "2024-03-10 02:45:00", "ADS"), ("D", 5.0, "2024-03-10 04:10:00", "ADS")],
        "device string, value double, time string, feed string")
    hours = sorted(r["hour"] for r in sensors.hourly_percentiles(readings).collect())
    assert hours == [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 4)]
    layout = sensors.archive_layout(sensors.with_reading_time(readings)).select("month", "day").distinct().collect()
    assert [(r["month"], r["day"]) for r in layout] == [("202403", "20240310")]
    gaps = sensors.reading_gaps(readings).collect()
    assert [(g["gap_start"], g["gap_end"]) for g in gaps] == [(dt.datetime(2024, 3, 10, 2, 45), dt.datetime(2024, 3, 10, 4, 10))]
    assert gaps[0]["gap_seconds"] == pytest.approx(5100.0)
