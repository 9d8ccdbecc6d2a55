"""High watermarks of the posting log and incremental reads past them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.columns import truncate_ntz, ts_literal


def high_watermarks(outcome_log: DataFrame) -> DataFrame:
    """One row: latest successful receipt and return posting times.

    Both are truncated to whole seconds. The return watermark falls back to the
    receipt watermark when no return was ever posted successfully.
    """
    successes = outcome_log.filter((F.col("status") == "SUCCESS") & F.col("direction").isin("IN", "OUT"))
    latest = successes.agg(
        F.max(F.when(F.col("direction") == "IN", F.col("event_ts"))).alias("w_in"),
        F.max(F.when(F.col("direction") == "OUT", F.col("event_ts"))).alias("w_out"),
    )
    in_wm = truncate_ntz(F.col("w_in"), "second")
    out_wm = truncate_ntz(F.col("w_out"), "second")
    return latest.select(in_wm.alias("in_watermark"), F.coalesce(out_wm, in_wm).alias("out_watermark"))


def read_watermarks(outcome_log: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """The two watermarks as Python values (a one-row read).

    They become literals in later filters, so the filters reach the Parquet
    scan and skip row groups.
    """
    row = high_watermarks(outcome_log).first()
    return row["in_watermark"], row["out_watermark"]


def incremental_scan(df: DataFrame, ts: str, watermark: dt.datetime | None) -> DataFrame:
    """Rows strictly after the watermark; nothing when there is no watermark.

    Rows stored late with a time at or before the watermark are never seen;
    ``late_arrivals`` reports them.
    """
    if watermark is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(ts) > ts_literal(watermark))


def late_arrivals(df: DataFrame, ts: str, stored_ts: str, watermark: dt.datetime | None) -> DataFrame:
    """Rows stored after the watermark whose own time is at or before it."""
    if watermark is None:
        return df.filter(F.lit(False))
    mark = ts_literal(watermark)
    return df.filter((F.col(ts) <= mark) & (F.col(stored_ts) > mark))
