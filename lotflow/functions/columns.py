"""Small column functions used across the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text values that upstream writers use to stand for a missing value.
NULL_TOKENS = ("None", "nan", "NaT")


def normalize_nulls(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS, columns: list[str] | None = None) -> DataFrame:
    """Turns text columns holding exactly one of ``tokens`` into null."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in names})


def is_finite(col: Column) -> Column:
    """True for a number that is not null, NaN or infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def zero_non_finite(col: Column) -> Column:
    """Null, NaN and both infinities become 0.0."""
    return F.when(is_finite(col), col).otherwise(F.lit(0.0))


def lot_prefix(col: Column, length: int = 12) -> Column:
    """The MES order code at the start of a lot number."""
    return F.substring(col, 1, length)


def ts_literal(value: dt.datetime | dt.date | str | None) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


_TRUNCATION = {"second": (19, ""), "minute": (16, ":00"), "hour": (13, ":00:00"), "day": (10, " 00:00:00")}


def truncate_ntz(col: Column, unit: str) -> Column:
    """A zone-less timestamp truncated to ``unit`` ('second', 'minute', 'hour', 'day').

    Spark's ``date_trunc`` goes through the session time zone, which moves
    wall-clock times that fall in a daylight-saving gap. Truncating the text
    form keeps the wall-clock value whatever the session zone.
    """
    length, suffix = _TRUNCATION[unit]
    return F.concat(F.substring(col.cast("string"), 1, length), F.lit(suffix)).try_cast("timestamp_ntz")


def day_text(col: Column, pattern: str = "yyyyMMdd") -> Column:
    """The calendar day (or month, with 'yyyyMM') of a zone-less timestamp as text, zone-independent."""
    return F.date_format(F.to_date(col), pattern)


def wall_clock_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp's wall-clock value.

    The text form is read as a UTC time, so no session time zone (and no
    daylight-saving gap) enters the arithmetic.
    """
    return F.unix_micros(F.concat(col.cast("string"), F.lit("Z")).try_cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with fraction, for zone-less timestamps."""
    return (wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(1_000_000.0)


def reporting_window(run_date: dt.date, mode: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open time window a scheduled run covers.

    ``daily``: yesterday 00:00 to today 00:00. ``month_end``: the same, but on
    the last day of a month it ends tomorrow 00:00 so the month's last day is
    included. ``month_to_date``: the first day of yesterday's month to
    tomorrow 00:00.
    """
    today = dt.datetime.combine(run_date, dt.time())
    yesterday = today - dt.timedelta(days=1)
    tomorrow = today + dt.timedelta(days=1)
    if mode == "daily":
        return yesterday, today
    if mode == "month_end":
        return yesterday, (tomorrow if tomorrow.month != today.month else today)
    if mode == "month_to_date":
        return yesterday.replace(day=1), tomorrow
    raise ValueError(f"unknown window mode {mode!r}")


def legacy_archive_path(prefix: str, device: Column, ts: Column) -> Column:
    """Where the archive keeps a reading: ``prefix/DEVICE/yyyyMM/yyyyMMdd``, without the file's extension."""
    return F.concat_ws("/", F.lit(prefix.rstrip("/")), device, day_text(ts, "yyyyMM"), day_text(ts))
