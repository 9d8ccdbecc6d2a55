"""Strict parsing of timestamps and dates held as text.

Spark's casts accept more shapes than the factory systems write (a leading
space, a ``T`` separator, a date alone). The shape is therefore checked with a
regular expression first, and the cast then rejects impossible calendar
values such as February 30. Both run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of a reading time: 'yyyy-MM-dd HH:mm:ss' with an optional
# fraction of 1 to 6 digits, nothing before or after.
READING_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Exact layout of a label expiry time: 'yyyy-MM-dd HH:mm:ss'.
SECOND_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Exact layout of a posting date: 'yyyyMMdd'.
COMPACT_DATE_PATTERN = r"\A[0-9]{8}\z"


def strict_timestamp(col: Column, pattern: str = READING_TIME_PATTERN) -> Column:
    """Text to ``timestamp_ntz`` when it has exactly the given shape, else null."""
    return F.when(F.regexp_like(col, F.lit(pattern)), _try_cast(col, "timestamp_ntz"))


def strict_compact_date(col: Column) -> Column:
    """'yyyyMMdd' text to a date when it names a real calendar day, else null."""
    dashed = F.concat_ws("-", F.substring(col, 1, 4), F.substring(col, 5, 2), F.substring(col, 7, 2))
    return F.when(F.regexp_like(col, F.lit(COMPACT_DATE_PATTERN)), _try_cast(dashed, "date"))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)
