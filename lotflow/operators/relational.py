"""General table operations used around the jobs: parameters, upserts,
key deletes, name-driven timestamp coercion and multiset subtraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotflow.functions.timeparse import strict_timestamp


def attach_parameter(df: DataFrame, parameters: DataFrame, name: str, column: str | None = None) -> DataFrame:
    """Stamps the value of setting ``name`` from a name/value table on every row.

    The setting is a scalar subquery of the plan: it is read once, when the job
    runs, without a job of its own. Where it is missing or null the job stops
    with an error that names it, instead of producing rows without it.
    """
    found = parameters.filter(F.col("name") == name).agg(F.max("value").alias("value"))
    value = F.coalesce("value", F.raise_error(F.lit(f"setting {name} is missing")).cast("string"))
    return df.withColumn(column or name, found.select(value).scalar())


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace whole rows of ``target`` with the same keys; the rest are inserted."""
    condition = None
    for k in keys:
        term = target[k].eqNullSafe(updates[k])
        condition = term if condition is None else condition & term
    kept = target.join(updates.select(*keys), condition, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def delete_by_keys(target: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``target`` without the rows whose ``on`` values appear in ``keys`` (no list-size limit)."""
    return target.join(keys.select(*on).distinct(), on, "left_anti")


def timestamp_columns(columns: list[str]) -> list[str]:
    """Columns that hold timestamps by naming convention.

    A column counts when its upper-cased name equals 'GETDAT', contains
    'TIME', or contains 'DATE' but not 'DATECODE'.
    """
    picked = []
    for name in columns:
        upper = name.upper()
        if upper == "GETDAT" or "TIME" in upper or ("DATE" in upper and "DATECODE" not in upper):
            picked.append(name)
    return picked


def coerce_timestamps(df: DataFrame) -> DataFrame:
    """Parses text columns picked by ``timestamp_columns`` into zone-less timestamps.

    Text that is not exactly 'yyyy-MM-dd HH:mm:ss[.ffffff]' becomes null.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns({c: strict_timestamp(F.col(c)) for c in timestamp_columns(df.columns) if c in text})


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that occur exactly once in ``a`` and never in ``b``, nulls equal.

    Equal to ``EXCEPT`` when ``a`` has no repeated rows. Written as one
    grouping over the tagged union of both sides.
    """
    columns = a.columns
    tagged = a.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    counted = tagged.groupBy(*columns).agg(F.sum("_a").alias("_in_a"), F.sum("_b").alias("_in_b"))
    return counted.filter((F.col("_in_a") == 1) & (F.col("_in_b") == 0)).select(*columns)
