"""Yield reports and the delivered-extract manifest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import yields as ops
from lotflow.session import job_folder
from lotflow.sources.sinks import path_exists, quoted_csv_lines, write_single_text_file
from lotflow.sources.tables import load

# Run date of the default yield extract; it reports the day before.
EXTRACT_RUN_DATE = dt.date(2024, 3, 15)


def yield_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yield, scrap and rework per plant, operation and posting day."""
    return ops.yield_summary(load(spark, root, "confirmations"), ["plant", "operation_no", "posting_date"])


def build_yield_extract(confirmations: DataFrame, run_date: dt.date, outbox: str) -> DataFrame:
    """Yesterday's yield per plant and operation, delivered as one CSV file.

    The file ``yield_<run date>.csv`` in ``outbox`` quotes the header and every
    field, measures included, and ends each line with an empty quoted field.
    The summary has one row per plant and operation, so gathering it into
    one task for the single file is bounded. A file already delivered is not
    written again; the rows are returned all the same.
    """
    day = (run_date - dt.timedelta(days=1)).strftime("%Y%m%d")
    summary = ops.yield_summary(confirmations.filter(F.col("posting_date") == day), ["plant", "operation_no"]).cache()
    name = f"yield_{run_date:%Y%m%d}.csv"
    if not path_exists(confirmations.sparkSession, f"{outbox}/{name}"):
        lines = quoted_csv_lines(summary.orderBy("plant", "operation_no"), quoted=summary.columns)
        write_single_text_file(lines, outbox, name)
    return summary


def yield_extract(spark: SparkSession, root: str) -> DataFrame:
    """Builds and delivers the default run's yield extract; returns its rows."""
    return build_yield_extract(load(spark, root, "confirmations"), EXTRACT_RUN_DATE, f"{job_folder(spark, 'yield_extract', root)}/outbox")


def order_yield_progress(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed good quantity at the last operation against the plan."""
    return ops.order_yield_progress(load(spark, root, "confirmations"), load(spark, root, "work_orders"))


def file_drop_manifest(spark: SparkSession, folder: str, delivered: DataFrame | None = None) -> DataFrame:
    """Files below ``folder`` whose names contain '.csv' or '.CSV', not yet delivered.

    The listing is distributed (Spark's binary-file source, recursive); only
    path, size and modification time are read, never file contents.
    ``delivered`` holds the ``path`` of files sent before.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*{.csv,.CSV}*")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    name = F.element_at(F.split("path", "/"), -1)
    files = files.filter(name.contains(".csv") | name.contains(".CSV")).withColumn("file_name", name)
    if delivered is not None:
        files = files.join(delivered.select("path"), "path", "left_anti")
    return files


_YIELD_MEASURES = """
  CAST(o + r AS DECIMAL(23,3)) AS input_qty, CAST(o AS DECIMAL(23,3)) AS output_qty,
  CAST(r AS DECIMAL(23,3)) AS reject_qty, CAST(d AS DECIMAL(23,3)) AS defect_qty,
  CASE WHEN o + r <> 0 THEN CAST(sign(o) * sign(o + r) * ((abs(CAST(o * 1000 AS HUGEINT)) * 20000 + abs(CAST((o + r) * 1000 AS HUGEINT)))
       // (2 * abs(CAST((o + r) * 1000 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) END AS yield,
  CASE WHEN o + r <> 0 THEN CAST(sign(d) * sign(o + r) * ((abs(CAST(d * 1000 AS HUGEINT)) * 20000 + abs(CAST((o + r) * 1000 AS HUGEINT)))
       // (2 * abs(CAST((o + r) * 1000 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) END AS defect_rate
"""
_YIELD_SUMS = """sum(yield_qty) AS o, sum(coalesce(scrap_qty, 0)) AS r,
         coalesce(sum(yield_qty) FILTER (WHERE rework_flag = 'X'), 0) AS d"""

YIELD_SUMMARY_SQL = f"""
SELECT plant, operation_no, posting_date, {_YIELD_MEASURES}
FROM (SELECT plant, operation_no, posting_date, {_YIELD_SUMS} FROM confirmations GROUP BY 1, 2, 3)
"""

YIELD_EXTRACT_SQL = f"""
SELECT plant, operation_no, {_YIELD_MEASURES}
FROM (SELECT plant, operation_no, {_YIELD_SUMS} FROM confirmations WHERE posting_date = '20240314' GROUP BY 1, 2)
"""

ORDER_YIELD_PROGRESS_SQL = """
WITH last AS (SELECT order_no, max(operation_no) AS last_op FROM confirmations GROUP BY order_no),
conf AS (
  SELECT c.order_no, l.last_op, sum(c.yield_qty) AS q FROM confirmations c
  JOIN last l ON l.order_no = c.order_no AND c.operation_no = l.last_op GROUP BY 1, 2
),
plan AS (SELECT order_no, max(planned_qty) AS planned_qty FROM work_orders GROUP BY order_no)
SELECT conf.order_no, conf.last_op, CAST(conf.q AS DECIMAL(23,3)) AS confirmed_qty, plan.planned_qty,
       CASE WHEN plan.planned_qty <> 0 THEN CAST(conf.q AS DOUBLE) / plan.planned_qty END AS progress
FROM conf LEFT JOIN plan ON plan.order_no = conf.order_no
"""
