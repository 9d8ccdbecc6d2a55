"""Continuous replication jobs over the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotflow.plans.replication import (
    HOLD_LOG_SQL,
    HOLD_COLUMNS,
    HOLD_SCHEMA,
    LABEL_KEYS,
    REPLICATE_LABELS_SEQUENCE_SQL,
    hold_image,
    label_image,
)
from lotflow.session import run_folder
from lotflow.sources.tables import load, load_stream
from lotflow.streaming import changes as streams
from lotflow.streaming import ledger as ledger_streams

HOLD_STREAM_KEYS = ["hold_no"]


def replicate_label_stream(spark: SparkSession, start: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Runs the label stream until drained and returns the replica it keeps."""
    query = streams.start_replication(changes, LABEL_KEYS, label_image(), f"{folder}/_checkpoint")
    query.awaitTermination()
    return streams.replica_view(spark, start, f"{folder}/_checkpoint", LABEL_KEYS)


def replicate_hold_stream(spark: SparkSession, changes: DataFrame, folder: str) -> DataFrame:
    """Runs the hold stream until drained and returns the replica it keeps."""
    query = streams.start_replication(changes, HOLD_STREAM_KEYS, hold_image(), f"{folder}/_checkpoint")
    query.awaitTermination()
    empty = spark.createDataFrame([], HOLD_SCHEMA)
    replica = streams.replica_view(spark, empty, f"{folder}/_checkpoint", HOLD_STREAM_KEYS)
    return replica.select("hold_no", *[c for c in HOLD_COLUMNS if c != "hold_no"])


def label_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Label replica kept current from the label log read as a stream."""
    folder = run_folder(spark, "label_changes_stream")
    return replicate_label_stream(spark, load(spark, root, "lot_labels"), load_stream(spark, root, "label_changes"), folder)


def hold_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hold replica, last change per hold winning, from the hold log as a stream."""
    folder = run_folder(spark, "hold_changes_stream")
    return replicate_hold_stream(spark, load_stream(spark, root, "hold_changes"), folder)


def record_submission_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of the submissions whose staging reports have arrived, from the reports read as a stream."""
    folder = run_folder(spark, "record_submission_stream")
    query = ledger_streams.start_submission_recorder(load_stream(spark, root, "staging_outcomes"), f"{folder}/ledger", f"{folder}/_checkpoint")
    query.awaitTermination()
    return ledger_streams.recorded_rows(spark, f"{folder}/ledger")


LABEL_CHANGES_STREAM_SQL = REPLICATE_LABELS_SEQUENCE_SQL

HOLD_CHANGES_STREAM_SQL = f"""
WITH {HOLD_LOG_SQL},
last AS (SELECT *, row_number() OVER (PARTITION BY hold_no ORDER BY seq DESC) AS rn FROM log)
SELECT hold_no, lot_no, hold_code, equipment, hold_reason, hold_user, hold_ts, release_ts
FROM last WHERE rn = 1 AND op IN ('INSERT', 'UPDATE-INS')
"""

RECORD_SUBMISSION_STREAM_SQL = """
WITH said AS (
  SELECT batch_id, order_no, posting_date, tenant, bool_or(outcome <> 'WRITTEN') AS failed,
         count(DISTINCT record_set) FILTER (WHERE record_set IN ('HEADER', 'DETAIL', 'CONTROL')) AS sets
  FROM staging_outcomes GROUP BY ALL
),
counters AS (SELECT DISTINCT batch_id, order_no, posting_date, tenant, unnest(counters) AS counter FROM staging_outcomes)
SELECT batch_id, order_no, counter, posting_date, tenant, 'A' AS action,
       CASE WHEN failed THEN '004' ELSE '001' END AS status, CAST(NULL AS VARCHAR) AS original_posting_date
FROM said JOIN counters USING (batch_id, order_no, posting_date, tenant) WHERE (failed OR sets = 3) AND counter IS NOT NULL
"""
