"""Recording submissions as the reports of their staging writes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import ledger as ops
from lotflow.sources.partitions import merge_partitions, read_partitions
from lotflow.sources.tables import SCHEMAS

SUBMISSION = ["batch_id", "order_no", "posting_date", "tenant"]


def start_submission_recorder(reports: DataFrame, ledger: str, checkpoint: str, available_now: bool = True):
    """Starts a stream turning reports of staging writes (layout of ``staging_outcomes``) into rows of ``ledger``.

    Spark's state store holds what each submission has reported so far, so open
    submissions survive a restart and the order of reports does not matter. A
    micro-batch hands on the submissions it changed; those with a status are
    merged into the posting days they belong to, one row per counter. A batch
    that is repeated merges the same rows again.
    """
    said = reports.groupBy(*SUBMISSION).agg(
        F.bool_or(F.col("outcome") != "WRITTEN").alias("failed"), F.collect_set("record_set").alias("sets"), F.collect_set("counters").alias("counters")
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(ops.submission_rows(batch), ledger, SCHEMAS["ledger"], [*SUBMISSION, "counter"], "posting_date")

    writer = said.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def recorded_rows(spark: SparkSession, ledger: str) -> DataFrame:
    """Ledger rows recorded so far by the stream."""
    return read_partitions(spark, ledger, SCHEMAS["ledger"], "posting_date")
