"""Posting pending calls from an outbox in small committed batches.

The calls are written to the outbox once, with their transaction ids, in files
of some hundred calls. A stream reads one file at a time, sends its calls and
keeps their outcomes; its checkpoint moves on after that. So a run that breaks
off repeats at most one file, under the same transaction ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import stock as ops
from lotflow.operators.latest import dense_index
from lotflow.sources.partitions import merge_partitions, read_partitions
from lotflow.sources.sinks import latest_version, materialize, publish_version

CALL_SCHEMA = (
    "order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, direction string, action string, step int, transaction_id string"
)
OUTCOME_SCHEMA = "transaction_id string, status string, message string, batch string"
SEND_ORDER = ["order_no", "event_ts", "step", "box_no"]


def fill_outbox(calls: DataFrame, folder: str, run_ts: dt.datetime, calls_per_batch: int = 500) -> None:
    """Writes ``calls`` to the outbox in ``folder``, unless it is filled already.

    All calls of an order lie in one file, in the order in which they are sent.
    A transaction id has 17 digits: the time of the run, then a number.
    """
    spark = calls.sparkSession
    if latest_version(spark, f"{folder}/outbox") is not None:
        return
    first = F.lit(int(f"{run_ts:%y%m%d%H%M%S}") * 100_000)
    numbered = dense_index(calls, "order_no", SEND_ORDER, "_number").withColumn("transaction_id", F.lpad((first + F.col("_number")).cast("string"), 17, "0"))
    files = max(1, -(-numbered.count() // calls_per_batch))
    columns = spark.createDataFrame([], CALL_SCHEMA).columns
    publish_version(numbered.select(*columns).repartition(files, "order_no").sortWithinPartitions(*SEND_ORDER), f"{folder}/outbox")


def start_posting(spark: SparkSession, folder: str, send: Callable[[str], tuple[int, str]], run_ts: dt.datetime):
    """Starts a stream that sends the calls of the outbox with ``send``, one file per batch, and records their outcomes.

    Calls of one order go out from one task, by time and step. A call that
    raises an error is recorded as failed.
    """
    calls = spark.readStream.schema(CALL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(_outbox(spark, folder))

    def post(batch: DataFrame, batch_id: int) -> None:
        # Replies are written before they are used, so that no call is sent again when they are read twice.
        replies = materialize(ops.post_in_order(batch.repartition("order_no").sortWithinPartitions(*SEND_ORDER), send))
        status = F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAIL")).alias("status")
        name = f"{batch_id:010d}"
        outcomes = ops.parse_responses(replies.coalesce(1)).select("transaction_id", status, "message", F.lit(name).alias("batch"))
        merge_partitions(outcomes, f"{folder}/record", OUTCOME_SCHEMA, ["transaction_id"], "batch", name)

    requests = ops.render_requests(calls, run_ts)
    return requests.writeStream.foreachBatch(post).option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start()


def _outbox(spark: SparkSession, folder: str) -> str:
    return f"{folder}/outbox/v={latest_version(spark, f'{folder}/outbox')}"


def posting_record(spark: SparkSession, folder: str) -> DataFrame:
    """One row per call sent so far, with its outcome."""
    calls = spark.read.schema(CALL_SCHEMA).parquet(_outbox(spark, folder))
    return calls.join(read_partitions(spark, f"{folder}/record", OUTCOME_SCHEMA, "batch"), "transaction_id")


def post_outbox(calls: DataFrame, send: Callable[[str], tuple[int, str]], run_ts: dt.datetime, folder: str) -> DataFrame:
    """Fills the outbox in ``folder`` with ``calls`` if that is still to be done, posts what is left and returns the record."""
    fill_outbox(calls, folder, run_ts)
    start_posting(calls.sparkSession, folder, send, run_ts).awaitTermination()
    return posting_record(calls.sparkSession, folder).select(*(f.split()[0] for f in CALL_SCHEMA.split(", ")), "status")
