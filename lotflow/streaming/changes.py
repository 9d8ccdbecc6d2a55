"""Continuous replication of change logs in last-change-wins mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators import changes as ops
from lotflow.streaming.state import committed, read_state


def start_replication(changes: DataFrame, keys: list[str], image: list, checkpoint: str, available_now: bool = True):
    """Starts a stream that keeps the latest change per key in Spark's state store.

    The greatest ``seq`` wins, so the replica does not depend on how the log was
    cut into batches. Nothing is written but the state, which has one row per key.
    """
    latest = F.max(F.struct("seq", "op", F.struct(*image).alias("_img"))).alias("_last")
    writer = ops.applicable(changes).groupBy(*keys).agg(latest).writeStream.outputMode("update").format("noop")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def replica_view(spark: SparkSession, start: DataFrame, checkpoint: str, keys: list[str]) -> DataFrame:
    """The replica: ``start`` with the latest change of every key applied."""
    if not committed(spark, checkpoint):
        return start
    decisions = read_state(spark, checkpoint).select("key.*", "value.max.*")
    return ops.replica_from_decisions(start, decisions, keys, start.columns)
