"""Reading what a stream's aggregation holds.

Spark keeps a streaming aggregation as snapshots and a few later changes below
the checkpoint. Reading that state costs as much after a year of micro-batches
as after the first, and needs no output of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotflow.sources.sinks import list_names


def committed(spark: SparkSession, checkpoint: str) -> bool:
    """Whether the stream has finished a micro-batch; Spark keeps the marks of the last ones only."""
    return any(name.isdigit() for name in list_names(spark, f"{checkpoint}/commits"))


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The groups of a stream's only aggregation after its last finished micro-batch.

    ``key`` holds the grouping columns, ``value`` the running aggregates in order.
    """
    return spark.read.format("statestore").load(checkpoint).select("key", "value")
