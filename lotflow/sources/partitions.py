"""Tables that are brought up to date one partition at a time.

A run writes new files only for the partitions it changes, beside the earlier
ones, and then names them in ``<table>/runs``. Readers take the latest named run
of each partition, so other partitions keep their files, nothing is removed, and
a run that breaks off changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.operators.relational import upsert
from lotflow.sources.sinks import materialize, path_exists


def _runs(spark: SparkSession, table: str, by: str) -> DataFrame:
    return spark.read.schema(f"{by} string, run string").parquet(f"{table}/runs").groupBy(by).agg(F.max("run").alias("run"))


def read_partitions(spark: SparkSession, table: str, schema: str, by: str) -> DataFrame:
    """The rows in force of ``table``, which has the text column ``by`` as its partition."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, f"{table}/runs"):
        return empty
    rows = spark.read.schema(f"{schema}, run string").parquet(f"{table}/rows")
    return rows.join(_runs(spark, table, by), [by, "run"], "left_semi").select(*empty.columns)


def merge_partitions(updates: DataFrame, table: str, schema: str, keys: list[str], by: str, only: str | None = None) -> None:
    """Puts ``updates`` into ``table``: rows with known ``keys`` are replaced, others are added.

    ``updates`` has each key once and no null in ``by``. Only the partitions it
    names are read and written. Merging the same rows again changes no result.

    ``only`` names the partition of all ``updates``, if there is just one. While
    that is new, they are written without a look at the rest of the table, so
    the cost doesn't grow with the number of partitions.
    """
    spark = updates.sparkSession
    if only and only.isalnum() and not path_exists(spark, f"{table}/rows/{by}={only}"):
        run = f"{0:010d}-{uuid.uuid4().hex}"
        columns = [c for c in spark.createDataFrame([], schema).columns if c != by]
        updates.select(*columns).write.parquet(f"{table}/rows/{by}={only}/run={run}")
        mark = spark.range(1).select(F.lit(only).alias(by), F.lit(run).alias("run"))
        mark.coalesce(1).write.mode("append").parquet(f"{table}/runs")
        return
    updates = materialize(updates.select(*spark.createDataFrame([], schema).columns))
    touched = updates.select(by).distinct()
    if touched.isEmpty():
        return
    last = _runs(spark, table, by).agg(F.max("run")).first()[0] if path_exists(spark, f"{table}/runs") else None
    run = F.lit(f"{int(last[:10]) + 1 if last else 0:010d}-{uuid.uuid4().hex}")
    known = read_partitions(spark, table, schema, by).join(touched, by, "left_semi")
    upsert(known, updates, keys).withColumn("run", run).repartition(by).write.mode("append").partitionBy(by, "run").parquet(f"{table}/rows")
    touched.withColumn("run", run).coalesce(1).write.mode("append").parquet(f"{table}/runs")
