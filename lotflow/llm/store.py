"""Intermediate tables and binary files in the folder that the whole cluster shares."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lotflow.session import run_folder
from lotflow.sources.sinks import hadoop_path

#: Folders of the tables that this process has staged, in order.
_made: list[str] = []
#: Those of the last finished stage.
_done: list[str] = []


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new shared folder and returns it read back.

    Later steps read the written rows, so they survive the loss of executors,
    are computed once, and are planned with their real size.
    """
    spark = df.sparkSession
    folder = run_folder(spark, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(folder)
    _made.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def in_turn(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Makes ``stage(spark, ...)`` free the tables that the stage before it has staged.

    For stages whose results are written before the next one begins, so that a
    chain of them needs no more disk than its largest stage. Tables staged
    between the stages stay.
    """

    @wraps(stage)
    def run(spark: SparkSession, *rest) -> DataFrame:
        while _done:
            system, path, _ = hadoop_path(spark, _done.pop())
            system.delete(path, True)
        before = len(_made)
        result = stage(spark, *rest)
        _done.extend(_made[before:])
        return result

    return run


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """``batches`` in pieces of at most ``rows``, for steps that send whole texts back: both sides then hold few of them."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new shared folder, not yet made."""
    return run_folder(spark, f"llm/{name}")


def arrow_uri(path: str) -> str:
    """``path`` as Arrow names it: Hadoop's schemes s3a and s3n are its s3, and local files are plain paths."""
    return re.sub(r"^file:/+", "/", re.sub(r"^s3[an]://", "s3://", path))


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it, for use inside tasks."""
    return fs.FileSystem.from_uri(arrow_uri(path))
