"""Writers: versioned tables, appends, delimited exports and reports.

Parquet has no in-place update, and a path cannot be overwritten while a plan
still reads it. Tables that change are therefore kept as numbered versions
``<table>/v=<n>``; a new version is written completely before it becomes the
latest, so a failed write leaves the previous version in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path``, the path as Hadoop knows it, and the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and returns it read back.

    Used where one intermediate result feeds several branches of a plan:
    Catalyst prunes each branch differently, so without this the input would
    be scanned once per branch. The checkpoint is reliable storage, so it
    survives the loss of executors.
    """
    from lotflow.session import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly below ``path``; empty when it does not exist."""
    fs, jpath, _ = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def _version_numbers(spark: SparkSession, table: str, committed: bool) -> list[int]:
    numbers = []
    for name in list_names(spark, table):
        if name.startswith("v=") and name[2:].isdigit():
            if not committed or path_exists(spark, f"{table}/{name}/_SUCCESS"):
                numbers.append(int(name[2:]))
    return numbers


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Highest committed version number of a versioned table, if any."""
    versions = _version_numbers(spark, table, committed=True)
    return max(versions) if versions else None


def publish_version(df: DataFrame, table: str, position: str | None = None) -> str:
    """Writes ``df`` as the next version of ``table`` and returns its path.

    The number follows every version folder present, committed or not, so a
    version left half-written by a crash is skipped rather than reused, and
    nothing already written is removed. ``position`` (for example the last
    applied change-log sequence number) is stored beside the data so the
    next incremental run knows where to resume.
    """
    spark = df.sparkSession
    present = _version_numbers(spark, table, committed=False)
    target = f"{table}/v={max(present) + 1 if present else 0}"
    df.write.mode("errorifexists").parquet(target)
    if position is not None:
        spark.createDataFrame([(str(position),)], "position string").coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{target}_position")
    return target


def publish_buckets(df: DataFrame, table: str, by: str, buckets: int) -> DataFrame:
    """Writes ``df`` as the next version of ``table``, in buckets of the column ``by``, and returns it read back.

    Later joins on ``by`` take the rows as they lie, without a shuffle. The
    buckets are known to this session's catalog; the files are those of any version.
    """
    spark = df.sparkSession
    present = _version_numbers(spark, table, committed=False)
    name = f"version_{uuid.uuid4().hex}"
    target = f"{table}/v={max(present) + 1 if present else 0}"
    df.write.format("parquet").bucketBy(buckets, by).sortBy(by).mode("errorifexists").option("path", target).saveAsTable(name)
    return spark.table(name)


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The latest committed version of a versioned table, or ``None`` before the first."""
    current = latest_version(spark, table)
    if current is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{table}/v={current}")


def append_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Appends rows to a Parquet table, matching columns by name."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def quote_text(col) -> F.Column:
    """A field wrapped in double quotes, inner quotes doubled; null as ``""``."""
    return F.concat(F.lit('"'), F.regexp_replace(F.coalesce(col.cast("string"), F.lit("")), '"', '""'), F.lit('"'))


def quoted_csv_lines(df: DataFrame, quoted: list[str], bare: list[str] | None = None) -> DataFrame:
    """One text line per row, plus the header line, in the extract dialect.

    Columns in ``quoted`` are double-quoted, columns in ``bare`` are written
    as they are, and every line ends with one extra empty quoted field. The
    header line sorts first through the ``_line_order`` column.
    """
    bare = bare or []
    columns = [c for c in df.columns if c in quoted or c in bare]
    fields = [quote_text(F.col(c)) if c in quoted else F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    body = df.select(F.concat_ws(",", *fields, F.lit('""')).alias("value"), F.lit(1).alias("_line_order"))
    header_line = ",".join('"' + c.replace('"', '""') + '"' for c in columns) + ',""'
    header = df.sparkSession.createDataFrame([(header_line, 0)], "value string, _line_order int")
    return header.unionByName(body)


def write_single_text_file(lines: DataFrame, folder: str, file_name: str) -> str:
    """Writes the ``value`` column to one new text file ``folder/file_name``.

    Only for small, already aggregated results: the lines are gathered into one
    task so the file keeps the header first. The part file is renamed into
    place after Spark's commit, so a half-written file is never visible under
    the final name. An existing file of that name is never replaced:
    ``FileExistsError`` is raised instead.
    """
    spark = lines.sparkSession
    fs, target, jvm = hadoop_path(spark, f"{folder}/{file_name}")
    if fs.exists(target):
        raise FileExistsError(f"{folder}/{file_name}")
    staging = f"{folder}/_staging_{uuid.uuid4().hex}"
    lines.coalesce(1).sortWithinPartitions("_line_order").select("value").write.mode("errorifexists").text(staging)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    fs.rename(parts[0], target)
    fs.delete(staging_path, True)
    return f"{folder}/{file_name}"


def exception_report(df: DataFrame, folder: str) -> int:
    """Writes ``df`` as a headed CSV report only when it has rows.

    Returns the number of rows reported. The count is observed while the
    report is written, so the data is not scanned a second time.
    """
    if df.isEmpty():
        return 0
    observation = Observation("exception_report")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("header", True).csv(folder)
    return int(observation.get["rows"])
