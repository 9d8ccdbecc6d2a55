"""Delimited files at the plain paths that other systems read.

Spark's own file writer names folders ``key=value``. The ``dayfiles`` format
takes the first columns of a row as the path instead: with
``path_columns=4``, rows of (feed, device, month, day, ...) go to
``<path>/feed/device/month/day.csv``, with the remaining columns under a header.

Tasks write to ``<log>/staging``, which no reader looks at. The commit first
notes every file of the batch in ``<log>/files/<batch>.json`` and then moves the
files into place. So a failed task leaves no visible file, and a batch that is
written again after a crash finishes the moves noted before instead of adding
its rows twice. A path that already has a file gets another one beside it, named
for the batch; no file is ever replaced.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from lotflow.sources.sinks import list_names

FILES_SCHEMA = "keys array<string>, file string, rows long"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it, for use outside the JVM."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))


def path_part(value: str | None) -> str:
    """``value`` as one part of a path: separators and names with a meaning of their own are escaped."""
    text = "%00" if value is None else quote(value, safe=" ") or "%"
    return text.replace(".", "%2E") if text.strip(".") == "" else re.sub(r"^([_.])", lambda m: f"%{ord(m[1]):02X}", text)


@dataclass
class Written(WriterCommitMessage):
    """Files that a task has staged: path parts, staged name, final name and rows."""

    files: list[dict]


class DayFileWriter(DataSourceArrowWriter):
    """Writes one batch; rows with equal path columns must come one after another, in one task."""

    def __init__(self, options: dict[str, str], names: list[str]):
        self.root, self.log, self.batch = options["path"].rstrip("/"), options["log"].rstrip("/"), options["batch"]
        self.keys, self.names, self.attempt = int(options["path_columns"]), names, uuid.uuid4().hex
        self.lines = options.get("lines") == "true"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = file_system(self.root)
        _, log = file_system(self.log)
        staging = f"{log}/staging/{self.attempt}"
        system.create_dir(staging, recursive=True)
        files, now, out = [], None, None
        header = b"" if self.lines else ",".join(self.names[self.keys :]).encode() + b"\n"
        for batch in iterator:
            special = any(pc.any(pc.match_substring_regex(c, '[,"\\r\\n]|^$')).as_py() for c in batch.columns[self.keys :])
            options = csv.WriteOptions(include_header=False, quoting_style="needed" if special else "none")
            for keys, rows in self._pieces(batch):
                if keys != now:
                    if out:
                        out.close()
                    now, name = keys, f"{staging}/{uuid.uuid4().hex}.csv"
                    place = "/".join(map(path_part, keys))
                    taken = system.get_file_info(f"{root}/{place}.csv").type != fs.FileType.NotFound
                    files.append({"keys": keys, "staged": name, "file": f"{place}_{self.batch}.csv" if taken else f"{place}.csv", "rows": 0})
                    out = system.open_output_stream(name)
                    out.write(header)
                if self.lines:
                    out.write("".join(f"{line}\n" for line in rows.column(0).to_pylist()).encode())
                else:
                    csv.write_csv(rows, out, options)
                files[-1]["rows"] += len(rows)
        if out:
            out.close()
        return Written(files)

    def _pieces(self, batch: pa.RecordBatch) -> Iterator[tuple[list[str | None], pa.RecordBatch]]:
        """Runs of rows with equal path columns."""
        if not len(batch):
            return
        keys = [batch.column(k) for k in range(self.keys)]
        change = pa.array([False] * (len(batch) - 1), pa.bool_())
        for key in keys:
            a, b = key[1:], key[:-1]
            differs = pc.fill_null(pc.not_equal(a, b), pc.xor(pc.is_null(a), pc.is_null(b)))
            change = pc.or_(change, pc.fill_null(differs, False))
        edges = [0, *(i + 1 for i in pc.indices_nonzero(change).to_pylist()), len(batch)]
        rest = batch.select(batch.schema.names[self.keys :])
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield [k[a].as_py() for k in keys], rest.slice(a, b - a)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = file_system(self.root)
        _, log = file_system(self.log)
        noted = f"{log}/files/{self.batch}.json"
        if system.get_file_info(noted).type == fs.FileType.NotFound:
            system.create_dir(f"{log}/files", recursive=True)
            draft = f"{log}/staging/{self.attempt}.json"
            with system.open_output_stream(draft) as out:
                for message in messages:
                    for file in message.files if message else []:
                        out.write(json.dumps(file).encode() + b"\n")
            system.move(draft, noted)
        with system.open_input_stream(noted) as lines:
            files = [json.loads(line) for line in lines.read().splitlines()]
        for folder in {f"{root}/{f['file']}".rpartition("/")[0] for f in files}:
            system.create_dir(folder, recursive=True)

        def place(file: dict) -> None:
            if system.get_file_info(file["staged"]).type != fs.FileType.NotFound:  # else moved before a crash
                system.move(file["staged"], f"{root}/{file['file']}")

        with ThreadPoolExecutor(16) as pool:
            list(pool.map(place, files))
        if messages:
            system.delete_dir(f"{log}/staging/{self.attempt}")

    def abort(self, messages: list[Written | None]) -> None:
        """Removes what this attempt has staged, unless its files are noted already and only wait to be moved."""
        system, log = file_system(self.log)
        if system.get_file_info(f"{log}/files/{self.batch}.json").type == fs.FileType.NotFound:
            for message in messages:
                for file in message.files if message else []:
                    system.delete_file(file["staged"])


class DayFiles(DataSource):
    """The ``dayfiles`` format. Options: ``path``, ``log``, ``batch``, ``path_columns``, and ``lines`` for text that is laid out already."""

    @classmethod
    def name(cls) -> str:
        return "dayfiles"

    def writer(self, schema, overwrite: bool) -> DayFileWriter:
        if overwrite:
            raise ValueError("dayfiles only adds files; use mode 'append'")
        return DayFileWriter(dict(self.options), schema.names)


def write_day_files(
    rows: DataFrame, keys: list[str], path: str, log: str, batch: int, tasks: int, order: list[str] | None = None, lines: bool = False
) -> None:
    """Writes ``rows`` below ``path``, one new file for each value of ``keys``, as batch number ``batch`` of ``log``.

    Within a file, rows are sorted by the columns ``order``, which are not written. With ``lines`` the only
    other column is text that is written line by line as it is, without a header.
    """
    order = order or []
    rows.sparkSession.dataSource.register(DayFiles)
    columns = [*keys, *(c for c in rows.columns if c not in keys and c not in order)]
    laid_out = rows.repartition(tasks, *keys).sortWithinPartitions(*keys, *order).select(*(F.col(c).cast("string").alias(c) for c in columns))
    options = {"path": path, "log": log, "batch": batch, "path_columns": len(keys), "lines": lines}
    laid_out.write.format("dayfiles").mode("append").options(**options).save()


def next_batch(spark: SparkSession, log: str) -> int:
    """The first free batch number of ``log``, for jobs that do not number their batches."""
    return max((int(name.removesuffix(".json")) + 1 for name in list_names(spark, f"{log}/files") if name.endswith(".json")), default=0)


def written_files(spark: SparkSession, log: str) -> DataFrame:
    """All files in place: the values of their path columns, their path and their rows."""
    return spark.read.schema(FILES_SCHEMA).json(f"{log}/files")


def read_day_files(files: DataFrame, path: str, columns: list[str], tasks: int) -> DataFrame:
    """The rows of ``files`` (keys, file) below ``path``: ``keys`` and ``columns`` as text, an unquoted empty field as null."""
    kind = pa.schema([("keys", pa.list_(pa.string())), *((c, pa.string()) for c in columns)])
    options = csv.ConvertOptions(column_types={c: pa.string() for c in columns}, strings_can_be_null=True, null_values=[""], quoted_strings_can_be_null=False, include_columns=columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(path)
        for batch in batches:
            tables = []
            for keys, file in zip(batch["keys"].to_pylist(), batch["file"].to_pylist(), strict=True):
                with system.open_input_stream(f"{root}/{file}") as source:
                    table = csv.read_csv(source, csv.ReadOptions(use_threads=False), csv.ParseOptions(newlines_in_values=True), options)
                tables.append(table.add_column(0, "keys", pa.array([keys] * len(table), kind[0].type)))
                if sum(map(len, tables)) > 50_000:
                    yield from pa.concat_tables(tables).cast(kind).combine_chunks().to_batches()
                    tables = []
            if tables:
                yield from pa.concat_tables(tables).cast(kind).combine_chunks().to_batches()

    return files.select("keys", "file").repartition(tasks).mapInArrow(read, "keys array<string>, " + ", ".join(f"{c} string" for c in columns))
