"""Sinks: the extract file text, conditional reports, the manifest and versions."""

import datetime as dt
import os
import tempfile

from lotflow.plans import reports
from lotflow.sources.sinks import exception_report, latest_version, publish_version, read_latest
from lotflow.sources.tables import load
from tests.conftest import data_root


def test_yield_extract_file_dialect(spark):
    outbox = tempfile.mkdtemp(prefix="lotflow-extract-")
    rows = reports.build_yield_extract(load(spark, data_root("sf0.01"), "confirmations"), dt.date(2024, 3, 15), outbox)
    with open(os.path.join(outbox, "yield_20240315.csv"), encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines[0] == '"plant","operation_no","input_qty","output_qty","reject_qty","defect_qty","yield","defect_rate",""'
    assert len(lines) == rows.count() + 1
    for line in lines[1:]:
        fields = line.split(",")
        assert len(fields) == 9 and fields[-1] == '""'
        assert all(f.startswith('"') and f.endswith('"') for f in fields)
    first = sorted(rows.collect(), key=lambda r: (r["plant"], r["operation_no"]))[0]
    assert lines[1].startswith(f'"{first["plant"]}","{first["operation_no"]}","{first["input_qty"]}"')
    assert sorted(n for n in os.listdir(outbox) if not n.startswith(".")) == ["yield_20240315.csv"]


def test_exception_report_only_when_rows(spark):
    folder = tempfile.mkdtemp(prefix="lotflow-report-")
    empty = spark.createDataFrame([], "order_no string, planned_qty bigint")
    assert exception_report(empty, f"{folder}/empty") == 0
    assert not os.path.exists(f"{folder}/empty")
    rows = spark.createDataFrame([("1", 5), ("2", None)], "order_no string, planned_qty bigint")
    assert exception_report(rows, f"{folder}/some") == 2
    assert any(name.endswith(".csv") for name in os.listdir(f"{folder}/some"))


def test_manifest_lists_undelivered_csv_names_recursively(spark):
    folder = tempfile.mkdtemp(prefix="lotflow-drop-")
    os.makedirs(f"{folder}/sub")
    for name in ("a.csv", "b.CSV.gz", "c.txt", "sub/d.csv", "sub/e.Csv"):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as handle:
            handle.write("x\n")
    listed = reports.file_drop_manifest(spark, folder)
    delivered = listed.filter(listed.file_name == "a.csv").select("path")
    remaining = sorted(r["file_name"] for r in reports.file_drop_manifest(spark, folder, delivered).collect())
    assert remaining == ["b.CSV.gz", "d.csv"]


def test_versions_publish_in_order(spark):
    table = tempfile.mkdtemp(prefix="lotflow-versions-") + "/t"
    assert read_latest(spark, table) is None
    publish_version(spark.createDataFrame([(1,)], "x int"), table, position="7")
    publish_version(spark.createDataFrame([(2,)], "x int"), table)
    assert latest_version(spark, table) == 1
    assert [r["x"] for r in read_latest(spark, table).collect()] == [2]
    assert spark.read.parquet(f"{table}/v=0_position").first()["position"] == "7"


def test_extract_never_replaces_a_file(spark):
    import pytest

    from lotflow.sources.sinks import quoted_csv_lines, write_single_text_file

    folder = tempfile.mkdtemp(prefix="lotflow-once-")
    lines = quoted_csv_lines(spark.createDataFrame([("a",)], "x string"), quoted=["x"])
    write_single_text_file(lines, folder, "f.csv")
    with pytest.raises(FileExistsError):
        write_single_text_file(lines, folder, "f.csv")


def test_half_written_version_is_skipped_not_reused(spark):
    table = tempfile.mkdtemp(prefix="lotflow-crash-") + "/t"
    os.makedirs(f"{table}/v=0")  # a version folder without a commit marker, as a crash leaves it
    target = publish_version(spark.createDataFrame([(1,)], "x int"), table)
    assert target.endswith("v=1") and latest_version(spark, table) == 1


def test_retried_stream_batch_counts_once(spark):
    from lotflow.sources.partitions import merge_partitions, read_partitions

    store = tempfile.mkdtemp(prefix="lotflow-attempts-") + "/s"
    batch = spark.createDataFrame([(1, "a"), (2, "a")], "x int, part string")
    for rows in (batch, batch, spark.createDataFrame([(3, "b")], "x int, part string")):
        merge_partitions(rows, store, "x int, part string", ["x"], "part")
    assert sorted(r["x"] for r in read_partitions(spark, store, "x int, part string", "part").collect()) == [1, 2, 3]
