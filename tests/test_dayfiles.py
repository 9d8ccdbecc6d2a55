"""Files at plain paths: layout, failed tasks, repeated batches and crashes."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from lotflow.sources import dayfiles

KEYS = ["feed", "device", "day"]


def _write(spark, rows, folder, batch):
    df = spark.createDataFrame(rows, "value string, feed string, device string, day string, note string")
    dayfiles.write_day_files(df, KEYS, f"{folder}/out", f"{folder}/log", batch, 3)


def _visible(folder):
    return sorted(os.path.relpath(p, f"{folder}/out") for p in glob.glob(f"{folder}/out/**/*.csv", recursive=True))


def test_layout_and_round_trip(spark, tmp_path):
    rows = [("1.5", "A", "d 1", "20240101", "x"), (None, "A", "d 1", "20240101", 'say "a,b"\nc'), ("", "A", "d 1", "20240102", None), ("NaN", "B/../C", "..", "_x", "é"), ("2", "B", None, "20240101", " ")]
    _write(spark, rows, tmp_path, 0)
    assert _visible(tmp_path) == ["A/d 1/20240101.csv", "A/d 1/20240102.csv", "B%2F..%2FC/%2E%2E/%5Fx.csv", "B/%00/20240101.csv"]
    files = dayfiles.written_files(spark, f"{tmp_path}/log")
    assert files.agg(F.sum("rows")).first()[0] == 5
    back = dayfiles.read_day_files(files, f"{tmp_path}/out", ["value", "note"], 2)
    key = repr
    assert sorted(((r["value"], *r["keys"], r["note"]) for r in back.collect()), key=key) == sorted(rows, key=key)
    with open(tmp_path / "out/A/d 1/20240102.csv") as file:
        assert file.readline() == "value,note\n"


def test_plain_values_are_not_quoted(spark, tmp_path):
    _write(spark, [("1.5", "A", "d", "1", "x")], tmp_path, 0)
    assert (tmp_path / "out/A/d/1.csv").read_text() == "value,note\n1.5,x\n"


def test_later_batches_add_files_and_a_repeated_batch_adds_none(spark, tmp_path):
    _write(spark, [("1", "A", "d", "1", "x")], tmp_path, 0)
    for _ in range(2):
        _write(spark, [("2", "A", "d", "1", "y"), ("3", "A", "d", "2", "z")], tmp_path, 1)
    assert _visible(tmp_path) == ["A/d/1.csv", "A/d/1_1.csv", "A/d/2.csv"]
    assert (tmp_path / "out/A/d/1.csv").read_text() == "value,note\n1,x\n"
    assert dayfiles.written_files(spark, f"{tmp_path}/log").agg(F.sum("rows")).first()[0] == 3


def test_failed_task_leaves_no_visible_file(spark, tmp_path):
    rows = spark.createDataFrame([(str(i), "A", f"d{i}", "1", "x") for i in range(20)], "value string, feed string, device string, day string, note string")
    broken = rows.withColumn("value", F.when(F.col("device") == "d7", F.raise_error(F.lit("made up for the test"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="made up for the test"):
        dayfiles.write_day_files(broken, KEYS, f"{tmp_path}/out", f"{tmp_path}/log", 0, 3)
    assert _visible(tmp_path) == []
    dayfiles.write_day_files(rows, KEYS, f"{tmp_path}/out", f"{tmp_path}/log", 0, 3)
    assert len(_visible(tmp_path)) == 20


def test_crash_between_noting_and_moving_is_finished_by_the_next_try(spark, tmp_path):
    options = {"path": f"{tmp_path}/out", "log": f"{tmp_path}/log", "batch": "4", "path_columns": "3"}
    staged = f"{tmp_path}/log/staging/earlier"
    os.makedirs(staged)
    os.makedirs(f"{tmp_path}/log/files")
    with open(f"{staged}/a.csv", "w") as file:
        file.write("value,note\n1,x\n")
    noted = [{"keys": ["A", "d", "1"], "staged": f"{staged}/a.csv", "file": "A/d/1.csv", "rows": 1}, {"keys": ["A", "d", "2"], "staged": f"{staged}/moved.csv", "file": "A/d/2.csv", "rows": 1}]
    with open(f"{tmp_path}/log/files/4.json", "w") as file:
        file.write("\n".join(map(json.dumps, noted)))
    dayfiles.DayFileWriter(options, ["feed", "device", "day", "value", "note"]).abort([dayfiles.Written(noted)])
    _write(spark, [("1", "A", "d", "1", "x"), ("2", "A", "d", "2", "x")], tmp_path, 4)
    assert _visible(tmp_path) == ["A/d/1.csv"]
    assert dayfiles.written_files(spark, f"{tmp_path}/log").count() == 2
