"""Streams equal their batch jobs, including across a stop and restart."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from lotflow.operators import sensors as sensor_ops
from lotflow.plans import replication, streams
from lotflow.sources.tables import load, load_folder_stream
from lotflow.streaming import changes as change_streams
from lotflow.streaming import sensors as sensor_streams
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _split(spark, root, name, parts):
    """The table as ``parts`` Parquet files in a fresh folder; returns their paths."""
    folder = tempfile.mkdtemp(prefix=f"lotflow-split-{name}-")
    load(spark, root, name).repartition(parts).write.parquet(f"{folder}/all")
    return folder, sorted(glob.glob(f"{folder}/all/part-*.parquet"))


def _feed(files, source):
    os.makedirs(source, exist_ok=True)
    for path in files:
        shutil.copy(path, source)


def test_label_stream_restart_equals_sequence_mode(spark):
    root = data_root("sf0.01")
    folder, files = _split(spark, root, "label_changes", 4)
    source, state = f"{folder}/source", f"{folder}/state"
    start = load(spark, root, "lot_labels")
    _feed(files[:2], source)
    streams.replicate_label_stream(spark, start, load_folder_stream(spark, source, "label_changes", 1), state)
    _feed(files[2:], source)
    result = streams.replicate_label_stream(spark, start, load_folder_stream(spark, source, "label_changes", 1), state)
    expected = replication.replicate_labels_sequence(spark, root)
    assert_same_rows(spark_rows(result), spark_rows(expected), "label stream")


def test_hold_stream_restart_equals_last_change_per_hold(spark):
    root = data_root("sf0.01")
    folder, files = _split(spark, root, "hold_changes", 3)
    source, state = f"{folder}/source", f"{folder}/state"
    _feed(files[:1], source)
    streams.replicate_hold_stream(spark, load_folder_stream(spark, source, "hold_changes", 1), state)
    _feed(files[1:], source)
    result = streams.replicate_hold_stream(spark, load_folder_stream(spark, source, "hold_changes", 1), state)
    whole = streams.replicate_hold_stream(spark, load_folder_stream(spark, f"{folder}/all", "hold_changes"), f"{folder}/whole")
    assert_same_rows(spark_rows(result), spark_rows(whole), "hold stream")


def test_archive_stream_restart_neither_loses_nor_repeats(spark):
    root = data_root("sf0.001")
    folder, files = _split(spark, root, "readings", 3)
    source, state = f"{folder}/source", f"{folder}/state"
    _feed(files[:1], source)
    for query in sensor_streams.start_archive(load_folder_stream(spark, source, "readings", 1), state):
        query.awaitTermination()
    _feed(files[1:], source)
    for query in sensor_streams.start_archive(load_folder_stream(spark, source, "readings", 1), state):
        query.awaitTermination()
    readings = load(spark, root, "readings")
    timed = sensor_ops.with_reading_time(readings)
    expected = sensor_ops.archive_layout(timed).groupBy("feed", "device", "month", "day").count()
    assert_same_rows(spark_rows(sensor_streams.archive_report(spark, state)), spark_rows(expected), "report")
    archived = sensor_streams.read_archive(spark, state)
    per_file = archived.groupBy("feed", "device_dir", "month", "day").count()
    assert_same_rows(spark_rows(per_file), spark_rows(expected), "files")
    assert archived.filter(F.col("device") != F.col("device_dir")).count() == 0
    rejected = sensor_streams.quarantined(spark, state)
    assert_same_rows(spark_rows(rejected), spark_rows(timed.filter(F.col("ts").isNull()).drop("ts")), "quarantine")


def test_daily_stats_stream_restart_equals_batch(spark):
    root = data_root("sf0.01")
    folder, files = _split(spark, root, "readings", 4)
    source, state = f"{folder}/source", f"{folder}/state"
    _feed(files[:2], source)
    sensor_streams.start_daily_stats(load_folder_stream(spark, source, "readings", 1), state).awaitTermination()
    _feed(files[2:], source)
    sensor_streams.start_daily_stats(load_folder_stream(spark, source, "readings", 1), state).awaitTermination()
    result = sensor_streams.daily_stats_view(spark, state)
    expected = sensor_ops.daily_stats(load(spark, root, "readings"))
    assert_same_rows(spark_rows(result), spark_rows(expected), "daily stats", rel=1e-9)


def test_replication_view_without_decisions_is_the_start(spark):
    start = load(spark, data_root("sf0.001"), "lot_labels")
    view = change_streams.replica_view(spark, start, tempfile.mkdtemp() + "/none", ["lot_no"])
    assert view.count() == start.count()


def test_submission_recorder_restart_equals_batch_recording(spark):
    from lotflow.operators import ledger as ledger_ops
    from lotflow.streaming import ledger as ledger_streams

    root = data_root("sf0.001")
    folder, files = _split(spark, root, "staging_outcomes", 3)
    source, state = f"{folder}/source", f"{folder}/state"
    for part in (files[:1], files[1:]):
        _feed(part, source)
        stream = load_folder_stream(spark, source, "staging_outcomes", 1)
        ledger_streams.start_submission_recorder(stream, f"{state}/ledger", f"{state}/c").awaitTermination()
    result = ledger_streams.recorded_rows(spark, f"{state}/ledger")
    reports = load(spark, root, "staging_outcomes")
    staged = reports.withColumn("counter", F.explode("counters")).filter("counter is not null")
    outcomes = reports.select("batch_id", (F.col("outcome") == "WRITTEN").alias("ok"))
    # Recorded at once, every submission gets a status; the stream leaves those open that lack a report.
    open_ = reports.groupBy("batch_id").agg(F.count_distinct("record_set").alias("n"), F.bool_or(F.col("outcome") != "WRITTEN").alias("failed")).filter("n < 3 and not failed")
    expected = ledger_ops.record_submission(staged, outcomes).join(open_, "batch_id", "left_anti").select(result.columns)
    assert_same_rows(spark_rows(result), spark_rows(expected), "recorded")
    assert result.filter("status = '004'").count() > 0


def test_submission_is_recorded_once_all_sets_are_in_and_fails_late(spark, tmp_path):
    from lotflow.sources.tables import SCHEMAS
    from lotflow.streaming import ledger as ledger_streams

    # Made-up reports: one file per list, each read as a micro-batch of a run of its own.
    reports = [[("HEADER", "WRITTEN", [1, 2])], [("DETAIL", "WRITTEN", []), ("HEADER", "WRITTEN", [1, 2])], [("CONTROL", "WRITTEN", [2, 3, None])], [("DETAIL", "REFUSED", None)]]
    seen = []
    for k, rows in enumerate(reports):
        full = [("b1", "800", "o1", "20240321", kind, outcome, counters, None, None) for kind, outcome, counters in rows]
        spark.createDataFrame(full, SCHEMAS["staging_outcomes"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = load_folder_stream(spark, f"{tmp_path}/in", "staging_outcomes")
        ledger_streams.start_submission_recorder(stream, f"{tmp_path}/ledger", f"{tmp_path}/c").awaitTermination()
        seen.append(sorted((r["counter"], r["status"]) for r in ledger_streams.recorded_rows(spark, f"{tmp_path}/ledger").collect()))
    assert seen == [[], [], [(1, "001"), (2, "001"), (3, "001")], [(1, "004"), (2, "004"), (3, "004")]]
