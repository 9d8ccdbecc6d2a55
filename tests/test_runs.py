"""What runs leave behind for the next run, and inputs stored as several files."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lotflow.functions.timeparse import strict_compact_date, strict_timestamp
from lotflow.operators import stock as stock_ops
from lotflow.operators.watermarks import read_watermarks
from lotflow.plans import ledger, replication, reports, sensors, stock, streams
from lotflow.sources.tables import load
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

MOVES = "order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, direction string"
CALLS = "action string, order_no string, box_no string, event_ts timestamp_ntz, success boolean, message string"
AT = dt.datetime(2024, 3, 1)


def test_text_with_a_final_newline_is_no_time(spark):
    row = spark.createDataFrame([("2024-03-01 10:00:00\n", "20240301\n")], "t string, d string")
    assert row.select(strict_timestamp(F.col("t")), strict_compact_date(F.col("d"))).first() == (None, None)


def test_streams_read_tables_of_several_files(spark):
    root = data_root("sf0.001")
    split = tempfile.mkdtemp(prefix="lotflow-files-")
    for name in ("label_changes", "lot_labels", "hold_changes", "readings"):
        load(spark, root, name).repartition(3).write.parquet(f"{split}/{name}.parquet")
    for job in (streams.label_changes_stream, streams.hold_changes_stream, sensors.device_daily_stats_stream):
        whole = spark_rows(job(spark, root))
        assert whole
        assert_same_rows(spark_rows(job(spark, split)), whole, job.__name__)


def test_a_failure_and_a_later_success_are_both_logged(spark):
    moves = spark.createDataFrame([("1", "B1", None, AT, "IN_OUT"), ("1", "B2", None, AT, "IN_OUT")], MOVES)
    calls = spark.createDataFrame([
        ("RECEIPT", "1", "B1", AT, False, "locked"), ("RECEIPT", "1", "B1", AT, True, "posted"),
        ("RETURN", "1", "B2", AT, False, "refused"),
    ], CALLS)
    log = sorted((r["box_no"], r["direction"], r["status"]) for r in stock_ops.attribute_outcomes(moves, calls, AT).collect())
    assert log == [("B1", "IN", "FAIL"), ("B1", "IN", "SUCCESS"), ("B2", "OUT", "FAIL")]


def test_posting_runs_share_a_log(spark):
    folder = tempfile.mkdtemp(prefix="lotflow-log-")
    # Made up for the test: a service that accepts every call.
    accept = lambda request: (200, "&lt;result&gt;success&lt;/result&gt;")
    for day in (1, 2):
        moves = spark.createDataFrame([("1", f"B{day}", None, dt.datetime(2024, 3, day), "IN")], MOVES)
        log = stock.post_movements(moves, accept, dt.datetime(2024, 3, day, 12), folder)
        assert log.count() == day
        assert read_watermarks(log)[0] == dt.datetime(2024, 3, day)


def test_a_second_submission_sends_nothing_that_is_pending(spark):
    root = data_root("sf0.01")
    store = tempfile.mkdtemp(prefix="lotflow-submit-")
    tables = load(spark, root, "confirmations"), load(spark, root, "ledger")
    first = ledger.submit(*tables, store, first_day="20240311").collect()
    assert first and {r["status"] for r in first} == {"001"}
    assert ledger.submit(*tables, store, first_day="20240311").collect() == []


def test_holds_are_acknowledged_and_removed_by_number(spark):
    schema = "seq bigint, op string, modify_ts timestamp_ntz, " + replication.HOLD_SCHEMA
    row = lambda seq, op, day, lot: (seq, op, dt.datetime(2024, 3, day), lot, "H1", "C", None, None, None, None, None)
    log = spark.createDataFrame([row(1, "INSERT", 1, "L1"), row(2, "UPDATE-DEL", 2, "L2"), row(3, "UPDATE-INS", 2, "L2"), row(4, "OTHER", 2, "L9")], schema)
    root, store = (tempfile.mkdtemp(prefix="lotflow-holds-") for _ in range(2))
    log.write.parquet(f"{root}/hold_changes.parquet")
    assert [r["lot_no"] for r in replication.replicate_holds_daily(spark, root).collect()] == ["L2"]
    replication.replicate_and_acknowledge_holds(log, store)
    assert [r["seq"] for r in spark.read.parquet(f"{store}/hold_changes/v=0").collect()] == [4]


def test_an_extract_is_delivered_once(spark):
    outbox = tempfile.mkdtemp(prefix="lotflow-outbox-")
    confirmations = load(spark, data_root("sf0.01"), "confirmations")
    first, second = (reports.build_yield_extract(confirmations, dt.date(2024, 3, 15), outbox).collect() for _ in range(2))
    assert first == second and first
    assert spark.read.text(f"{outbox}/*.csv").count() == len(first) + 1
