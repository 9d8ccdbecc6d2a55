"""Jobs on hand-made rows whose results are worked out by hand."""

import datetime as dt

from lotflow.operators import sensors as sensor_ops
from lotflow.operators import stock as stock_ops
from lotflow.operators import yields
from lotflow.plans import rules, sensors, stock, tracking
from lotflow.streaming.sensors import start_archive
from tests.compare import spark_rows

AT = lambda day, hour=0: dt.datetime(2024, 3, day, hour)


def test_orders_stay_in_their_last_status(spark):
    rows = [("P", "1", "10", 5, AT(1)), ("P", "1", "40", 7, AT(3, 9)), ("P", "1", "99", None, AT(3, 20)), ("P", "2", "10", None, AT(2)), ("P", "3", "10", 1, None)]
    orders = spark.createDataFrame(rows, "plant string, order_no string, status string, planned_qty bigint, status_ts timestamp_ntz")
    assert sorted(spark_rows(tracking.daily_wip(orders, dt.date(2024, 3, 2), dt.date(2024, 3, 4)))) == [
        ("2024-03-02", "P", "10", 2, 7), ("2024-03-03", "P", "10", 1, 0), ("2024-03-03", "P", "99", 1, 7),
        ("2024-03-04", "P", "10", 1, 0), ("2024-03-04", "P", "99", 1, 7),
    ]


def test_scrap_is_compared_with_rows_that_lack_the_material(spark):
    rows = [("10", 8, 2, [("M",), ("M",)]), ("10", 9, 1, [("N",)]), ("10", 10, None, None), ("20", 1, 1, [("M",), (None,)])]
    confirmations = spark.createDataFrame(
        [(o, y, s, c) for o, y, s, c in rows], "operation_no string, yield_qty int, scrap_qty int, components array<struct<material: string>>"
    ).selectExpr("operation_no", "cast(yield_qty as decimal(13,3)) yield_qty", "cast(scrap_qty as decimal(13,3)) scrap_qty", "components")
    assert sorted(spark_rows(tracking.component_scrap(confirmations))) == [
        ("10", "M", 1, 0.2, 0.05, 4.0), ("10", "N", 1, 0.1, 0.1, 1.0), ("20", "M", 1, 0.5, None, None),
    ]


def test_changed_and_new_standard_times_are_listed(spark):
    key = "product_no string, product_version string, area_no string, op_no string, equipment_no string, equipment_type string"
    rule = lambda i, product, machine: (i, product, "1", "A", "O", None, "T", machine, 1.0)
    now = spark.createDataFrame([rule(1, "same", 2.0), rule(2, "other", 3.0), rule(3, "new", 4.0), rule(4, "zero", 0.0)], f"setting_id bigint, {key}, machine_time double, labour_time double")
    old = spark.createDataFrame([rule(0, "same", 2.0 + 1e-12), rule(0, "other", 1.0), rule(0, "other", 2.0), rule(0, "zero", float("nan"))], now.schema)
    changed = rules.changed_times(now, old).select("setting_id", "previous_machine_time", "previous_labour_time")
    assert sorted(spark_rows(changed)) == [(2, 2.0, 1.0), (3, None, None)]


def test_a_recorded_run_moves_the_next_one_on(spark, tmp_path):
    receipts = spark.createDataFrame(
        [("b", "800", "P100", "1", "L", f"B{n}", None, "F", AT(n), 1) for n in (1, 2)],
        "batch_id string, tenant string, plant string, order_no string, lot_no string, box_no string, customer_lot string, scan_status string, scan_ts timestamp_ntz, qty bigint",
    )
    orders = spark.createDataFrame([("1", "P100", stock.SITE.controller, "10")], "order_no string, plant string, controller string, status string")
    returns = spark.createDataFrame([], "batch_id string, order_no string, tenant string, plant string, event_ts timestamp_ntz, qty bigint")
    log = spark.createDataFrame([("0", "B0", None, dt.datetime(2024, 2, 28), "SUCCESS", "IN", "", AT(1))], "order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, status string, direction string, message string, run_ts timestamp_ntz")
    good = "&lt;result&gt;success&lt;/result&gt;&lt;sysmsg&gt; ok &lt;/sysmsg&gt;"  # made up for the test
    replies = spark.createDataFrame([("1", "B1", "IN", 503, None), ("1", "B1", "IN", 200, good), ("1", "B2", "IN", 200, good)], "order_no string, box_no string, direction string, http_status int, body string")
    run = lambda: stock.log_posting_run(receipts, orders, returns, log, replies, str(tmp_path), AT(9)).select("box_no", "status", "message")
    assert sorted(spark_rows(run())) == [("B1", "FAIL", "XML"), ("B2", "SUCCESS", " ok ")]
    assert spark_rows(run()) == []


def test_archived_readings_come_back_once(spark, tmp_path):
    rows = [("D 1", 1.5, "2024-03-01 10:00:00", "F"), ("D 1", 1.5, "2024-03-01 10:00:00.000", "F"), ("D 1", None, "2024-03-01 11:00:00", "F"),
            ("E", float("nan"), "2024-03-02 10:00:00", "F"), ("E", float("-inf"), "2024-03-02 10:00:00", "F"), ("E", 2.0, "bad", "F")]
    spark.createDataFrame(rows, "device string, value double, time string, feed string").write.parquet(f"{tmp_path}/in")
    source = spark.readStream.schema("device string, value double, time string, feed string").parquet(f"{tmp_path}/in")
    for query in start_archive(source, f"{tmp_path}/out"):
        query.awaitTermination()
    assert sorted(map(str, spark_rows(sensors.restored_readings(spark, f"{tmp_path}/out")))) == sorted(map(str, [
        ("F", "D 1", "2024-03-01 10:00:00", 1.5), ("F", "D 1", "2024-03-01 11:00:00", None),
        ("F", "E", "2024-03-02 10:00:00", "nan"), ("F", "E", "2024-03-02 10:00:00", "-inf"),
    ]))


def test_feeds_have_a_row_for_every_day(spark):
    rows = [("D", "2024-03-01 10:00:00", "F"), ("E", "2024/03/01 x", "F"), ("E", None, "F"), ("G", "2024-03-02 10:00:00", "H")]
    readings = spark.createDataFrame(rows, "device string, time string, feed string")
    assert sorted(map(str, spark_rows(sensors.feed_coverage(readings)))) == sorted(map(str, [
        ("F", "2024-03-01", 1, 1, 2, 1, 0.5), ("F", "2024-03-02", 0, 2, 0, 0, None), ("F", None, None, None, 1, 1, 1.0),
        ("H", "2024-03-01", 0, 1, 0, 0, None), ("H", "2024-03-02", 1, 0, 1, 0, 0.0),
    ]))


def test_a_spike_among_steady_readings_is_an_anomaly(spark):
    rows = [("D", float(v), f"2024-03-01 10:00:{s:02d}") for s, v in enumerate([0] * 24 + [25])] + [("E", 9.0, "2024-03-01 10:00:00")]
    found = sensor_ops.anomalies(spark.createDataFrame(rows, "device string, value double, time string"))
    # mean 25/25 = 1, variance (24 * 1 + 24 * 24) / 25 = 24
    assert [(r.device, r.value, r.day_mean, round(r.day_std, 6)) for r in found.collect()] == [("D", 25.0, 1.0, 4.898979)]


def test_yield_progress_uses_the_last_operation(spark):
    done = spark.createDataFrame([("1", "0010", 50), ("1", "0020", 20), ("1", "0020", 10), ("2", "0010", 5)], "order_no string, operation_no string, q int")
    done = done.selectExpr("order_no", "operation_no", "cast(q as decimal(13,3)) yield_qty")
    plan = spark.createDataFrame([("1", 40), ("1", 60), ("2", 0)], "order_no string, planned_qty bigint")
    assert sorted(spark_rows(yields.order_yield_progress(done, plan))) == [("1", "0020", 30.0, 60, 0.5), ("2", "0010", 5.0, 0, None)]


def test_rework_counts_as_defects_and_scrap_as_input(spark):
    rows = spark.createDataFrame([("P", 6, 2, "X"), ("P", 2, None, None), ("Q", 0, 0, "")], "plant string, y int, s int, rework_flag string")
    rows = rows.selectExpr("plant", "cast(y as decimal(13,3)) yield_qty", "cast(s as decimal(13,3)) scrap_qty", "rework_flag")
    assert sorted(spark_rows(yields.yield_summary(rows, ["plant"]))) == [("P", 10.0, 8.0, 2.0, 6.0, 0.8, 0.6), ("Q", 0.0, 0.0, 0.0, 0.0, None, None)]


def test_net_stock_counts_a_double_scan_once(spark, tmp_path):
    scans = [("1", "B1", "F", 5), ("1", "B1", "F", 5), ("1", "B2", "F", None), ("1", "B3", "N", 9), ("2", "B4", "F", 1)]
    spark.createDataFrame(scans, "order_no string, box_no string, scan_status string, qty bigint").write.parquet(f"{tmp_path}/receipts.parquet")
    spark.createDataFrame([("1", "b", 2), ("3", "b", 4)], "order_no string, batch_id string, qty bigint").write.parquet(f"{tmp_path}/return_events.parquet")
    assert sorted(spark_rows(stock.net_stock_per_order(spark, str(tmp_path)))) == [("1", 5, 2, 3), ("2", 1, 0, 1), ("3", 0, 4, -4)]


def test_replay_leaves_out_deleted_orders_only(spark):
    scan = lambda order, box, batch: (batch, "800", "P100", order, f"{order}-lot", box, None, "F", AT(int(order)))
    scans = [scan("1", "B1", "b1"), scan("1", "B1", "b1"), scan("2", "B2", "b2"), scan("3", "B3", "b3"), scan("4", "B4", "b4"), scan("1", None, "b5")]
    receipts = spark.createDataFrame(scans, "batch_id string, tenant string, plant string, order_no string, lot_no string, box_no string, customer_lot string, scan_status string, scan_ts timestamp_ntz")
    orders = spark.createDataFrame([("1", "P100", "c", "D"), ("1", "P100", "c", None), ("2", "P100", "c", "D")], "order_no string, plant string, controller string, status string")
    returns = spark.createDataFrame([("b3", "P100")], "batch_id string, plant string")
    assert spark_rows(stock_ops.replay_orders(receipts, orders, returns, stock.SITE, ["1", "2", "3"])) == [
        ("1", "B1", None, "2024-03-01 00:00:00", "IN"), ("3", "B3", None, "2024-03-03 00:00:00", "IN_OUT"),
    ]
