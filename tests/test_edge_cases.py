"""Hand-worked cases for the semantics that are easy to get wrong."""

import datetime as dt

from pyspark.sql import functions as F

from lotflow.functions.columns import reporting_window
from lotflow.operators import changes, ledger, rules, stock
from lotflow.operators.watermarks import high_watermarks
from lotflow.plans.replication import LABEL_KEYS, label_image
from lotflow.sources.sinks import quoted_csv_lines

T = lambda h, m=0: dt.datetime(2024, 3, 1, h, m)
MOVES = "order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, direction string"
LOG = ("order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, status string, "
       "direction string, message string, run_ts timestamp_ntz")
LABELS = ("lot_no string, lot_qty bigint, product_no string, customer_pn string, label_text string, "
          "print_count int, datecode string, expire_date timestamp_ntz")
CHANGES = ("seq bigint, op string, modify_ts timestamp_ntz, lot_no string, qty bigint, ro_no string, "
           "component_no string, product_no string, customer_pn string, label_text string, print_count int, "
           "datecode string, expire_date string")


def test_one_combined_move_cancels_later_returns_only(spark):
    moves = spark.createDataFrame(
        [("1", "B1", None, T(10), "IN_OUT")] + [("1", None, None, T(h), "OUT") for h in (9, 10, 11, 12)], MOVES
    )
    kept = stock.cancel_superseded(moves).filter("direction = 'OUT'").select("event_ts").collect()
    assert sorted(r[0] for r in kept) == [T(9), T(10)]


def test_order_scope_keeps_orders_with_any_live_status(spark):
    rows = [("A", "P100", "K2A", "D"), ("B", "P100", "K2A", "D"), ("B", "P100", "K2A", "F"), ("C", "P100", "K2A", None)]
    orders = spark.createDataFrame(rows, "order_no string, plant string, controller string, status string")
    live = {r[0]: r[1] for r in stock.order_scope(orders, "P100", "K2A").select("order_no", "live").collect()}
    assert live == {"A": False, "B": True, "C": True}


def test_failed_return_does_not_move_watermark(spark):
    log = spark.createDataFrame(
        [("1", "B1", None, T(8), "SUCCESS", "IN", "", T(20)), ("1", None, None, T(9), "FAIL", "OUT", "", T(20))], LOG
    )
    row = high_watermarks(log).first()
    assert row["in_watermark"] == T(8) and row["out_watermark"] == T(8)


def test_watermark_truncates_to_seconds(spark):
    log = spark.createDataFrame([("1", "B1", None, dt.datetime(2024, 3, 1, 8, 0, 5, 900000), "SUCCESS", "IN", "", T(20))], LOG)
    assert high_watermarks(log).first()["in_watermark"] == dt.datetime(2024, 3, 1, 8, 0, 5)


def test_compact_log_keeps_ties_and_failures(spark):
    log = spark.createDataFrame(
        [("1", "B1", None, T(1), "SUCCESS", "IN", "", T(20)), ("1", "B2", None, T(3), "SUCCESS", "IN", "", T(20)),
         ("1", "B3", None, T(3), "SUCCESS", "IN", "", T(20)), ("1", "B4", None, T(2), "FAIL", "IN", "", T(20))], LOG
    )
    kept = sorted(r["box_no"] for r in stock.compact_log(log).collect())
    assert kept == ["B2", "B3", "B4"]


def _label(lot, qty):
    return (lot, qty, "P", "C", "t", 1, "2401", None)


def _change(seq, op, lot, qty):
    return (seq, op, T(1), lot, qty, None, None, "P", "C", "t", 1, "2401", None)


def _replicate(spark, replica, log):
    start = spark.createDataFrame(replica, LABELS)
    applicable = changes.applicable(spark.createDataFrame(log, CHANGES))
    phased = changes.apply_phased(start, applicable, LABEL_KEYS, LABEL_KEYS, label_image())
    sequence = changes.apply_sequence(start, applicable, LABEL_KEYS, label_image())
    return sorted(r["lot_qty"] for r in phased.collect()), sorted(r["lot_qty"] for r in sequence.collect())


def test_delete_then_insert_loses_the_row_only_in_phased_mode(spark):
    phased, sequence = _replicate(spark, [], [_change(1, "DELETE", "K", 1), _change(2, "INSERT", "K", 2)])
    assert phased == [] and sequence == [2]


def test_insert_beats_later_update_in_phased_mode(spark):
    log = [_change(1, "INSERT", "K", 1), _change(2, "UPDATE-DEL", "K", 1), _change(3, "UPDATE-INS", "K", 2)]
    phased, sequence = _replicate(spark, [], log)
    assert phased == [1] and sequence == [2]


def test_insert_for_existing_key_duplicates_in_phased_mode(spark):
    phased, sequence = _replicate(spark, [_label("K", 1)], [_change(1, "INSERT", "K", 2)])
    assert phased == [1, 2] and sequence == [2]


def test_other_op_spellings_are_not_applied(spark):
    phased, sequence = _replicate(spark, [_label("K", 1)], [_change(1, " INSERT", "K", 2), _change(2, "UPSERT", "K", 3)])
    assert phased == [1] and sequence == [1]


def test_daily_batches_replay_like_successive_runs(spark):
    start = spark.createDataFrame([_label("K", 1)], LABELS)
    day = lambda d: dt.datetime(2024, 3, d)
    log = [
        (1, "INSERT", day(1), "K", 2, None, None, "P", "C", "t", 1, "2401", None),
        (2, "UPDATE-DEL", day(2), "K", 2, None, None, "P", "C", "t", 1, "2401", None),
        (3, "UPDATE-INS", day(2), "K", 3, None, None, "P", "C", "t", 1, "2401", None),
        (4, "INSERT", day(3), "K", 4, None, None, "P", "C", "t", 1, "2401", None),
    ]
    applicable = changes.applicable(spark.createDataFrame(log, CHANGES))
    daily = changes.apply_phased(start, applicable, LABEL_KEYS, LABEL_KEYS, label_image(), F.to_date("modify_ts"))
    # Day 1 appends 2 beside 1; day 2 clears the lot and appends 3; day 3 appends 4.
    assert sorted(r["lot_qty"] for r in daily.collect()) == [3, 4]


ACKS = "batch_id string, order_no string, counter bigint, tenant string, posting_date string, action string, status string"


def test_ack_answers_and_new_statuses(spark):
    acks = spark.createDataFrame(
        [("b1", "o", 1, "800", "d", "A", "F"), ("b1", "o", 1, "800", "d", "A", "F"),
         ("b2", "o", 1, "800", "d", "A", "F"), ("b2", "o", 1, "800", "d", "A", "E"),
         ("b3", "o", 1, "800", "d", "A", "F"), ("b3", "o", 1, "800", "d", "A", None)], ACKS)
    ledger_rows = spark.createDataFrame(
        [(b, "o", 1, "d", "800", "A", "001", None) for b in ("b1", "b2", "b3", "b4")],
        "batch_id string, order_no string, counter bigint, posting_date string, tenant string, action string, "
        "status string, original_posting_date string")
    result = ledger.reconcile_status(ledger_rows, ledger.rollup_acks(acks), "800").collect()
    assert {r["batch_id"]: r["new_status"] for r in result} == {"b1": "003", "b2": "002", "b3": "002", "b4": "001"}


LEDGER = ("batch_id string, order_no string, counter bigint, posting_date string, tenant string, action string, "
          "status string, original_posting_date string")


def test_resend_gate(spark):
    pairs = [("A", "002"), ("A", "004"), ("C", "003"), ("A", "001"), ("A", "003"), ("C", "001"), ("C", "002")]
    rows = [("b1", f"o{i}", 1, "d", "800", a, s, None) for i, (a, s) in enumerate(pairs)]
    gate = ledger.resend_gate(
        spark.createDataFrame([(f"o{i}", "d") for i in range(len(pairs) + 1)], "order_no string, posting_date string"),
        spark.createDataFrame(rows, LEDGER), "800").collect()
    admitted = {r["order_no"]: r["admitted"] for r in gate}
    assert admitted == {"o0": True, "o1": True, "o2": True, "o3": False, "o4": False, "o5": False, "o6": False, "o7": True}


def test_rebased_counters_continue_after_ledger_and_earlier_days(spark):
    base = ledger.counter_offset(spark.createDataFrame(
        [("b1", "o", 5, "d0", "800", "A", "003", None), ("b2", "o", 9, "d0", "800", "A", "004", None)], LEDGER))
    assert base.first()["base_counter"] == 5
    rows = spark.createDataFrame([("o", "20240301", 1), ("o", "20240301", 2), ("o", "20240302", 1)],
                                 "order_no string, posting_date string, counter bigint")
    rebased = ledger.rebase_counters(rows, base).orderBy("posting_date", "counter").collect()
    assert [r["new_counter"] for r in rebased] == [6, 7, 8]


def test_catch_up_windows(spark):
    last = spark.createDataFrame([("20230920",)], "last_date string")
    days = [r["posting_date"] for r in ledger.catch_up_windows(last, dt.date(2023, 10, 3)).collect()]
    assert len(days) == 12 and days[0] == "20230921" and days[-1] == "20231002"
    yesterday = spark.createDataFrame([("20231002",)], "last_date string")
    assert ledger.catch_up_windows(yesterday, dt.date(2023, 10, 3)).count() == 0
    none = spark.createDataFrame([(None,)], "last_date string")
    assert ledger.catch_up_windows(none, dt.date(2023, 10, 3)).count() == 0


def test_reporting_windows():
    assert reporting_window(dt.date(2024, 2, 29), "month_end") == (dt.datetime(2024, 2, 28), dt.datetime(2024, 3, 1))
    assert reporting_window(dt.date(2024, 2, 28), "month_end") == (dt.datetime(2024, 2, 27), dt.datetime(2024, 2, 28))
    assert reporting_window(dt.date(2024, 3, 1), "month_to_date") == (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 2))


RULES = "setting_id bigint, keep string, process_no string, op_group string, attr string, value string"


def test_route_filter(spark):
    kept = spark.createDataFrame(
        [(1, "1", "P1", "X", "S105", "10"),  # requires S105, which P1 lacks: dropped
         (2, "1", "P2", "S233", "S105,S233", "1"),  # second group present and overrides: kept
         (3, "1", "P3", "X", "S105", "0"),  # forbids S105, absent: kept
         (4, "1", "P4", "X", None, None)], RULES)
    passed = sorted(r["setting_id"] for r in rules.route_filter(kept).collect())
    assert passed == [2, 3, 4]


def test_labour_time_zero_for_zero_ratio(spark):
    settings = spark.createDataFrame(
        [(1, "6", 1.0, 1.0, 1.0, 0.0), (2, "GROSSDIE/0", 1.0, 1.0, 1.0, 2.0), (3, "1/(1/0)+5", 1.0, 1.0, 1.0, 1.0)],
        "setting_id bigint, formula string, gross_die double, frame_die double, product_size double, ratio double")
    result = {r["setting_id"]: (r["machine_time"], r["labour_time"]) for r in rules.evaluate_formulas(settings).collect()}
    assert result[1] == (6.0, 0.0)
    assert result[2] == (0.0, 0.0)
    assert result[3] == (5.0, 5.0)


def test_response_without_message_is_success_with_default_message(spark):
    replies = spark.createDataFrame(
        [("t1", 200, "&lt;result&gt;success&lt;/result&gt;"), ("t2", 500, "<result>success</result>"),
         ("t3", 200, "<sysmsg>no result</sysmsg>"), ("t4", None, "ConnectionError")],
        "transaction_id string, http_status int, body string")
    parsed = {r["transaction_id"]: (r["success"], r["message"]) for r in stock.parse_responses(replies).collect()}
    assert parsed == {"t1": (True, "XML"), "t2": (False, "XML"), "t3": (False, "no result"), "t4": (False, "XML")}


def test_extract_dialect(spark):
    df = spark.createDataFrame([("a", "1", "0.5")], "name string, n string, rate string")
    lines = [r["value"] for r in quoted_csv_lines(df, quoted=["name", "rate"], bare=["n"]).orderBy("_line_order").collect()]
    assert lines == ['"name","n","rate",""', '"a",1,"0.5",""']


def test_requests_escape_values(spark):
    actions = spark.createDataFrame([("1<2", "B&1", None, T(1), "IN", "RECEIPT", 1)], MOVES + ", action string, step int")
    request = stock.render_requests(actions, T(2)).first()["request"]
    assert "<OrderNo>1&lt;2</OrderNo>" in request and "<BoxNo>B&amp;1</BoxNo>" in request


def test_yield_ratio_rounds_exactly_near_half_way(spark):
    from decimal import Decimal

    from lotflow.operators.yields import _ratio

    cases = spark.createDataFrame(
        [(Decimal("12344999999999999.000"), Decimal("100000000000000000.000")),  # exact 0.12344999999999999
         (Decimal("12345.000"), Decimal("100000.000")),  # exactly half-way: rounds up
         (Decimal("-12345.000"), Decimal("100000.000")),  # half-way, negative: away from zero
         (Decimal("1.000"), Decimal("3.000")), (Decimal("2.000"), Decimal("3.000")), (Decimal("1.000"), Decimal("0.000"))],
        "n decimal(23,3), d decimal(23,3)")
    got = [r[0] for r in cases.select(_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.1234"), Decimal("0.1235"), Decimal("-0.1235"), Decimal("0.3333"), Decimal("0.6667"), None]
