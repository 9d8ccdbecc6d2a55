"""Posting: request messages round-trip, outcomes reach the right moves, the log is appended."""

import datetime as dt
import tempfile
import xml.etree.ElementTree as ET

from lotflow.operators import stock
from lotflow.plans import stock as stock_jobs
from tests.conftest import data_root

RUN = dt.datetime(2024, 3, 21, 0, 10)


def test_every_request_round_trips(spark):
    actions = stock_jobs.expand_actions(spark, data_root("sf0.01"))
    rows = stock.render_requests(actions, RUN).collect()
    assert rows and len({r["transaction_id"] for r in rows}) == len(rows)
    for r in rows:
        doc = ET.fromstring(r["request"])
        assert doc.tag == ("GoodsReceipt" if r["action"] == "RECEIPT" else "GoodsReturn")
        assert doc.findtext("OrderNo") == r["order_no"]
        assert doc.findtext("TransactionId") == r["transaction_id"]
        assert doc.findtext("SendTime") == "2024-03-21 00:10:00"
        if r["action"] == "RECEIPT":
            assert doc.findtext("BoxNo") == r["box_no"] and doc.findtext("Item") == "1"


def test_in_out_moves_get_receipt_then_return(spark):
    actions = stock_jobs.expand_actions(spark, data_root("sf0.01")).collect()
    by_move = {}
    for a in actions:
        by_move.setdefault((a["order_no"], a["box_no"], a["event_ts"], a["direction"]), []).append((a["step"], a["action"]))
    for (_, _, _, direction), calls in by_move.items():
        expected = {"IN": [(1, "RECEIPT")], "OUT": [(1, "RETURN")], "IN_OUT": [(1, "RECEIPT"), (2, "RETURN")]}[direction]
        assert sorted(calls) == expected


MOVES = "order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, direction string"
CALLS = "action string, order_no string, box_no string, event_ts timestamp_ntz, success boolean, message string"


def test_outcomes_copy_by_box_and_by_order(spark):
    t = lambda h: dt.datetime(2024, 3, 1, h)
    moves = spark.createDataFrame(
        [("1", "B1", None, t(1), "IN"), ("1", "B1", None, t(2), "IN_OUT"), ("1", None, None, t(3), "OUT"), ("2", "B2", None, t(1), "IN")], MOVES)
    calls = spark.createDataFrame(
        [("RECEIPT", "1", "B1", t(2), False, "box locked"), ("RETURN", "1", None, t(3), True, "XML"),
         ("RECEIPT", "2", "B2", t(1), True, "posted")], CALLS)
    log = sorted((r["order_no"], r["box_no"] or "", r["direction"], r["status"], r["event_ts"].hour)
                 for r in stock.attribute_outcomes(moves, calls, RUN).collect())
    assert log == [
        ("1", "", "OUT", "SUCCESS", 2), ("1", "", "OUT", "SUCCESS", 3),
        ("1", "B1", "IN", "FAIL", 1), ("1", "B1", "IN", "FAIL", 2),
        ("2", "B2", "IN", "SUCCESS", 1),
    ]


def test_posting_appends_log_rows_and_moves_watermarks(spark):
    from lotflow.operators.watermarks import read_watermarks

    def made_up_service(request):
        # Made up for the test: every call succeeds except receipts of boxes ending in 7.
        doc = ET.fromstring(request)
        if doc.tag == "GoodsReceipt" and (doc.findtext("BoxNo") or "").endswith("7"):
            return 200, "&lt;result&gt;fail&lt;/result&gt;&lt;sysmsg&gt;locked&lt;/sysmsg&gt;"
        return 200, "&lt;result&gt;success&lt;/result&gt;"

    root = data_root("sf0.001")
    moves = stock_jobs.stock_movements(spark, root)
    folder = tempfile.mkdtemp(prefix="lotflow-post-")
    log = stock_jobs.post_movements(moves, made_up_service, RUN, folder)
    rows = log.collect()
    assert rows and {r["status"] for r in rows} <= {"SUCCESS", "FAIL"}
    assert all(r["run_ts"] == RUN for r in rows)
    w_in, w_out = read_watermarks(log)
    moved = moves.collect()
    assert w_in == max(m["event_ts"] for m in moved if m["direction"] in ("IN", "IN_OUT")
                       and not (m["box_no"] or "").endswith("7")).replace(microsecond=0)
    assert w_out is not None
