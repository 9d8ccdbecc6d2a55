"""Posting from an outbox: order, failures, and what is sent again after a stop."""

import datetime as dt
import os
import re

import pytest

from lotflow.streaming import outbox

RUN = dt.datetime(2024, 4, 1)


def _calls(spark):
    """Made-up calls: eight orders with up to three moves, some with a receipt and a return."""
    rows = [(f"o{k % 8}", f"b{k}", None, dt.datetime(2024, 3, 30, 23 - k // 8), "IN_OUT", action, step) for k in range(20) for action, step in (("RECEIPT", 1), ("RETURN", 2))]
    return spark.createDataFrame(rows, "order_no string, box_no string, customer_lot string, event_ts timestamp_ntz, direction string, action string, step int")


def _service(folder):
    """Made up for the test: notes each call in a file; returns fail, and a file named 'down' makes it raise."""

    def send(request):
        tid, order = re.search("<TransactionId>(.*?)<", request)[1], re.search("<OrderNo>(.*?)<", request)[1]
        with open(f"{folder}/{order}.calls", "a") as log:
            log.write(f"{tid}\n")
        if os.path.exists(f"{folder}/down") and order == "o3":
            raise ConnectionError("made up for the test")
        return 200, "<result>fail</result>" if "GoodsReturn" in request else "<result>success</result>"

    return send


def test_every_call_is_sent_in_order_and_recorded_once(spark, tmp_path):
    (tmp_path / "down").touch()
    outbox.fill_outbox(_calls(spark), f"{tmp_path}/box", RUN, calls_per_batch=10)
    rows = outbox.post_outbox(_calls(spark), _service(str(tmp_path)), RUN, f"{tmp_path}/box").collect()
    assert len(rows) == len({r.transaction_id for r in rows}) == 40 and all(re.fullmatch("[0-9]{17}", r.transaction_id) for r in rows)
    assert all(r.status == ("SUCCESS" if r.action == "RECEIPT" and r.order_no != "o3" else "FAIL") for r in rows)
    for order in {r.order_no for r in rows}:
        expected = [r.transaction_id for r in sorted((r for r in rows if r.order_no == order), key=lambda r: (r.event_ts, r.step))]
        assert (tmp_path / f"{order}.calls").read_text().split() == expected


def test_only_the_unfinished_batch_is_sent_again(spark, tmp_path, monkeypatch):
    send, merge, done = _service(str(tmp_path)), outbox.merge_partitions, []

    def stops(record, *rest):
        if len(done) == 1:  # a crash after the second batch was sent and before it was recorded
            raise RuntimeError("made-up crash")
        merge(record, *rest)
        done.append(1)

    outbox.fill_outbox(_calls(spark), f"{tmp_path}/box", RUN, calls_per_batch=10)
    monkeypatch.setattr(outbox, "merge_partitions", stops)
    with pytest.raises(Exception, match="made-up crash"):
        outbox.post_outbox(_calls(spark), send, RUN, f"{tmp_path}/box")
    first = {r.transaction_id for r in outbox.posting_record(spark, f"{tmp_path}/box").collect()}
    sent = [t for f in tmp_path.glob("*.calls") for t in f.read_text().split()]
    monkeypatch.setattr(outbox, "merge_partitions", merge)
    rows = outbox.post_outbox(_calls(spark), send, RUN, f"{tmp_path}/box").collect()
    again = [t for f in tmp_path.glob("*.calls") for t in f.read_text().split()]
    repeated = {t for t in again if again.count(t) > 1}
    assert len(rows) == 40 and set(again) == {r.transaction_id for r in rows}
    assert first and repeated == set(sent) - first and max(again.count(t) for t in again) == 2


def test_a_batch_costs_a_few_jobs_however_many_came_before(spark, tmp_path):
    box = f"{tmp_path}/box"
    outbox.fill_outbox(_calls(spark), box, RUN, calls_per_batch=5)
    query = outbox.start_posting(spark, box, _service(str(tmp_path)), RUN)
    query.awaitTermination()
    batches = query.lastProgress["batchId"] + 1
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))
    assert batches >= 3 and outbox.posting_record(spark, box).count() == 40
    assert 0 < jobs <= 5 * batches


def test_an_outbox_without_calls(spark, tmp_path):
    assert outbox.post_outbox(_calls(spark).limit(0), _service(str(tmp_path)), RUN, f"{tmp_path}/box").collect() == []
