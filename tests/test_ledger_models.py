"""Counter rebasing against a loop model, and a second submission admitting nothing pending."""

from pyspark.sql import functions as F

from lotflow.operators import ledger as ops
from lotflow.plans import ledger as jobs
from lotflow.sources.tables import load
from tests.conftest import data_root


def test_rebased_counters_equal_the_day_by_day_loop(spark):
    root = data_root("sf0.01")
    ledger = load(spark, root, "ledger")
    offsets = {}
    for r in ledger.filter(F.col("tenant") == "800").collect():
        if r["status"] != "004" and r["counter"] is not None:
            offsets[r["order_no"]] = max(offsets.get(r["order_no"], 0), r["counter"])
    admitted = {(r["order_no"], r["posting_date"]) for r in jobs.resend_gate(spark, root).filter("admitted").collect()}
    rows = [r for r in load(spark, root, "confirmations").collect()
            if r["plant"] == "P100" and "20240301" <= r["posting_date"] <= "20240331" and (r["order_no"], r["posting_date"]) in admitted]
    by_order = {}
    for r in rows:
        by_order.setdefault(r["order_no"], {}).setdefault(r["posting_date"], []).append(r)
    expected = []
    for order, days in by_order.items():
        shift = offsets.get(order, 0)
        for day in sorted(days):
            for r in days[day]:
                expected.append((order, day, r["operation_no"], r["counter"], None if r["counter"] is None else r["counter"] + shift))
            shift += max((r["counter"] for r in days[day] if r["counter"] is not None), default=0)
    actual = [tuple(r) for r in jobs.rebase_counters(spark, root).collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_second_submission_admits_nothing_already_pending(spark):
    root = data_root("sf0.01")
    recorded = jobs.submit_confirmations(spark, root)
    ledger = load(spark, root, "ledger").unionByName(recorded)
    submitted = recorded.filter(F.col("status") == "001").select("order_no", "posting_date").distinct()
    again = ops.resend_gate(submitted, ledger, "800")
    assert submitted.count() > 0
    assert again.filter("admitted").count() == 0
    assert {r["last_status"] for r in again.collect()} == {"001"}
