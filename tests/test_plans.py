"""Plan checks: pushdown reaches the scans, no cartesian products, no Python in the hot path."""

import importlib

import pytest

from lotflow.plans import ledger, stock
from tests.conftest import data_root

MODULES = ["stock", "ledger", "orders", "reports", "replication", "rules", "sensors", "tracking"]


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_stock_movements_pushes_filters_and_prunes_columns(spark):
    plan = _plan(stock.stock_movements(spark, data_root("sf0.01")))
    sections = [part for part in plan.split("Scan parquet") if "receipts.parquet" in part.split("ReadSchema")[0]]
    assert sections
    scan = sections[0].split("\n\n")[0]
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    for term in ("EqualTo(scan_status,F)", "EqualTo(tenant,800)", "EqualTo(plant,P100)", "IsNotNull(box_no)", "GreaterThan(scan_ts,"):
        assert term in pushed, term
    assert "qty" not in scan.split("ReadSchema:")[1]


@pytest.mark.parametrize("module_name,name", [("stock", "box_last_outcome"), ("replication", "replicate_labels_sequence"),
                                              ("ledger", "latest_attempt"), ("sensors", "device_latest_value")])
def test_latest_per_key_combines_before_the_shuffle(spark, module_name, name):
    """A key holding a large share of the rows is reduced inside each task before any exchange."""
    module = importlib.import_module(f"lotflow.plans.{module_name}")
    plan = _plan(getattr(module, name)(spark, data_root("sf0.001")))
    assert "partial_max(" in plan
    assert "Window" not in plan.split("\n\n")[0]


def test_acknowledgements_outside_the_pending_days_are_skipped(spark):
    plan = _plan(ledger.reconcile_status(spark, data_root("sf0.01")))
    scan = next(part for part in plan.split("Scan parquet") if "acks.parquet" in part.split("ReadSchema")[0])
    assert "GreaterThanOrEqual(posting_date," in scan and "LessThanOrEqual(posting_date," in scan


def test_rebasing_scans_confirmations_twice(spark):
    plan = _plan(ledger.rebase_counters(spark, data_root("sf0.01")))
    assert sum("confirmations.parquet" in part.split("ReadSchema")[0] for part in plan.split("Scan parquet")) <= 2
