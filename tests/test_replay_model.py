"""Daily three-phase replay equals a day-by-day loop over the log."""

import datetime as dt
import re

import pytest

from lotflow.plans import replication
from lotflow.sources.tables import load
from tests.compare import _canon, assert_same_rows, spark_rows
from tests.conftest import data_root

TOKENS = {"None", "nan", "NaT"}
OPS = {"INSERT", "UPDATE-INS", "UPDATE-DEL", "DELETE"}
EXPIRE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _clean(value):
    return None if isinstance(value, str) and value in TOKENS else value


def _expire(text):
    if text is None or not EXPIRE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _image(row):
    return (row["lot_no"], row["qty"], row["product_no"], row["customer_pn"], row["label_text"],
            row["print_count"], row["datecode"], _expire(row["expire_date"]))


def _loop_model(replica, log):
    """Applies each calendar day's rows as one batch: remove UPDATE-DEL lots, append images, remove DELETE lots."""
    days = {}
    for row in log:
        if row["op"] in OPS:
            clean = {k: _clean(v) if k != "op" else v for k, v in row.asDict().items()}
            days.setdefault(row["modify_ts"].date(), []).append(clean)
    rows = [tuple(r) for r in replica]
    for day in sorted(days):
        batch = days[day]
        updel = {r["lot_no"] for r in batch if r["op"] == "UPDATE-DEL"}
        rows = [r for r in rows if r[0] not in updel]
        chosen = {}
        for r in batch:
            if r["op"] in ("INSERT", "UPDATE-INS"):
                rank = (r["op"] == "INSERT", r["seq"])
                if r["lot_no"] not in chosen or rank > chosen[r["lot_no"]][0]:
                    chosen[r["lot_no"]] = (rank, r)
        rows += [_image(r) for _, r in chosen.values()]
        deleted = {r["lot_no"] for r in batch if r["op"] == "DELETE"}
        rows = [r for r in rows if r[0] not in deleted]
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_replay_equals_loop(spark, scale):
    root = data_root(scale)
    expected = _loop_model(load(spark, root, "lot_labels").collect(), load(spark, root, "label_changes").collect())
    actual = replication.replicate_labels_daily(spark, root)
    assert_same_rows(spark_rows(actual), [tuple(_canon(v) for v in r) for r in expected], f"daily@{scale}")



@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_diff_equals_per_lot_set_comparison(spark, scale):
    root = data_root(scale)
    old_rows = [tuple(r) for r in load(spark, root, "lot_labels").collect()]
    new_rows = [tuple(r) for r in replication.replicate_labels_sequence(spark, root).collect()]
    old, new = {}, {}
    for r in old_rows:
        old.setdefault(r[0], set()).add(r)
    for r in new_rows:
        new.setdefault(r[0], set()).add(r)
    expected = {}
    for lot in set(old) | set(new):
        if old.get(lot, set()) != new.get(lot, set()):
            expected[lot] = "INSERT" if lot not in old else "DELETE" if lot not in new else "UPDATE"
    actual = {r["lot_no"]: r["change"] for r in replication.snapshot_diff(spark, root).collect()}
    assert actual == expected


def _hold_loop_model(log):
    keys = ("lot_no", "hold_no", "hold_code", "equipment")
    columns = keys + ("hold_reason", "hold_user", "hold_ts", "release_ts")
    days = {}
    for row in log:
        if row["op"] in OPS:
            clean = {k: _clean(v) if k != "op" else v for k, v in row.asDict().items()}
            days.setdefault(row["modify_ts"].date(), []).append(clean)
    rows = []
    for day in sorted(days):
        batch = days[day]
        updel = {r["hold_no"] for r in batch if r["op"] == "UPDATE-DEL"}
        rows = [r for r in rows if r[1] not in updel]
        chosen = {}
        for r in batch:
            if r["op"] in ("INSERT", "UPDATE-INS"):
                key, rank = tuple(r[k] for k in keys), (r["op"] == "INSERT", r["seq"])
                if key not in chosen or rank > chosen[key][0]:
                    chosen[key] = (rank, r)
        rows += [tuple(r[c] for c in columns) for _, r in chosen.values()]
        deleted = {r["hold_no"] for r in batch if r["op"] == "DELETE"}
        rows = [r for r in rows if r[1] not in deleted]
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_hold_replay_equals_loop(spark, scale):
    root = data_root(scale)
    expected = _hold_loop_model(load(spark, root, "hold_changes").collect())
    actual = replication.replicate_holds_daily(spark, root)
    assert_same_rows(spark_rows(actual), [tuple(_canon(v) for v in r) for r in expected], f"holds daily@{scale}")
