"""Formula evaluation against a brute-force model, and batch-id laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotflow.functions import formulas
from lotflow.operators import rules
from lotflow.plans import ledger as ledger_jobs
from lotflow.sources.tables import load
from tests.conftest import data_root


def _model(text, gross, frame, size):
    """Brute force: Python evaluation of an already validated formula with IEEE division."""
    class Num(float):
        def __truediv__(self, other):
            if other == 0:
                if self != self or self == 0:
                    return Num(float("nan"))
                sign = math.copysign(1.0, self) * math.copysign(1.0, other)
                return Num(sign * float("inf"))
            return Num(float(self) / float(other))
        __add__ = lambda a, b: Num(float(a) + float(b))
        __sub__ = lambda a, b: Num(float(a) - float(b))
        __mul__ = lambda a, b: Num(float(a) * float(b))
        __neg__ = lambda a: Num(-float(a))

    if None in (gross, frame, size):
        names = set(__import__("re").findall("[A-Za-z]+", text))
        used = {"GROSSDIE": gross, "FRAMEDIE": frame, "ProductSize": size}
        if any(used[n] is None for n in names):
            return None
    import re
    wrapped = re.sub(r"[0-9]+(?:\.[0-9]+)?", lambda m: f"Num('{m.group(0)}')", text)
    env = {"Num": Num, "GROSSDIE": Num(gross or 0.0), "FRAMEDIE": Num(frame or 0.0), "ProductSize": Num(size or 0.0)}
    return float(eval(compile(wrapped.strip(), "<formula>", "eval"), {"__builtins__": {}}, env))


def _finite(x):
    return x if x is not None and math.isfinite(x) else 0.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_formulas_match_model(spark, scale):
    settings = load(spark, data_root(scale), "time_settings")
    evaluated = {r["setting_id"]: r for r in rules.evaluate_formulas(settings).collect()}
    for row in settings.collect():
        got = evaluated[row["setting_id"]]
        assert got["formula_ok"] == formulas.is_valid(row["formula"]), row["formula"]
        if not got["formula_ok"]:
            assert got["machine_time"] is None
            continue
        raw = _model(row["formula"], row["gross_die"], row["frame_die"], row["product_size"])
        expect_machine = _finite(raw)
        ratio = row["ratio"]
        labour = None if raw is None or ratio is None else (
            raw / ratio if ratio != 0 else (float("nan") if raw == 0 or raw != raw else math.copysign(float("inf"), raw)))
        assert got["machine_time"] == pytest.approx(expect_machine, rel=1e-12), row["formula"]
        assert got["labour_time"] == pytest.approx(_finite(labour), rel=1e-12), row["formula"]


def test_rejected_formulas():
    for text in ["GROSSDIE//100", "GROSSDIE**0.5", "grossdie/1000", "GROSSDIE*K2", "", "   ", None, "(1", "1)",
                 "1 2", "+5", "1e5", ".5", "__import__('os')", "GROSSDIE\t/2"]:
        assert not formulas.is_valid(text), text
    for text in ["GROSSDIE/1200", " GROSSDIE / 900 ", "-(0.5-FRAMEDIE/40)", "007", "2.4", "ProductSize*ProductSize/10"]:
        assert formulas.is_valid(text), text


def test_formulas_of_any_length_and_depth():
    values = {name: np.array([2.0]) for name in formulas.VARIABLES.values()}
    for text, expected in (("+".join(["GROSSDIE"] * 50_000), 1e5), ("(" * 5_000 + "-2" + ")" * 5_000, -2.0), ("-" * 9_001 + "3", -3.0), ("2-3-4*-(5-7)/2", -5.0)):
        assert formulas.evaluate_numpy(formulas.parse_formula(text), values).tolist() == [expected]


def test_batch_id_laws(spark):
    root = data_root("sf0.01")
    ids = ledger_jobs.assign_batch_ids(spark, root).collect()
    existing = {}
    for r in load(spark, root, "ledger").select("order_no", "batch_id").collect():
        existing[r[0]] = max(existing.get(r[0], ""), r[1])
    assert len({r["batch_id"] for r in ids}) == len(ids)
    assert all(len(r["batch_id"]) == 20 and r["batch_id"].isdigit() for r in ids)
    by_order = {}
    for r in ids:
        assert r["batch_id"] > existing.get(r["order_no"], "")
        by_order.setdefault(r["order_no"], []).append((r["posting_date"], r["batch_id"]))
    for pairs in by_order.values():
        pairs.sort()
        assert [b for _, b in pairs] == sorted(b for _, b in pairs)


def test_submission_records_rebased_pending_rows(spark):
    root = data_root("sf0.01")
    rows = ledger_jobs.submit_confirmations(spark, root)
    recorded = rows.collect()
    assert recorded and all(r["status"] in ("001", "004") and r["action"] == "A" for r in recorded)
    assert rows.select("batch_id", "order_no", "counter").distinct().count() == len(recorded)
    ledger = load(spark, root, "ledger").filter(F.col("tenant") == "800")
    top = {r[0]: r[1] for r in ledger.groupBy("order_no").agg(F.max("batch_id")).collect()}
    assert all(r["batch_id"] > top.get(r["order_no"], "") for r in recorded)


def _random_formula(rng, depth=0):
    """A formula of the allowed grammar, with divisions that may hit zero."""
    pick = rng.random()
    if depth > 3 or pick < 0.3:
        return rng.choice(["GROSSDIE", "FRAMEDIE", "ProductSize", "0", "2", "0.5", "10", "007"])
    if pick < 0.4:
        return f"-({_random_formula(rng, depth + 1)})"
    op = rng.choice(["+", "-", "*", "/", "/"])
    return f"({_random_formula(rng, depth + 1)} {op} {_random_formula(rng, depth + 1)})"


def test_random_formulas_match_model(spark):
    import random

    rng = random.Random(7)
    values = [0.0, -0.0, 1.0, 3.5, -2.0, None]
    rows = [(i, _random_formula(rng), rng.choice(values), rng.choice(values), rng.choice(values), rng.choice(values))
            for i in range(400)]
    settings = spark.createDataFrame(
        rows, "setting_id bigint, formula string, gross_die double, frame_die double, product_size double, ratio double")
    got = {r["setting_id"]: r for r in rules.evaluate_formulas(settings).collect()}
    for sid, text, gross, frame, size, ratio in rows:
        assert formulas.is_valid(text), text
        raw = _model(text, gross, frame, size)
        assert got[sid]["machine_time"] == pytest.approx(_finite(raw), rel=1e-12), (text, gross, frame, size)
        if raw is None or ratio is None:
            labour = None
        elif ratio == 0:
            labour = float("nan") if raw == 0 or raw != raw else math.copysign(float("inf"), raw) * math.copysign(1.0, ratio)
        else:
            labour = raw / ratio
        assert got[sid]["labour_time"] == pytest.approx(_finite(labour), rel=1e-12), (text, ratio)
