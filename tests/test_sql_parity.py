"""Every job with reference SQL equals it on the smallest tables and on the odd tables."""

import importlib
import math

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root, duck_for

MODULES = ["stock", "ledger", "orders", "reports", "replication", "rules", "sensors", "streams", "tracking", "deliveries"]


def _cases():
    for module_name in MODULES:
        module = importlib.import_module(f"lotflow.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(module, name) and name != "distinct_boxes_per_day_approx":
                    yield module_name, name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module_name,name", list(_cases()))
def test_matches_sql(spark, scale, module_name, name):
    module = importlib.import_module(f"lotflow.plans.{module_name}")
    root = data_root(scale)
    expected = duck_rows(duck_for(root), getattr(module, f"{name.upper()}_SQL"))
    assert_same_rows(spark_rows(getattr(module, name)(spark, root)), expected, f"{name}@{scale}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_boxes_within_five_percent(spark, scale):
    from lotflow.plans import stock

    root = data_root(scale)
    exact = {(r[0], r[1]): r[2] for r in duck_rows(duck_for(root), stock.DISTINCT_BOXES_PER_DAY_APPROX_SQL)}
    approx = {(r[0], r[1]): r[2] for r in spark_rows(stock.distinct_boxes_per_day_approx(spark, root))}
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= max(round(0.05 * value), 0), key


def _within_rank(value, ordered, q):
    """The allowed error of an approximate quantile: rank +-1% of n, or 1% relative."""
    n = len(ordered)
    rank = math.ceil(q * n)
    low, high = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
    exact = ordered[rank - 1]
    return ordered[low - 1] <= value <= ordered[high - 1] or abs(value - exact) <= 0.01 * abs(exact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_percentiles_within_tolerance(spark, scale):
    from lotflow.plans import sensors

    root = data_root(scale)
    rows = duck_for(root).execute("""
        SELECT device, date_trunc('hour', try_cast(time AS TIMESTAMP)), value FROM readings
        WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
          AND try_cast(time AS TIMESTAMP) IS NOT NULL
          AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)""").fetchall()
    values = {}
    for device, hour, value in rows:
        values.setdefault((device, hour.isoformat(sep=" ")), []).append(value)
    result = spark_rows(sensors.device_hourly_percentiles(spark, root))
    assert {(r[0], r[1]) for r in result} == set(values)
    for device, hour, p50, p95 in result:
        ordered = sorted(values[(device, hour)])
        assert _within_rank(p50, ordered, 0.5) and _within_rank(p95, ordered, 0.95), (device, hour)
