"""Corrected yield files and the history of delivered ones."""

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from lotflow.operators import yields as ops
from lotflow.plans import deliveries, reports
from lotflow.sources.partitions import read_partitions
from lotflow.sources.tables import SCHEMAS, load
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _stored(spark, store):
    return read_partitions(spark, f"{store}/figures", deliveries.DAILY_YIELD_SCHEMA, "posting_date")


def test_only_changed_days_are_renewed_and_delivered_again(spark, tmp_path):
    # Made-up confirmations: one day with a late row, one without.
    row = lambda day, ts, qty: ("o1", "P1", "0010", 1, None, Decimal(qty), None, day, ts, "m", None)
    given = [row("20240105", dt.datetime(2024, 1, 5, 9), 5), row("20240105", dt.datetime(2024, 1, 6, 8), 2), row("20240106", dt.datetime(2024, 1, 7, 7, 59), 3), row("20240231", dt.datetime(2024, 3, 3), 3)]
    table = spark.createDataFrame(given, SCHEMAS["confirmations"])
    found = deliveries.correct_yields(table, str(tmp_path)).collect()
    assert [(r.posting_date, r.late_confirmations, int(r.delivered_output_qty), int(r.output_qty)) for r in found] == [("20240105", 1, 5, 7)]
    assert {(r.posting_date, int(r.output_qty)) for r in _stored(spark, tmp_path).collect()} == {("20240105", 7), ("20240106", 3)}
    runs = lambda day: len(glob.glob(f"{tmp_path}/figures/rows/posting_date={day}/run=*"))
    assert (runs("20240105"), runs("20240106")) == (2, 1)
    assert os.listdir(tmp_path / "outbox") == ["yield_20240106_corrected.csv"]
    lines = (tmp_path / "outbox/yield_20240106_corrected.csv").read_text().splitlines()
    assert lines == ['"plant","operation_no","input_qty","output_qty","reject_qty","defect_qty","yield","defect_rate",""', '"P1","0010","7.000","7.000","0.000","0.000","1.0000","0.0000",""']
    deliveries.correct_yields(table, str(tmp_path)).collect()
    assert (runs("20240105"), len(os.listdir(tmp_path / "outbox"))) == (2, 1)


def test_files_are_those_of_the_yield_extract_and_load_once(spark, tmp_path):
    confirmations = load(spark, data_root("sf0.001"), "confirmations")
    summary = ops.yield_summary(confirmations, ops.YIELD_KEYS).filter(F.col("posting_date").between("20240301", "20240314"))
    deliveries.write_yield_files(summary, f"{tmp_path}/all", f"{tmp_path}/log")
    extract = reports.build_yield_extract(confirmations, dt.date(2024, 3, 14), f"{tmp_path}/one")
    with open(f"{tmp_path}/one/yield_20240314.csv") as one, open(f"{tmp_path}/all/yield_20240314.csv") as same:
        assert one.read() == same.read()
    files = sorted(glob.glob(f"{tmp_path}/all/*.csv"))
    for part in (files[3:], files[:5]):  # the second delivery has older files and repeats two
        os.makedirs(f"{tmp_path}/in", exist_ok=True)
        for file in part:
            shutil.copy(file, f"{tmp_path}/in")
        history = deliveries.load_delivered_yields(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    assert_same_rows(spark_rows(history.filter("run_date = date'2024-03-14'").drop("run_date")), spark_rows(extract), "one day")
    day = F.date_add(F.to_date("posting_date", "yyyyMMdd"), 1).alias("run_date")
    assert_same_rows(spark_rows(history), spark_rows(summary.select(day, *history.columns[1:])), "all days")
