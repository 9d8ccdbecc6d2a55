"""General operators: parameters, upsert, key deletes, timestamp coercion, subtraction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotflow.functions.columns import legacy_archive_path
from lotflow.operators import relational


def test_attach_parameter_and_missing_parameter(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    params = spark.createDataFrame([("TENANT", "800"), ("PLANT", "P100")], "name string, value string")
    stamped = relational.attach_parameter(rows, params, "TENANT", "tenant").collect()
    assert sorted((r["id"], r["tenant"]) for r in stamped) == [(1, "800"), (2, "800")]
    with pytest.raises(Exception, match="setting CONTROLLER is missing"):
        relational.attach_parameter(rows, params, "CONTROLLER").collect()


def test_upsert_replaces_by_key_and_inserts(spark):
    target = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k1 string, k2 string, v int")
    updates = spark.createDataFrame([("a", None, 10), ("c", "y", 3)], "k1 string, k2 string, v int")
    result = sorted(tuple(r) for r in relational.upsert(target, updates, ["k1", "k2"]).collect())
    assert result == [("a", None, 10), ("b", "x", 2), ("c", "y", 3)]


def test_delete_by_keys_has_no_list_limit(spark):
    target = spark.range(5000).withColumn("k", F.col("id").cast("string"))
    keys = spark.range(0, 5000, 2).withColumn("k", F.col("id").cast("string"))
    assert relational.delete_by_keys(target, keys, ["k"]).count() == 2500


def test_timestamp_columns_by_name():
    columns = ["GETDAT", "MODIFY_TIME", "EXPIRE_DATE", "DATECODE", "LOT_NO", "hold_ts"]
    assert relational.timestamp_columns(columns) == ["GETDAT", "MODIFY_TIME", "EXPIRE_DATE"]


def test_coerce_timestamps(spark):
    df = spark.createDataFrame([("2024-02-03 10:11:12", "2402", "NaT")], "EXPIRE_DATE string, DATECODE string, MODIFY_TIME string")
    row = relational.coerce_timestamps(df).first()
    assert row["EXPIRE_DATE"] == dt.datetime(2024, 2, 3, 10, 11, 12) and row["DATECODE"] == "2402" and row["MODIFY_TIME"] is None


def test_subtract_rows_keeps_single_occurrences_only(spark):
    a = spark.createDataFrame([("1", None), ("1", None), ("2", "x"), ("3", "y")], "o string, b string")
    b = spark.createDataFrame([("3", "y")], "o string, b string")
    assert [tuple(r) for r in relational.subtract_rows(a, b).collect()] == [("2", "x")]


def test_legacy_archive_path(spark):
    df = spark.createDataFrame([("ADS-01-T01", dt.datetime(2024, 2, 3, 1, 2, 3))], "device string, ts timestamp_ntz")
    assert df.select(legacy_archive_path("/arch/ADS/", F.col("device"), F.col("ts"))).first()[0] == "/arch/ADS/ADS-01-T01/202402/20240203"
