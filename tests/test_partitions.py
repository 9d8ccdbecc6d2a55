"""Tables renewed partition by partition."""

import glob
import os

from lotflow.sources.partitions import merge_partitions, read_partitions

SCHEMA = "day string, id long, n long"


def _files(table, day):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{table}/rows/day={day}/*/*.parquet")}


def _rows(spark, table):
    return {tuple(r) for r in read_partitions(spark, table, SCHEMA, "day").collect()}


def _merge(spark, rows, table):
    merge_partitions(spark.createDataFrame(rows, SCHEMA), table, SCHEMA, ["day", "id"], "day")


def test_only_touched_partitions_get_new_files(spark, tmp_path):
    table = f"{tmp_path}/t"
    assert _rows(spark, table) == set()
    _merge(spark, [("0101", 1, 10), ("0101", None, 11), ("0102", 1, 12), ("0103", 1, 13)], table)
    before = {day: _files(table, day) for day in ("0101", "0102", "0103")}
    _merge(spark, [("0102", 1, 20), ("0102", 2, 21), ("0104", 5, 22)], table)
    assert _rows(spark, table) == {("0101", 1, 10), ("0101", None, 11), ("0102", 1, 20), ("0102", 2, 21), ("0103", 1, 13), ("0104", 5, 22)}
    assert _files(table, "0101") == before["0101"] and _files(table, "0103") == before["0103"]
    assert len(_files(table, "0102")) == 2 * len(before["0102"]) == 2


def test_run_without_its_mark_does_not_count(spark, tmp_path):
    table = f"{tmp_path}/t"
    _merge(spark, [("0101", 1, 10)], table)
    # Files of a run that broke off before it was named, as a crash leaves them.
    spark.createDataFrame([(1, 99)], "id long, n long").write.parquet(f"{table}/rows/day=0101/run=0000000009-lost")
    assert _rows(spark, table) == {("0101", 1, 10)}
    _merge(spark, [], table)
    assert _rows(spark, table) == {("0101", 1, 10)}


def test_a_single_partition_is_merged_as_among_others(spark, tmp_path):
    for k, only in enumerate((None, "0101")):
        table = f"{tmp_path}/{k}"
        for rows in ([("0101", 1, 10), ("0101", 2, 11)], [("0101", 2, 20)], [("0101", 2, 20), ("0101", 3, 21)]):
            merge_partitions(spark.createDataFrame(rows, SCHEMA), table, SCHEMA, ["day", "id"], "day", only)
        assert _rows(spark, table) == {("0101", 1, 10), ("0101", 2, 20), ("0101", 3, 21)}
