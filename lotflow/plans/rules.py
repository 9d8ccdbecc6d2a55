"""Standard-time jobs over the rule table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.functions.columns import ts_literal, zero_non_finite
from lotflow.operators import rules as ops
from lotflow.session import job_folder
from lotflow.sources.sinks import append_table, materialize, publish_version
from lotflow.sources.tables import load

# Run time stamped on the rows of the default standard-time run.
RUN_TS = dt.datetime(2024, 4, 1, 6, 0)


def compute_standard_times(settings: DataFrame, run_ts: dt.datetime, table: str, quarantine: str) -> DataFrame:
    """Kept, routed rules evaluated into standard times and appended to ``table``.

    Rows whose formula is invalid go to ``quarantine`` with their setting id
    instead. Returns the appended rows.
    """
    routed = ops.route_filter(ops.kept_rules(settings))
    evaluated = materialize(ops.evaluate_formulas(routed))
    append_table(evaluated.filter(~F.col("formula_ok")).select("setting_id", "formula", ts_literal(run_ts).alias("run_ts")), quarantine)
    rows = ops.standard_times(evaluated, run_ts)
    append_table(rows, table)
    return rows


def standard_times(spark: SparkSession, root: str) -> DataFrame:
    """The default standard-time run; returns the rows it appended."""
    folder = job_folder(spark, "standard_times", root)
    return compute_standard_times(load(spark, root, "time_settings"), RUN_TS, f"{folder}/standard_times", f"{folder}/quarantine")


def route_filter(spark: SparkSession, root: str) -> DataFrame:
    """Kept rule rows that pass the routing conditions."""
    passed = ops.route_filter(ops.kept_rules(load(spark, root, "time_settings")))
    return passed.select("setting_id", "product_no", "process_no", "op_group", "attr", "value")


def evaluate_formulas(spark: SparkSession, root: str) -> DataFrame:
    """Machine and labour time of every rule row with a valid formula."""
    evaluated = ops.evaluate_formulas(load(spark, root, "time_settings"))
    return evaluated.filter("formula_ok").select("setting_id", "machine_time", "labour_time")


def invalid_formulas(spark: SparkSession, root: str) -> DataFrame:
    """Rule rows whose formula is not plain arithmetic over the allowed names."""
    evaluated = ops.evaluate_formulas(load(spark, root, "time_settings"))
    return evaluated.filter(~F.col("formula_ok")).select("setting_id", "formula")


def duplicate_rule_rows(spark: SparkSession, root: str) -> DataFrame:
    """Active rule rows set aside by an earlier row with the same key."""
    return ops.duplicate_rules(load(spark, root, "time_settings")).select("setting_id", "kept_id", "product_no", "process_no")


_KEY = "product_no, product_version, process_no, op_group, unit_no, value"
_KEPT = f"""
kept AS (
  SELECT * FROM (
    SELECT *, min(setting_id) OVER (PARTITION BY {_KEY}) AS kept_id FROM time_settings WHERE keep = '1')
  WHERE setting_id = kept_id
),
presence AS (
  SELECT process_no, bool_or(op_group = 'S105') AS has_a, bool_or(op_group = 'S233') AS has_b FROM kept GROUP BY 1
),
routed AS (
  SELECT k.* FROM kept k JOIN presence p ON p.process_no = k.process_no
  WHERE CASE
    WHEN coalesce(contains(k.attr, 'S233'), false) THEN
      CASE WHEN coalesce(contains(k.value, '1'), false) THEN p.has_b
           WHEN coalesce(contains(k.value, '0'), false) THEN NOT p.has_b ELSE true END
    WHEN coalesce(contains(k.attr, 'S105'), false) THEN
      CASE WHEN coalesce(contains(k.value, '1'), false) THEN p.has_a
           WHEN coalesce(contains(k.value, '0'), false) THEN NOT p.has_a ELSE true END
    ELSE true END
)"""

ROUTE_FILTER_SQL = f"WITH {_KEPT} SELECT setting_id, product_no, process_no, op_group, attr, value FROM routed"

DUPLICATE_RULE_ROWS_SQL = f"""
SELECT setting_id, kept_id, product_no, process_no FROM (
  SELECT *, min(setting_id) OVER (PARTITION BY {_KEY}) AS kept_id FROM time_settings WHERE keep = '1')
WHERE setting_id <> kept_id
"""


TIME_KEY = ["product_no", "product_version", "area_no", "op_no", "equipment_no", "equipment_type"]


def times_in_force(log: DataFrame) -> DataFrame:
    """Distinct rows of each rule key's latest run; a key absent from later runs keeps its rows."""
    newest = F.max("created_ts").over(Window.partitionBy(*TIME_KEY))
    return log.distinct().withColumn("_newest", newest).filter(F.col("created_ts").eqNullSafe(F.col("_newest"))).drop("_newest")


def current_standard_times(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the register of standard times in force as a new version; returns that version."""
    target = publish_version(times_in_force(load(spark, root, "standard_time_log")), job_folder(spark, "current_standard_times", root))
    return spark.read.parquet(target)


def changed_times(rules: DataFrame, previous: DataFrame) -> DataFrame:
    """Evaluated ``rules`` whose times no row of the ``previous`` run has.

    Times are equal within one part in a billion. The previous run is reduced
    to the distinct times per rule key first, so rules that share a key are
    not paired with every repeat of it.
    """
    number = lambda c: zero_non_finite(F.col(c)).alias(c)
    before = previous.groupBy(*[F.col(k).alias(f"_{k}") for k in TIME_KEY]).agg(F.collect_set(F.struct(number("machine_time"), number("labour_time"))).alias("_times"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in TIME_KEY]
    near = lambda a, b: F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9
    same = F.exists("_times", lambda t: near(t["machine_time"], F.col("machine_time")) & near(t["labour_time"], F.col("labour_time")))
    top = F.array_max("_times")
    return rules.join(before, same_key, "left").filter(~F.coalesce(same, F.lit(False))).select(
        "setting_id", *TIME_KEY, "machine_time", "labour_time",
        top["machine_time"].alias("previous_machine_time"), top["labour_time"].alias("previous_labour_time"),
    )


def standard_time_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rules whose machine or labour time differs from the latest run in the log, new rules included."""
    rules = ops.evaluate_formulas(ops.route_filter(ops.kept_rules(load(spark, root, "time_settings")))).filter("formula_ok")
    log = load(spark, root, "standard_time_log")
    newest = log.agg(F.max("created_ts")).first()[0]
    return changed_times(rules, log.filter(F.col("created_ts") == ts_literal(newest)) if newest else log.limit(0))


CURRENT_STANDARD_TIMES_SQL = """
SELECT DISTINCT * FROM standard_time_log s WHERE created_ts = (
  SELECT max(created_ts) FROM standard_time_log t
  WHERE (t.product_no, t.product_version, t.area_no, t.op_no, t.equipment_no, t.equipment_type)
        IS NOT DISTINCT FROM (s.product_no, s.product_version, s.area_no, s.op_no, s.equipment_no, s.equipment_type)
)
"""
