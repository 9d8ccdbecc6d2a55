"""Standard-time rules: de-duplication, routing conditions and formulas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions import formulas
from lotflow.functions.columns import ts_literal

RULE_KEY = ["product_no", "product_version", "process_no", "op_group", "unit_no", "value"]
# Operation groups that routing conditions may require or forbid, in the order they are tested.
ROUTE_GROUPS = ["S105", "S233"]


def active_rules(settings: DataFrame) -> DataFrame:
    """Active rows (keep '1') with the smallest setting id of their rule key, as ``kept_id``."""
    active = settings.filter(F.col("keep") == "1")
    return active.withColumn("kept_id", F.min("setting_id").over(Window.partitionBy(*RULE_KEY)))


def kept_rules(settings: DataFrame) -> DataFrame:
    """One active row per rule key: the one with the smallest setting id."""
    ranked = active_rules(settings)
    return ranked.filter(F.col("setting_id") == F.col("kept_id")).drop("kept_id")


def duplicate_rules(settings: DataFrame) -> DataFrame:
    """Active rows set aside because an earlier row has the same rule key."""
    ranked = active_rules(settings)
    return ranked.filter(F.col("setting_id") != F.col("kept_id"))


def route_filter(kept: DataFrame, groups: list[str] = ROUTE_GROUPS) -> DataFrame:
    """Rows that pass the routing conditions.

    A process has group G when any kept row of the process has op_group G.
    For each G in order: if ``attr`` contains G, a ``value`` containing '1'
    requires the group, else one containing '0' forbids it, else the row
    passes; a later group's decision replaces an earlier one.
    """
    presence = kept.groupBy("process_no").agg(
        *[F.bool_or(F.col("op_group") == g).alias(f"_has_{g}") for g in groups]
    )
    joined = kept.join(presence, "process_no", "left")
    passes = F.lit(True)
    for g in groups:
        has = F.coalesce(F.col(f"_has_{g}"), F.lit(False))
        test = (
            F.when(F.coalesce(F.col("value").contains("1"), F.lit(False)), has)
            .when(F.coalesce(F.col("value").contains("0"), F.lit(False)), ~has)
            .otherwise(F.lit(True))
        )
        passes = F.when(F.coalesce(F.col("attr").contains(g), F.lit(False)), test).otherwise(passes)
    return joined.filter(passes).drop(*[f"_has_{g}" for g in groups])


def evaluate_formulas(settings: DataFrame) -> DataFrame:
    """Adds ``formula_ok``, ``machine_time`` and ``labour_time``.

    Times are IEEE double results with null, NaN and infinities turned into
    0; invalid formulas give ``formula_ok`` false and null times. Formulas are
    evaluated in Arrow batches that hold only the columns they need; within a
    batch, rows with the same formula are computed together.
    """

    @F.pandas_udf("formula_ok boolean, machine_time double, labour_time double")
    def evaluated(formula: pd.Series, ratio: pd.Series, *numbers: pd.Series) -> pd.DataFrame:
        values = {name: n.astype("float64").to_numpy() for name, n in zip(formulas.VARIABLES.values(), numbers, strict=True)}
        ok, machine = np.zeros(len(formula), dtype=bool), np.full(len(formula), np.nan)
        for text, positions in formula.groupby(formula).indices.items():
            steps = formulas.parse_formula(text)
            if steps is not None:
                machine[positions] = formulas.evaluate_numpy(steps, {k: v[positions] for k, v in values.items()})
                ok[positions] = True
        with np.errstate(all="ignore"):
            labour = machine / ratio.astype("float64").to_numpy()
        times = {"machine_time": machine, "labour_time": labour}
        return pd.DataFrame({"formula_ok": ok} | {k: np.where(ok, np.where(np.isfinite(v), v, 0.0), np.nan) for k, v in times.items()})

    found = evaluated("formula", F.col("ratio").cast("double"), *(F.col(c).cast("double") for c in formulas.VARIABLES.values()))
    parts = ("formula_ok", "machine_time", "labour_time")
    return settings.withColumn("_evaluated", found).withColumns({c: F.col("_evaluated")[c] for c in parts}).drop("_evaluated")


def standard_times(rules: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Standard-time rows of rules with valid formulas, with the stamped defaults."""
    valid = rules.filter("formula_ok")
    return valid.select(
        "product_no", "product_version", "area_no", "op_no", "equipment_no", "equipment_type",
        F.col("labour_time").cast("double"), F.col("machine_time").cast("double"),
        F.lit(1).cast("int").alias("equipment_unit_qty"),
        F.coalesce(F.col("op_unit_qty"), F.lit(0.0)).alias("op_unit_qty"),
        F.lit(0.0).alias("queue_time"), F.lit("AUTO").alias("creator"), ts_literal(run_ts).alias("created_ts"),
        F.lit(0.0).alias("fixed_labour_time"), F.lit(0.0).alias("var_labour_time"),
        F.lit(0.0).alias("fixed_machine_time"), F.lit(0.0).alias("var_machine_time"),
        F.lit(1).cast("int").alias("price_type"), F.lit(0.0).alias("price"),
    )
