"""Yield measures of production confirmations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.timeparse import strict_compact_date

YIELD_KEYS = ["plant", "operation_no", "posting_date"]
MEASURES = ["input_qty", "output_qty", "reject_qty", "defect_qty", "yield", "defect_rate"]


def _ratio(numerator, denominator) -> F.Column:
    """Decimal ratio rounded half up (away from zero) to 4 places; null for a zero denominator.

    Spark divides decimals to 15 fractional digits. When that quotient sits
    exactly half-way between two 4-place values, the exact quotient may lie
    just below or above it, so that case is settled with exact integer
    arithmetic on the operands: |n| * 20000 against (2k + 1) * |d|.
    """
    n, d = numerator.cast("decimal(23,3)"), denominator.cast("decimal(23,3)")
    scaled = F.abs(n / d) * F.lit(10000)
    whole = F.floor(scaled)
    on_half = (scaled - whole) == F.lit(0.5).cast("decimal(2,1)")
    up = F.abs(n) * F.lit(20000) >= (whole * F.lit(2) + F.lit(1)) * F.abs(d)
    magnitude = F.when(on_half, F.when(up, whole + F.lit(1)).otherwise(whole)).otherwise(F.round(scaled, 0))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (sign * magnitude).cast("decimal(20,0)") / F.lit(10000)
    return F.when(d != 0, value.cast("decimal(12,4)"))


def yield_summary(confirmations: DataFrame, keys: list[str]) -> DataFrame:
    """Input, output, rejects, rework (defects) and the two rates per ``keys``.

    Every row counts; a null scrap quantity counts as zero.
    """
    sums = confirmations.groupBy(*keys).agg(
        F.sum("yield_qty").alias("output_qty"),
        F.sum(F.coalesce("scrap_qty", F.lit(0).cast("decimal(13,3)"))).alias("reject_qty"),
        F.sum(F.when(F.col("rework_flag") == "X", F.col("yield_qty")).otherwise(F.lit(0).cast("decimal(13,3)"))).alias("defect_qty"),
    )
    total = (F.col("output_qty") + F.col("reject_qty")).cast("decimal(23,3)")
    return sums.select(
        *keys,
        total.alias("input_qty"),
        F.col("output_qty").cast("decimal(23,3)").alias("output_qty"),
        F.col("reject_qty").cast("decimal(23,3)").alias("reject_qty"),
        F.col("defect_qty").cast("decimal(23,3)").alias("defect_qty"),
        _ratio(F.col("output_qty"), total).alias("yield"),
        _ratio(F.col("defect_qty"), total).alias("defect_rate"),
    )


def yield_revisions(confirmations: DataFrame) -> DataFrame:
    """Per plant, operation and posting day: the figures as delivered at 08:00 on the following day, and as they are now.

    Confirmations recorded from that time on are ``late_confirmations`` and were
    not in the delivered figures. A quantity without rows is 0. Posting days
    that are no dates written yyyyMMdd are left out.
    """
    zero = F.lit(0).cast("decimal(13,3)")
    day = strict_compact_date(F.col("posting_date"))
    late = F.col("event_ts") >= F.concat(F.date_add(day, 1).cast("string"), F.lit(" 08:00:00")).cast("timestamp_ntz")
    measures = {
        "output_qty": F.col("yield_qty"), "reject_qty": F.coalesce("scrap_qty", zero),
        "defect_qty": F.when(F.col("rework_flag") == "X", F.col("yield_qty")).otherwise(zero),
    }
    sums = [F.sum(v).cast("decimal(23,3)").alias(k) for k, v in measures.items()]
    sums += [F.coalesce(F.sum(F.when(~F.col("_late"), v)), zero).cast("decimal(23,3)").alias(f"delivered_{k}") for k, v in measures.items()]
    timed = confirmations.withColumn("_late", late).filter(day.isNotNull())
    found = timed.groupBy(*YIELD_KEYS).agg(F.count_if("_late").alias("late_confirmations"), F.count_if(~F.col("_late")).alias("delivered_rows"), *sums)
    rate = lambda kind: _ratio(F.col(f"{kind}output_qty"), F.col(f"{kind}output_qty") + F.col(f"{kind}reject_qty"))
    return found.withColumns({"delivered_yield": rate("delivered_"), "yield": rate("")})


def with_rates(figures: DataFrame, kind: str) -> DataFrame:
    """The ``kind`` quantities of ``yield_revisions`` ('' or 'delivered_') with the columns of ``yield_summary``."""
    output, reject, defect = (F.col(f"{kind}{q}") for q in ("output_qty", "reject_qty", "defect_qty"))
    total = (output + reject).cast("decimal(23,3)")
    return figures.select(
        *YIELD_KEYS, total.alias("input_qty"), output.alias("output_qty"), reject.alias("reject_qty"), defect.alias("defect_qty"),
        _ratio(output, total).alias("yield"), _ratio(defect, total).alias("defect_rate"),
    )


def order_yield_progress(confirmations: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Good quantity confirmed at each order's last operation against its plan.

    Two aggregations, both combined map-side: quantity per order and
    operation, then the greatest operation per order.
    """
    per_op = confirmations.groupBy("order_no", "operation_no").agg(F.sum("yield_qty").alias("qty"))
    last = per_op.groupBy("order_no").agg(F.max(F.struct("operation_no", "qty")).alias("_last"))
    planned = work_orders.groupBy("order_no").agg(F.max("planned_qty").alias("planned_qty"))
    joined = last.join(planned, "order_no", "left")
    confirmed = F.col("_last.qty").cast("decimal(23,3)")
    progress = F.when(F.col("planned_qty") != 0, confirmed.cast("double") / F.col("planned_qty").cast("double"))
    return joined.select(
        "order_no", F.col("_last.operation_no").alias("last_op"), confirmed.alias("confirmed_qty"), "planned_qty", progress.alias("progress")
    )
