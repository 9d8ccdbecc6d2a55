"""Submission ledger of production confirmations.

The ledger has one row per submitted counter: batch, order, counter, posting
date, tenant, action ('A' add, 'C' cancel) and status ('001' pending, '002'
rejected, '003' accepted, '004' staging failed). Only pending rows change
state; a resend is a new row with a new batch id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.timeparse import strict_compact_date
from lotflow.operators.latest import dense_index, latest_per_key

LEDGER_KEYS = ["batch_id", "order_no", "counter", "posting_date", "tenant", "action"]
ACK_KEYS = ["batch_id", "order_no", "counter", "tenant", "posting_date", "action"]
PENDING, REJECTED, ACCEPTED, STAGING_FAILED = "001", "002", "003", "004"


def rollup_acks(acks: DataFrame) -> DataFrame:
    """One answer per acknowledged confirmation: 'F' only if every line is 'F'.

    A null line status counts as an error. ``lines`` counts the group's rows.
    """
    finished = F.coalesce(F.col("status") == "F", F.lit(False))
    return acks.groupBy(*ACK_KEYS).agg(
        F.when(F.bool_and(finished), F.lit("F")).otherwise(F.lit("E")).alias("result"),
        F.count(F.lit(1)).alias("lines"),
    )


def _new_status(result) -> F.Column:
    return F.when(result == "F", F.lit(ACCEPTED)).when(result == "E", F.lit(REJECTED)).otherwise(F.lit(PENDING))


def reconcile_status(ledger: DataFrame, answers: DataFrame, tenant: str) -> DataFrame:
    """Each distinct pending row of the tenant with its new status."""
    pending = ledger.filter((F.col("tenant") == tenant) & (F.col("status") == PENDING)).drop("status").distinct()
    joined = pending.join(answers.select(*ACK_KEYS, "result"), ACK_KEYS, "left")
    return joined.select(*LEDGER_KEYS, "original_posting_date", _new_status(F.col("result")).alias("new_status"))


def refresh_ledger(ledger: DataFrame, answers: DataFrame, tenant: str) -> DataFrame:
    """The whole ledger after reconciliation, as distinct rows.

    Only pending rows of the tenant are joined with the answers; every other
    row is unchanged.
    """
    pending = F.coalesce((F.col("tenant") == tenant) & (F.col("status") == PENDING), F.lit(False))
    answered = reconcile_status(ledger, answers, tenant).withColumnRenamed("new_status", "status")
    columns = [*LEDGER_KEYS, "status", "original_posting_date"]
    return ledger.filter(~pending).select(*columns).unionByName(answered.select(*columns)).distinct()


def pending_range(ledger: DataFrame, tenant: str) -> DataFrame:
    """One row: first and last posting date still pending."""
    pending = ledger.filter((F.col("tenant") == tenant) & (F.col("status") == PENDING))
    return pending.agg(F.min("posting_date").alias("first_date"), F.max("posting_date").alias("last_date"))


def last_posted_date(ledger: DataFrame, tenant: str) -> DataFrame:
    """One row: the latest posting date submitted as itself (not re-dated)."""
    rows = ledger.filter((F.col("tenant") == tenant) & F.col("original_posting_date").isNull())
    return rows.agg(F.max("posting_date").alias("last_date"))


def catch_up_windows(last_date: DataFrame, today: dt.date) -> DataFrame:
    """Daily windows from the day after ``last_date`` through yesterday.

    ``last_date`` is a one-row frame with a 'yyyyMMdd' ``last_date`` column.
    No rows when it is null or not before yesterday.
    """
    start = F.date_add(strict_compact_date(F.col("last_date")), 1)
    end = F.date_sub(F.lit(today.isoformat()).cast("date"), 1)
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    exploded = last_date.select(F.explode(days).alias("day"))
    return exploded.select(
        F.date_format("day", "yyyyMMdd").alias("posting_date"),
        F.col("day").cast("timestamp_ntz").alias("window_start"),
        F.date_add("day", 1).cast("timestamp_ntz").alias("window_end"),
    )


def latest_attempt(ledger: DataFrame) -> DataFrame:
    """Most recent attempt per order, tenant and posting date.

    Greatest batch id, then greatest action ('C' over 'A').
    """
    return latest_per_key(ledger, ["order_no", "tenant", "posting_date"], ["batch_id", "action"], ["status", "counter"])


def _admits(action, status) -> F.Column:
    again = ((action == "C") & (status == ACCEPTED)) | ((action == "A") & status.isin(REJECTED, STAGING_FAILED))
    return F.coalesce(again, F.lit(False))


def resend_gate(candidates: DataFrame, ledger: DataFrame, tenant: str) -> DataFrame:
    """Whether each candidate (order_no, posting_date) may be submitted; its other columns are kept.

    Admitted when the order-day has no attempt, or its latest attempt is a
    cancellation accepted ('C', '003'), an add rejected ('A', '002') or an add
    whose staging failed ('A', '004'). Among tied latest attempts an admitting
    one wins, because the admit flag sorts before the status in the struct.
    """
    attempts = ledger.filter(F.col("tenant") == tenant).withColumn("_admits", _admits(F.col("action"), F.col("status")))
    latest = attempts.groupBy("order_no", "posting_date").agg(
        F.max(F.struct("batch_id", "action", "_admits", "status")).alias("_top")
    )
    joined = candidates.join(latest, ["order_no", "posting_date"], "left")
    return joined.select(
        *candidates.columns,
        (F.col("_top").isNull() | F.col("_top._admits")).alias("admitted"),
        F.col("_top.action").alias("last_action"),
        F.col("_top.status").alias("last_status"),
    )


def counter_offset(ledger: DataFrame) -> DataFrame:
    """Highest counter used per order and tenant, staging failures excluded; 0 if none."""
    usable = F.when(~F.col("status").eqNullSafe(STAGING_FAILED), F.col("counter"))
    return ledger.groupBy("order_no", "tenant").agg(F.coalesce(F.max(usable), F.lit(0)).cast("bigint").alias("base_counter"))


def rebase_counters(rows: DataFrame, offsets: DataFrame, day_tops: DataFrame | None = None) -> DataFrame:
    """Adds ``new_counter``: counters continued after the ledger and earlier days.

    ``offsets`` has ``order_no`` and ``base_counter``. A day's counters move up
    by the order's base plus the highest local counter of each earlier
    admitted day of the run. ``day_tops`` has one row per admitted order-day
    with that counter as ``day_top``; only rows of those days are returned.
    Without it every order-day of ``rows`` is admitted. The running sum runs over
    one row per order-day, so an order with a huge number of
    confirmations still has only as many window rows as days.
    """
    tops = day_tops if day_tops is not None else highest_counters(rows)
    earlier = Window.partitionBy("order_no").orderBy("posting_date").rowsBetween(Window.unboundedPreceding, -1)
    shifts = tops.withColumn("_earlier", F.coalesce(F.sum(F.coalesce("day_top", F.lit(0))).over(earlier), F.lit(0)))
    shifts = shifts.join(offsets.select("order_no", "base_counter"), "order_no", "left")
    shifts = shifts.select("order_no", "posting_date", (F.coalesce("base_counter", F.lit(0)) + F.col("_earlier")).alias("_shift"))
    return rows.join(shifts, ["order_no", "posting_date"], "inner").withColumn(
        "new_counter", (F.col("counter") + F.col("_shift")).cast("bigint")
    ).drop("_shift")


def highest_counters(confirmations: DataFrame) -> DataFrame:
    """One row per order-day with its highest local counter as ``day_top``."""
    return confirmations.groupBy("order_no", "posting_date").agg(F.max("counter").alias("day_top"))


def run_stamp(run_ts: dt.datetime, existing_ids: DataFrame) -> int:
    """12-digit run prefix 'yyMMddHHmmss', raised past every existing id's prefix.

    Ids are the prefix plus an 8-digit number, so a prefix above every
    existing prefix makes every new id sort after every existing one.
    """
    stamp = int(run_ts.strftime("%y%m%d%H%M%S"))
    top = existing_ids.agg(F.max(F.substring("batch_id", 1, 12)).alias("p")).first()["p"]
    if top is not None and top.isdigit() and int(top) >= stamp:
        stamp = int(top) + 1
    return stamp


def assign_batch_ids(keys: DataFrame, partition_key: str, order: list[str], stamp: int) -> DataFrame:
    """Adds a 20-digit ``batch_id``, counted up from the run prefix followed by zeros.

    Numbers are dense over the run and increase with ``order`` within each
    ``partition_key`` value (for example with posting date within an order).
    A run of more than 10^8 ids goes on into the following prefixes, which
    ``run_stamp`` then skips.
    """
    numbered = dense_index(keys, partition_key, order, "_seq")
    number = F.lit(f"{stamp:012d}00000000").cast("decimal(20,0)") + F.col("_seq")
    return numbered.withColumn("batch_id", F.lpad(number.cast("string"), 20, "0")).drop("_seq")


HEADER_COLUMNS = ["plant", "order_no", "operation_no", "counter", "rework_flag", "yield_qty", "scrap_qty", "posting_date", "event_ts"]


def header_rows(confirmations: DataFrame, tenant: str) -> DataFrame:
    """Header record set: the confirmation fields and the tenant."""
    return confirmations.select(*HEADER_COLUMNS, F.lit(tenant).alias("tenant"))


def detail_rows(confirmations: DataFrame, tenant: str, extra: list[str] | None = None) -> DataFrame:
    """Detail record set: one row per consumed component lot."""
    extra = extra or []
    exploded = confirmations.select(
        "plant", "order_no", "operation_no", "counter", "posting_date", *extra, F.explode("components").alias("_c")
    )
    return exploded.select(
        "plant", "order_no", "operation_no", "counter", "posting_date", *extra,
        F.col("_c.material").alias("material"), F.col("_c.material_lot").alias("material_lot"), F.lit(tenant).alias("tenant"),
    )


def control_rows(headers: DataFrame) -> DataFrame:
    """Control record set: one row per staged counter, action 'A'."""
    return headers.select("batch_id", "plant", "order_no", "operation_no", "counter", "event_ts", F.lit("A").alias("action"), "tenant").distinct()


def record_submission(staged: DataFrame, write_outcomes: DataFrame) -> DataFrame:
    """Ledger rows for staged confirmations: pending, or '004' if a write failed.

    ``staged`` holds batch_id, order_no, counter, posting_date and tenant;
    ``write_outcomes`` one row per batch and record set with a boolean ``ok``.
    """
    failed = write_outcomes.groupBy("batch_id").agg(F.bool_or(~F.col("ok")).alias("_failed"))
    rows = staged.select("batch_id", "order_no", "counter", "posting_date", "tenant").distinct()
    joined = rows.join(failed, "batch_id", "left")
    status = F.when(F.coalesce("_failed", F.lit(False)), F.lit(STAGING_FAILED)).otherwise(F.lit(PENDING))
    return joined.select(
        "batch_id", "order_no", "counter", "posting_date", "tenant", F.lit("A").alias("action"), status.alias("status"),
        F.lit(None).cast("string").alias("original_posting_date"),
    )


RECORD_SETS = ["HEADER", "DETAIL", "CONTROL"]


def submission_rows(said: DataFrame) -> DataFrame:
    """Ledger rows of the submissions whose reports (``failed``, ``sets``, ``counters``) settle their status.

    One failed write is enough for '004'; '001' needs all three record sets.
    Others are still open. Each distinct counter gives a row.
    """
    complete = F.size(F.array_intersect("sets", F.array(*map(F.lit, RECORD_SETS)))) == len(RECORD_SETS)
    status = F.when(F.col("failed"), F.lit(STAGING_FAILED)).when(complete, F.lit(PENDING))
    counter = F.explode(F.array_compact(F.array_distinct(F.flatten("counters")))).alias("counter")
    return said.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "batch_id", "order_no", counter, "posting_date", "tenant", F.lit("A").alias("action"), "status", F.lit(None).cast("string").alias("original_posting_date"),
    )


def status_by_day(ledger: DataFrame, tenant: str) -> DataFrame:
    """Order-days per posting day and state of their latest attempt."""
    rows = ledger.filter(F.col("tenant") == tenant)
    latest = rows.groupBy("order_no", "posting_date").agg(F.max(F.struct("batch_id", "action", "status")).alias("_top"))
    return latest.groupBy("posting_date", F.col("_top.status").alias("status")).agg(F.count(F.lit(1)).alias("order_days"))
